"""Laws of the event fact on the converted table of the test data."""

from pyspark.sql import functions as F

from tablestakes import jobs
from tablestakes.operators.events import dedupe_player_hands


def _orders_are_dense(fact, keys):
    per_hand = fact.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("ActionOrder").alias("lo"), F.max("ActionOrder").alias("hi"),
        F.count_distinct("ActionOrder").alias("d"),
    )
    return per_hand.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_fact_laws(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    fact = jobs.build_fact_player_action_job(spark, tables)
    assert fact.count() > 0
    assert _orders_are_dense(fact, ["TournID", "HandID"])
    assert fact.where(F.col("AddedValue") < 0).count() == 0
    assert fact.where(~F.col("Action").isin(
        "posts ante", "posts small blind", "posts big blind", "folds", "checks", "calls", "bets", "raises"
    )).count() == 0
    per_owner = jobs.build_fact_per_owner(spark, tables)
    assert _orders_are_dense(per_owner, ["Owner", "TournID", "HandID"])
    # Every hand of the fact has one owner's events only.
    assert fact.groupBy("TournID", "HandID").agg(F.count_distinct("Owner").alias("o")).where("o > 1").count() == 0
