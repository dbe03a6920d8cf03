"""Converting the delivered logs reproduces the rows the converted table
already holds for the same hands.

The converted table was written by other conversions and carries documented
dirt: levels in another case or as digits, NaN amounts (read as NULL) and
amounts written as ``"50.0 "``.  Those are normalized on both sides; every other column must
match exactly.
"""

from pyspark.sql import functions as F

from tablestakes.functions.levels import level_number
from tablestakes.plans.convert import convert
from tablestakes.schemas import PLAYER_HANDS_COLUMNS
from tablestakes.sources.tables import load_player_hands

KEY = ["Owner", "TournID", "HandID", "Player"]
ACTIONS = ["PreflopAction", "FlopAction", "TurnAction", "RiverAction"]


def _normalized(df):
    cols = {"Level": F.coalesce(level_number(F.col("Level")).cast("string"), F.col("Level"))}
    for a in ACTIONS:
        cols[a] = F.transform(a, lambda p: F.array(F.get(p, 0), F.trim(F.get(p, 1)).try_cast("double").cast("string")))
    return df.withColumns(cols)


def test_converted_deliveries_match_stored_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    mine = _normalized(convert(spark.read.parquet(f"{tables}/log_drops.parquet"), per_hand=True).player_hands)
    stored = _normalized(load_player_hands(spark, f"{tables}/player_hands.parquet")).dropDuplicates(KEY)
    joined = mine.alias("a").join(stored.alias("b"), KEY)
    compared = [c for c in PLAYER_HANDS_COLUMNS if c not in KEY]
    mismatches = joined.agg(
        F.count("*").alias("_rows"),
        *[F.sum(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), 1).otherwise(0)).alias(c) for c in compared],
    ).first()
    assert mismatches["_rows"] > 500
    assert {c: mismatches[c] for c in compared if mismatches[c]} == {}
