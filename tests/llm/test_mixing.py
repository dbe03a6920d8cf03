"""Copies follow the Poisson distribution and the target weights."""

import math

from pyspark.sql import functions as F

from tablestakes.llm import mixing


def test_poisson_inversion(spark):
    rates, draws = (0.0, 0.3, 1.0, 7.5, 900.0), (0.0, 0.2, 0.5, 0.9, 0.999999)
    rows = [(r, u) for r in rates for u in draws]
    got = spark.createDataFrame(rows, "rate double, u double").select("*", mixing.poisson(F.col("rate"), F.col("u")).alias("n")).collect()
    for rate, u, n in got:
        total, want = 0.0, 0
        while rate and want < 2000:
            total += math.exp(want * math.log(rate) - rate - math.lgamma(want + 1))
            if total > u:
                break
            want += 1
        assert n == want, (rate, u)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 100, "hot" if i % 3 else "rare", 1) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mix(docs, weights={"hot": 1, "rare": 3}).cache()
    assert mixed.columns == [*docs.columns, "copy_"]
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["rare"] - 6750) < 250 and abs(n["hot"] - 2250) < 250
    copies = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy_").alias("last"), F.countDistinct("copy_").alias("own"))
    assert copies.where("n != last or n != own").count() == 0
    again = mixing.mix(docs.repartition(7), weights={"hot": 1, "rare": 3})
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    ids = [r.doc_id for r in mixed.collect()]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.55 * len(ids)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "ab", None), (1, "ab", None), (None, None, None), (2, None, "s"), (3, "", "s")], "doc_id int, text string, source string")
    got = mixing.mix(docs)
    assert {r.source for r in got.collect()} <= {None}
    assert mixing.mix(docs.limit(0)).collect() == []
    assert mixing.mix(docs, weights={"other": 1.0}).collect() == []
