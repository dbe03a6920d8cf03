"""Sources of a corpus repeated or thinned to target weights.

Every text gets a number of copies from a Poisson distribution whose mean is
its source's target repetition rate.  The draw inverts the distribution at a
number hashed from the text's key, so a text has the same copies in every run
and wherever it lies.  The copies are then dealt out and ordered at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.llm.columns import free_name
from tablestakes.session import frozen


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to but without 1, hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, uniform: Column) -> Column:
    """How often the cumulative Poisson distribution of mean ``rate`` lies at or
    below ``uniform``.  Terms are summed from their logarithms, which no rate
    under- or overflows; past ``rate`` + 12 deviations they no longer count."""
    last = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    zero = F.lit(0.0)
    start = F.struct(zero.alias("fact"), F.exp(-rate).alias("sum"), F.when(uniform >= F.exp(-rate), 1).otherwise(0).alias("n"))

    def term(state: Column, k: Column) -> Column:
        fact = state["fact"] + F.ln(k.cast("double"))
        total = state["sum"] + F.exp(k * F.ln(rate) - rate - fact)
        return F.struct(fact.alias("fact"), total.alias("sum"), (state["n"] + F.when(uniform >= total, 1).otherwise(0)).alias("n"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, term, lambda s: s["n"])).otherwise(0)


def repetition_rates(
    docs: DataFrame, *, source: str = "source", text: str = "text", weights: dict[str, float] | None = None, power: float = 0.5
) -> DataFrame:
    """(source, rate): how often each source's texts must appear on average so
    that its share of all characters is its target weight and the mix is as
    large as ``docs``.

    ``weights`` are target weights by source; those not named get 0.  Without
    ``weights`` a source's weight is its size to ``power``, which lifts small
    sources and holds back the largest.  A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.char_length(text), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(power))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(w)).otherwise(weight)
    sizes = frozen(sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)), "source-sizes")
    total, weighed = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(weighed or 1.0) * F.lit(total or 0.0) / F.greatest("size", F.lit(1.0))
    return sizes.select("source", rate.alias("rate"))


def mix(
    docs: DataFrame, *, id: str = "doc_id", source: str = "source", text: str = "text",
    weights: dict[str, float] | None = None, power: float = 0.5, seed: int = 0,
) -> DataFrame:
    """``docs`` with every row repeated by its Poisson count, in random order.

    Rates are those of ``repetition_rates``.  A row drawn 0 times is absent;
    copies are told apart by the added column copy, counted from 1 (copy_ where
    ``docs`` has a column of that name).  Draws depend on ``id``, ``text`` and
    ``seed`` alone: repeated rows are repeated alike.  Sources without any text
    have rate 0.  All columns stay.
    """
    rates = frozen(repetition_rates(docs, source=source, text=text, weights=weights, power=power), "source-rates")
    of, rate, copy, order = (free_name(docs, c) for c in ("mix_source", "rate", "copy", "place"))
    rated = docs.join(rates.toDF(of, rate), docs[source].eqNullSafe(F.col(of)))
    count = poisson(F.col(rate), _uniform(F.col(id), F.col(text), F.lit(seed)))
    copies = rated.withColumn(copy, count).where(F.col(copy) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), copy)))
    placed = copies.withColumn(order, F.xxhash64(F.lit(~seed), id, copy, text))
    return placed.repartition(order).sortWithinPartitions(order).select(*docs.columns, copy)
