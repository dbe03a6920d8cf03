"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.session import frozen


def _nearest(links: DataFrame) -> DataFrame:
    """(a, b, low) for each link seen from both ends; ``low`` is the smallest of
    a and all its neighbours.  The minimum is combined before the shuffle and
    joined back, so a hub's links are never gathered in one task."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(low, "a")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) for every id of an undirected link table, where
    component_id is the smallest id that can be reached.

    Links are rewired towards the smallest neighbour, first of the larger
    neighbours, then of the smaller ones, until each component is a star around
    its smallest id; the number of passes grows with the logarithm of the
    longest chain.  Each pass is written to the shared work folder, so a lost
    executor costs no earlier pass.  Links with a null end and links of an id to
    itself are ignored; repeated links count once.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = frozen(links.where("a > b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct()
            )
        state = seen
        large = _nearest(links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), "low")
        links = frozen(small.toDF("a", "b").where("a > b").distinct(), "links")
