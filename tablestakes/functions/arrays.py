"""Array helpers used inside single rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(sorted_arr: Column, key: str) -> Column:
    """Elements of an array sorted by ``key`` first, keeping the first element
    of each run of equal keys (neighbour comparison, O(n))."""
    # Element i is paired with element i-1; element 0 is paired with itself.
    shifted = F.concat(F.slice(sorted_arr, 1, 1), sorted_arr)
    marked = F.zip_with(
        sorted_arr,
        shifted,
        lambda cur, prev: F.struct(cur.alias("v"), (~prev[key].eqNullSafe(cur[key])).alias("k")),
    )
    firsts = F.filter(marked, lambda x, i: x["v"].isNotNull() & ((i == 0) | x["k"]))
    return F.transform(firsts, lambda x: x["v"])


def set_at(arr: Column, idx: Column, value: Column) -> Column:
    """``arr`` with element ``idx`` (0-based) replaced by ``value``."""
    return F.transform(arr, lambda v, k: F.when(k == idx, value).otherwise(v))


def explode_kept(df: DataFrame, array: Column, alias: str, keep: list) -> DataFrame:
    """One row per element of ``array`` (rows with a NULL or empty array give none).

    An inner ``explode`` makes Spark infer a ``size(array) > 0`` filter and push it
    below the projection that computes the array, which evaluates the array a
    second time.  The outer form infers nothing; the NULL filter above the
    generator stays where it is.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_kept(df: DataFrame, array: Column, pos: str, alias: str, keep: list) -> DataFrame:
    """``explode_kept`` with the 0-based element position in ``pos``."""
    return df.select(*keep, F.posexplode_outer(array).alias(pos, alias)).where(F.col(alias).isNotNull())
