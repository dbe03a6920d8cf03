"""Blind level text to an integer.

Digits give their number.  Otherwise a Roman numeral of I V X L C D M in any
case is read right to left, adding each symbol unless it is smaller than the
largest value seen so far, in which case it is subtracted.  Anything else
(empty, ``??``, other characters, spaces) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the Roman symbols.
ROMAN_VALUES = {"I": 1, "V": 5, "X": 10, "L": 50, "C": 100, "D": 500, "M": 1000}


def _symbol_value(ch: Column) -> Column:
    expr = None
    for sym, val in ROMAN_VALUES.items():
        expr = F.when(ch == sym, F.lit(val)) if expr is None else expr.when(ch == sym, F.lit(val))
    return expr.otherwise(F.lit(0)).cast("bigint")


def level_number(level: Column) -> Column:
    up = F.upper(level)
    chars = F.reverse(F.filter(F.split(up, ""), lambda c: c != ""))
    init = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("top"))

    def step(acc: Column, ch: Column) -> Column:
        v = _symbol_value(ch)
        return F.struct(
            F.when(v < acc["top"], acc["total"] - v).otherwise(acc["total"] + v).alias("total"),
            F.greatest(acc["top"], v).alias("top"),
        )

    roman = F.aggregate(chars, init, step, lambda acc: acc["total"])
    return (
        F.when(level.rlike(r"\A[0-9]+\z"), level.try_cast("bigint"))
        .when(up.rlike(r"\A[IVXLCDM]+\z"), roman)
        .cast("bigint")
    )
