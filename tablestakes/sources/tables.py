"""Reading converted tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestakes.schemas import PLAYER_HANDS, PLAYER_HANDS_FIELDS


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return F.nanvl(c, F.lit(None).cast("double"))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.DoubleType):
        return F.transform(c, lambda x: F.nanvl(x, F.lit(None).cast("double")))
    return c


def clean_player_hands(df: DataFrame) -> DataFrame:
    """The 45 columns in order, every NaN amount (also inside arrays) as NULL."""
    return df.select(*[_nan_to_null(F.col(n), t).cast(t).alias(n) for n, t in PLAYER_HANDS_FIELDS])


def load_player_hands(spark: SparkSession, path: str) -> DataFrame:
    """Converted Parquet under the declared 45-column schema, NaN read as NULL.

    ``path`` is a file or a folder of converted files.  One row per stored row;
    nothing is dropped or merged.
    """
    raw = spark.read.schema(PLAYER_HANDS).parquet(path)
    return clean_player_hands(raw)


def digits_only(c: Column) -> Column:
    """True when ``c`` is a non-empty run of ASCII digits."""
    return F.coalesce(c.rlike(r"\A[0-9]+\z"), F.lit(False))


def _numeric(name: str) -> Column:
    return digits_only(F.col(name)) & F.col(name).try_cast("bigint").isNotNull()


def modelable(df: DataFrame) -> DataFrame:
    """Rows whose TournID and HandID are both ASCII digits that fit 64 bits."""
    return df.where(_numeric("TournID") & _numeric("HandID"))


def unmodelable(df: DataFrame) -> DataFrame:
    """Rows left out of modeling: a TournID or HandID that is not all digits or
    too long for 64 bits."""
    return df.where(~(_numeric("TournID") & _numeric("HandID")))



def _clean_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.DoubleType):
        return f"list_transform({name}, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS {name}"
    return name


# Reference SQL (DuckDB, over a view named player_hands) for load_player_hands:
# the 45 columns in order with every NaN amount, also inside arrays, as NULL.
LOAD_PLAYER_HANDS_SQL = "SELECT " + ", ".join(_clean_sql(n, t) for n, t in PLAYER_HANDS_FIELDS) + " FROM player_hands"
