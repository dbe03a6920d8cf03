"""Pseudonymization of the star schema for sharing.

Two modes: ``full`` hashes TournID, HandID, Player and Owner; ``keep-owner``
keeps Owner in clear and any Player who is an owner anywhere in the data.
Time and zone columns are dropped in both; cards and amounts stay.  One salt
serves every table of a release, so the tables still join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.functions.arrays import explode_kept
from tablestakes.functions.hashing import ALGORITHMS, generate_salt, pseudonym
from tablestakes.session import frozen
from tablestakes.schemas import TIME_COLUMNS

MODES = ("full", "keep-owner")
ID_COLUMNS = ("TournID", "HandID")


def check_release(mode: str, salt: str | None, algorithm: str = "sha256") -> tuple[str, str]:
    """Validate a release request before any data is touched.

    Returns ``(salt, origin)``: the supplied salt and ``'supplied'``, or a
    fresh random salt and ``'generated'`` when none is given.  An empty salt
    is rejected, never silently replaced.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}, got {algorithm!r}")
    if salt is None:
        return generate_salt(), "generated"
    if salt == "":
        raise ValueError("an empty salt is not allowed; pass a secret salt or none to draw one")
    return salt, "supplied"


def pseudonymize_values(df: DataFrame, column: str, salt: str, algorithm: str = "sha256") -> DataFrame:
    """One row per distinct non-NULL value of ``column``: the value and its Pseudonym."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(column, pseudonym(F.col(column), salt, algorithm).alias("Pseudonym"))


def owners_of(df: DataFrame) -> DataFrame:
    """The distinct owners of a table (the set keep-owner mode spares)."""
    return df.select(F.col("Owner").alias("_owner")).where(F.col("_owner").isNotNull()).distinct()


def anonymize_table(
    table: DataFrame,
    salt: str,
    mode: str,
    owners: DataFrame | None = None,
    algorithm: str = "sha256",
) -> DataFrame:
    """Pseudonymize whichever of TournID, HandID, Player and Owner ``table`` has,
    and drop its time and zone columns.  Ids are hashed as decimal text.

    In keep-owner mode ``owners`` (one column of owner names) lists who stays
    in clear; it is joined on Player from a snapshot whose size Spark knows.
    """
    check_release(mode, salt, algorithm)
    cols = table.columns
    out = table
    for c in ID_COLUMNS:
        if c in cols:
            out = out.withColumn(c, pseudonym(F.col(c).cast("string"), salt, algorithm))
    if "Player" in cols:
        if mode == "keep-owner":
            if owners is None:
                raise ValueError("keep-owner mode needs the owners to spare")
            names = frozen(owners.select(F.col(owners.columns[0]).alias("_owner")).distinct(), "owners")
            out = out.join(names, out["Player"] == names["_owner"], "left")
            out = out.withColumn(
                "Player", F.when(F.col("_owner").isNotNull(), F.col("Player")).otherwise(pseudonym(F.col("Player"), salt, algorithm))
            ).drop("_owner")
        else:
            out = out.withColumn("Player", pseudonym(F.col("Player"), salt, algorithm))
    if "Owner" in cols and mode == "full":
        out = out.withColumn("Owner", pseudonym(F.col("Owner"), salt, algorithm))
    keep = [c for c in cols if c not in TIME_COLUMNS]
    return out.select(*keep)


def treatment(column: str, mode: str) -> str:
    if column in TIME_COLUMNS:
        return "dropped"
    if column in ID_COLUMNS or column == "Player" or (column == "Owner" and mode == "full"):
        return "hashed"
    return "kept"


def _values_long(rel: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, v``: every non-NULL value of ``cols`` as text, one row each."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])
    long = explode_kept(rel, pairs, "_p", [])
    return long.select("_p.column_name", "_p.v").where(F.col("v").isNotNull())


def distinct_counts(rel: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct non-NULL values per column: ``column_name, n``.

    Duplicates collapse map-side; each column's distinct values are counted
    once, in one pass over the table."""
    long = _values_long(rel, cols)
    return long.distinct().groupBy("column_name").agg(F.count("*").cast("double").alias("n"))


# Estimates below this are recounted exactly (far above 1,000 at 1% error).
EXACT_BELOW = 5000


def distinct_estimates(rel: DataFrame, cols: list[str]) -> DataFrame:
    """Estimated distinct non-NULL values per column: ``column_name, n``.

    One HyperLogLog++ sketch (1% standard error) per column is built map-side,
    so only sketches cross the network, whatever the table's size.  Columns
    estimated below ``EXACT_BELOW`` are recounted exactly, so counts under a
    thousand are always exact."""
    long = _values_long(rel, cols)
    est = long.groupBy("column_name").agg(F.approx_count_distinct("v", 0.01).cast("double").alias("n"))
    est = frozen(est, "distinct-estimates")
    small = est.where(F.col("n") < EXACT_BELOW).select("column_name")
    exact = (
        long.join(small, "column_name", "left_semi")
        .distinct()
        .groupBy("column_name")
        .agg(F.count("*").cast("double").alias("exact"))
    )
    return est.join(exact, "column_name", "left").select("column_name", F.coalesce("exact", "n").alias("n"))


def release_manifest(
    clear: dict[str, DataFrame], released: dict[str, DataFrame], mode: str, salt_origin: str, exact: bool = True
) -> DataFrame:
    """One row per column of each clear table: treatment and the number of
    distinct non-NULL values left in the released column (NULL if dropped).

    ``exact=False`` gives estimates (``distinct_estimate``) for very large
    releases.  The salt never appears.
    """
    spark = next(iter(clear.values())).sparkSession
    parts = []
    for name, table in clear.items():
        rel = released[name]
        kept = [c for c in table.columns if c in rel.columns]
        counts = distinct_counts(rel, kept) if exact else distinct_estimates(rel, kept)
        columns = spark.createDataFrame(
            [(c, treatment(c, mode), i) for i, c in enumerate(table.columns)], "column_name string, treatment string, pos int"
        )
        part = columns.join(counts, "column_name", "left").select(
            F.lit(name).alias("table_name"),
            "column_name",
            "treatment",
            F.when(F.col("treatment") != "dropped", F.coalesce("n", F.lit(0.0))).alias("n"),
            "pos",
        )
        parts.append(part)
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    value_col = "distinct_values" if exact else "distinct_estimate"
    value = F.col("n").cast("bigint") if exact else F.col("n")
    return manifest.select(
        "table_name",
        "column_name",
        "treatment",
        value.alias(value_col),
        F.lit(mode).alias("mode"),
        F.lit(salt_origin).alias("salt_origin"),
    )


# Reference SQL (DuckDB, over a view named player_hands) for pseudonymizing players with salt 'salt'.
PSEUDONYMIZE_SQL = """
SELECT DISTINCT Player, substr(sha256('salt' || Player), 1, 16) AS Pseudonym
FROM player_hands WHERE Player IS NOT NULL
"""
