"""Modeling and sharing jobs that write the star schema.

The converted table is read once under its declared schema; rows with
non-digit ids go to a quarantine table; the fact and the three dimensions are
built from the same input and written with their declared columns.  The fact
is written sorted within files by hand and ActionOrder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablestakes.operators.dimensions import build_dim_final_rank, build_dim_hand, build_dim_tournament
from tablestakes.operators.privacy import anonymize_table, check_release, owners_of, release_manifest
from tablestakes.operators.strength import build_fact_player_action
from tablestakes.sources.tables import modelable, unmodelable

STAR_TABLES = ("fact_player_action", "dim_tournament", "dim_hand", "dim_final_rank")
SHARED_TABLES = ("fact_player_action", "dim_tournament", "dim_hand")


def star_schema(player_hands: DataFrame, per_owner: bool = False) -> dict[str, DataFrame]:
    """The four star-schema tables (lazy) over one converted table."""
    return {
        "fact_player_action": build_fact_player_action(player_hands, per_owner),
        "dim_tournament": build_dim_tournament(player_hands),
        "dim_hand": build_dim_hand(player_hands),
        "dim_final_rank": build_dim_final_rank(player_hands),
    }


def _sorted_for_write(name: str, df: DataFrame) -> DataFrame:
    if name == "fact_player_action":
        return df.sortWithinPartitions("TournID", "HandID", "ActionOrder")
    return df


def _count_written(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def write_star_schema(spark: SparkSession, player_hands: DataFrame, destination: str, per_owner: bool = False) -> DataFrame:
    """Write the quarantine and the four tables under ``destination``; return
    ``table_name, row_count`` of what was written."""
    unmodelable(player_hands).write.mode("errorifexists").parquet(f"{destination}/quarantine")
    ph = modelable(player_hands)
    counts = []
    for name, df in star_schema(ph, per_owner).items():
        path = f"{destination}/{name}"
        _sorted_for_write(name, df).write.mode("errorifexists").parquet(path)
        counts.append((name, _count_written(spark, path)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def shared_star_schema(
    player_hands: DataFrame, mode: str, salt: str, salt_origin: str, algorithm: str = "sha256"
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The three released tables, anonymized with one salt, and their manifest."""
    clear = {k: v for k, v in star_schema(player_hands).items() if k in SHARED_TABLES}
    owners = owners_of(modelable(player_hands)) if mode == "keep-owner" else None
    released = {k: anonymize_table(v, salt, mode, owners, algorithm) for k, v in clear.items()}
    return released, release_manifest(clear, released, mode, salt_origin)


def share_star_schema(
    spark: SparkSession,
    player_hands: DataFrame,
    destination: str,
    mode: str,
    salt: str | None = None,
    algorithm: str = "sha256",
) -> DataFrame:
    """Write an anonymized star schema (fact, dim_tournament, dim_hand) and its
    manifest under ``destination``; ``dim_final_rank`` is withheld.

    The mode and salt are checked before anything is read.  Without a salt a
    random one is drawn once for the run, used for all tables, and never
    stored.  Rows are dealt to files and ordered within them by pseudonym, not by
    real ids or times.  The manifest is written after the data.
    """
    salt, origin = check_release(mode, salt, algorithm)
    clear = {k: v for k, v in star_schema(player_hands).items() if k in SHARED_TABLES}
    owners = owners_of(modelable(player_hands)) if mode == "keep-owner" else None
    counts = []
    written = {}
    for name, df in clear.items():
        released = anonymize_table(df, salt, mode, owners, algorithm)
        order = [c for c in ("TournID", "HandID", "Player", "ActionOrder") if c in released.columns]
        path = f"{destination}/{name}"
        released.repartition(*order[:2]).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
        counts.append((name, written[name].count()))
    # The manifest reads the written tables; only the clear tables' column
    # lists are taken from the plans.
    manifest = release_manifest(clear, written, mode, origin)
    manifest.write.mode("errorifexists").parquet(f"{destination}/manifest")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def row_counts(spark: SparkSession, destination: str, tables: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """``table_name, row_count`` of tables already written under ``destination``."""
    rows = [(t, _count_written(spark, f"{destination}/{t}")) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

