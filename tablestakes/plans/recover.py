"""Good hands of failed logs, added to a converted table.

A strict conversion rejects a whole file for one bad hand, and writes only one
of several files of the same tournament.  Here the failed files are taken up
again, and every good hand that the table still lacks is added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestakes.operators.extract import player_rows
from tablestakes.operators.hands import CONTEXT_COLUMNS, file_frame, hand_rows
from tablestakes.operators.validate import is_good, quarantine_hands
from tablestakes.schemas import PLAYER_HANDS_COLUMNS
from tablestakes.session import frozen
from tablestakes.sources.logs import scan_logs
from tablestakes.sources.tables import load_player_hands

HAND = ["Owner", "TournID", "HandID"]


def recover_failed(
    spark: SparkSession, log_files: DataFrame, failed: DataFrame, table: str, quarantine: str, ledger: str
) -> DataFrame:
    """Add to ``table`` the good hands of ``failed`` (source_file) that it lacks,
    and return their rows.

    The tournament's fields come from a file's first good hand.  A hand in
    several failed files is taken from the smallest source_file.  Hands that stay
    bad are appended to ``quarantine``, and a row per retried file with its
    recovered and dropped hands to ``ledger``.  Run again, it adds nothing.
    """
    # Only failed files are parsed, and once for all that is read from them below.
    texts = scan_logs(log_files).join(failed.select("source_file"), "source_file", "left_semi")
    files = frozen(file_frame(texts), "failed-logs")
    files = files.withColumn("first", F.get(F.filter("hands", is_good), 0))
    files = files.withColumns({c: F.col("first")[c] for c in CONTEXT_COLUMNS})
    files = files.withColumn("key_date", F.date_format(F.col("first")["HandStartTimeCET"], "yyyy-MM-dd"))
    hands = hand_rows(files, keep=is_good, carry=("key_date",))

    present = load_player_hands(spark, table).select(*HAND)
    lacking = hands.groupBy(*HAND).agg(F.min("source_file").alias("source_file")).join(present, HAND, "left_anti")
    lacking = frozen(lacking, "lacking-hands")
    rows = player_rows(hands.join(lacking, ["source_file", *HAND], "left_semi"), carry=("key_date",))
    # A snapshot: the table that the search read is about to grow.
    rows = frozen(rows.drop("source_file"), "recovered-rows")
    rows.write.mode("append").partitionBy("key_date").parquet(table)

    quarantine_hands(files, per_hand=True).write.mode("append").parquet(quarantine)
    found = lacking.groupBy("source_file").agg(F.count("*").alias("recovered_hands"))
    book = files.select("source_file", F.col("n_hands").alias("hands"), F.col("bad_hands").alias("dropped_hands"))
    book = book.join(found, "source_file", "left").fillna(0, ["recovered_hands"])
    book.write.mode("append").parquet(ledger)
    return rows.select(*PLAYER_HANDS_COLUMNS)
