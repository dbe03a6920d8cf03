"""Batch conversion: a folder of raw logs in, the validated 45-column
``player_hands`` table out, with quarantine and ledger.

Plan shape.  Files are read whole, one row each; splitting, repeat removal,
header extraction and validation run inside the row (no shuffle).  The parsed logs are
written to the shared work folder, so that rows, quarantine and ledger come from one
parse and rest on the same snapshot.  A narrow one-row-per-file summary feeds the
collision rule, a map-side aggregate on (Owner, TournID); it is written too, so that
Spark knows the size of the side that removes collision losers.  The written table is
partitioned by the output key's date.  Rows are brought together by date before they are
written, so that the number of files follows the amount of data and not the number of
tasks; a date with very many rows is split among several.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestakes.operators.extract import player_rows
from tablestakes.operators.hands import file_frame, hand_rows
from tablestakes.operators.validate import file_summary, is_good, ledger, output_assignments, quarantine_hands
from tablestakes.schemas import PLAYER_HANDS_COLUMNS
from tablestakes.session import frozen
from tablestakes.sources.logs import scan_logs
from tablestakes.sources.tables import load_player_hands


@dataclass
class Conversion:
    """The DataFrames of one conversion run."""

    files: DataFrame  # one row per log file with kept hands
    summary: DataFrame  # narrow per-file summary
    assignments: DataFrame  # output key and written flag per eligible file
    ledger: DataFrame  # DONE / FAIL per file
    quarantine: DataFrame  # rejected or dropped hands
    rows: DataFrame  # converted rows with source_file first and key_date last
    per_hand: bool

    @property
    def player_hands(self) -> DataFrame:
        """The converted 45 columns."""
        return self.rows.select(*PLAYER_HANDS_COLUMNS)


def convert(
    log_files: DataFrame,
    per_hand: bool = False,
    existing_keys: DataFrame | None = None,
    all_verbs: bool = False,
) -> Conversion:
    """Plan a conversion of ``log_files`` (``path, content``, as from
    ``read_log_folder`` or a table of that shape).

    ``per_hand`` drops bad hands alone instead of rejecting their file.
    ``existing_keys`` lists (Owner, TournID) already written by earlier runs.
    """
    files = frozen(file_frame(scan_logs(log_files)), "parsed-logs")
    summary = frozen(file_summary(files, per_hand), "file-summary")
    assignments = output_assignments(summary, existing_keys)
    book = ledger(summary, assignments, per_hand)
    losers = frozen(assignments.where(~F.col("written")).select("source_file"), "collision-losers")

    if per_hand:
        good = F.filter("hands", is_good)
        eligible = F.size(good) > 0
        key_time = F.get(good, 0)["HandStartTimeCET"]
        keep = is_good
    else:
        eligible = (F.col("n_hands") > 0) & ~F.col("rejected")
        key_time = F.get(F.col("hands"), 0)["HandStartTimeCET"]
        keep = None
    convertible = files.join(losers, "source_file", "left_anti").withColumn(
        "key_date", F.date_format(key_time, "yyyy-MM-dd")
    )
    hands = hand_rows(convertible, keep=keep, carry=("key_date",), only=eligible)
    rows = player_rows(hands, all_verbs, carry=("key_date",))
    return Conversion(files, summary, assignments, book, quarantine_hands(files, per_hand), rows, per_hand)


def existing_output_keys(spark: SparkSession, table: str) -> DataFrame | None:
    """(Owner, TournID) already present in a converted table folder, or None."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    keys = load_player_hands(spark, table).select("Owner", "TournID").distinct()
    # A snapshot, so that writing this run's outputs cannot change which keys count as existing.
    return frozen(keys, "existing-output-keys")


def write_conversion(conv: Conversion, table: str, quarantine: str, ledger_path: str) -> DataFrame:
    """Write the converted rows (partitioned by key date), then the quarantine
    and the ledger, and return the ledger as written.

    New (Owner, TournID) outputs are appended; keys already in ``table`` were
    excluded by the collision rule, so nothing is ever overwritten.
    """
    (
        conv.rows.drop("source_file")
        .hint("rebalance", "key_date")
        .sortWithinPartitions("key_date", "Owner", "TournID", "HandID", "Seat")
        .write.mode("append")
        .partitionBy("key_date")
        .parquet(table)
    )
    conv.quarantine.write.mode("append").parquet(quarantine)
    conv.ledger.write.mode("append").parquet(ledger_path)
    spark = conv.rows.sparkSession
    return spark.read.parquet(ledger_path)


def convert_folder(
    spark: SparkSession,
    log_files: DataFrame,
    table: str,
    quarantine: str,
    ledger_path: str,
    per_hand: bool = False,
) -> DataFrame:
    """Whole batch conversion into ``table``, never overwriting an existing output."""
    conv = convert(log_files, per_hand=per_hand, existing_keys=existing_output_keys(spark, table))
    return write_conversion(conv, table, quarantine, ledger_path)
