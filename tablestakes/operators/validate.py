"""Validation of converted hands and the per-file outcome of a conversion.

A hand is bad when it lacks a summary, a known tournament id, a hand id, the
table size or id, the level, the blinds, a readable start time, exactly two
owner cards, or any seat line.  By default one bad hand rejects its whole
file; in per-hand mode only the bad hands are dropped.

Everything a file needs to know about itself is computed inside its own row
(see ``operators.hands.file_frame``).  The only cross-file rule is the output
collision: among the valid files of one (Owner, TournID) the smallest
``source_file`` is written.  That rule runs on a narrow one-row-per-file
summary, aggregated map-side, so copies of one tournament never pile up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.operators.hands import hand_rows


def is_good(h: Column) -> Column:
    return F.size(h["problems"]) == 0


def quarantine_hands(files: DataFrame, per_hand: bool = False) -> DataFrame:
    """The quarantine: ``source_file, hand_pos, HandID, bad, reasons``.

    Whole-file mode lists every hand of a rejected file, flagging the bad
    ones; per-hand mode lists only the dropped hands.
    """
    if per_hand:
        rows = hand_rows(files, keep=lambda h: ~is_good(h))
    else:
        rows = hand_rows(files, only=F.col("rejected"))
    return rows.select(
        "source_file",
        "hand_pos",
        "HandID",
        (F.size("problems") > 0).alias("bad"),
        F.col("problems").alias("reasons"),
    )


def file_summary(files: DataFrame, per_hand: bool = False) -> DataFrame:
    """One narrow row per file: what the collision rule and the ledger need.

    ``eligible`` is true when the file has hands to write; ``key_hand`` is the
    CET start of the hand that dates the output key (the first hand, or the
    first good hand in per-hand mode).
    """
    good = F.filter("hands", is_good)
    if per_hand:
        eligible = F.size(good) > 0
        key_time = F.get(good, 0)["HandStartTimeCET"]
        rows = F.aggregate(good, F.lit(0).cast("bigint"), lambda acc, h: acc + h["Playing"])
    else:
        eligible = (F.col("n_hands") > 0) & ~F.col("rejected")
        key_time = F.get(F.col("hands"), 0)["HandStartTimeCET"]
        rows = F.aggregate("hands", F.lit(0).cast("bigint"), lambda acc, h: acc + h["Playing"])
    return files.select(
        "source_file",
        "Owner",
        "TournID",
        "n_hands",
        "bad_hands",
        "rejected",
        eligible.alias("eligible"),
        F.concat(F.date_format(key_time, "yyyyMMdd"), F.lit("-T"), F.col("TournID")).alias("output_key"),
        F.date_format(key_time, "yyyy-MM-dd").alias("key_date"),
        rows.alias("player_rows"),
    )


def output_assignments(summary: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Settle output collisions: ``source_file, Owner, TournID, output_key, written``.

    Per (Owner, TournID) only the file with the smallest ``source_file`` (binary
    order) is written; files of two owners for one tournament are both
    written.  A key already present in ``existing_keys`` (Owner, TournID) from
    an earlier run is never overwritten, so its files are written false.
    """
    eligible = summary.where("eligible")
    winners = eligible.groupBy(F.col("Owner").alias("_owner"), F.col("TournID").alias("_tourn")).agg(F.min("source_file").alias("_winner"))
    same = F.col("Owner").eqNullSafe(F.col("_owner")) & F.col("TournID").eqNullSafe(F.col("_tourn"))
    out = eligible.join(winners, same, "left").drop("_owner", "_tourn")
    written = F.col("source_file") == F.col("_winner")
    if existing_keys is not None:
        taken = existing_keys.select(F.col("Owner").alias("_owner"), F.col("TournID").alias("_tourn")).distinct().withColumn("_taken", F.lit(True))
        out = out.join(taken, same, "left")
        written = written & F.col("_taken").isNull()
    return out.select("source_file", "Owner", "TournID", "output_key", F.coalesce(written, F.lit(False)).alias("written"))


def ledger(summary: DataFrame, assignments: DataFrame, per_hand: bool = False) -> DataFrame:
    """Status per selected file: ``source_file, status, reason, hands, rows``
    (plus ``dropped_hands`` in per-hand mode)."""
    j = summary.join(assignments.select("source_file", "written"), "source_file", "left")
    reason = (
        F.when(F.col("n_hands") == 0, F.lit("no hands"))
        .when(~F.col("eligible") & F.lit(per_hand), F.lit("every hand invalid"))
        .when(~F.col("eligible"), F.concat(F.lit("invalid hands: "), F.col("bad_hands").cast("string")))
        .when(~F.col("written"), F.lit("output collision or existing output"))
    )
    cols = [
        "source_file",
        F.when(reason.isNull(), F.lit("DONE")).otherwise(F.lit("FAIL")).alias("status"),
        reason.alias("reason"),
        F.col("n_hands").alias("hands"),
        F.when(reason.isNull(), F.col("player_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    ]
    if per_hand:
        cols.append(F.col("bad_hands").alias("dropped_hands"))
    return j.select(*cols)
