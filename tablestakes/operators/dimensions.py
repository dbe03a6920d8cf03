"""The three dimensions, each one map-side-combined aggregate of the
digit-id rows of ``player_hands``.  Every owner's rows count: there is no
cross-owner deduplication here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.functions.levels import level_number
from tablestakes.operators.events import with_numeric_ids


def dim_tournament_parts(rows: DataFrame) -> DataFrame:
    """Mergeable per-(Owner, TournID) parts: minima and earliest-value structs."""

    def earliest(col: str) -> Column:
        return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col("HandStartTimeCET").alias("t"), F.col(col).alias("v"))))

    return rows.groupBy("Owner", "TournID").agg(
        F.min("HandStartTimeCET").alias("TournFirstHandTimeCET"),
        F.min("HandStartTimeLocal").alias("TournFirstHandTimeLocal"),
        earliest("HandTimezone").alias("_tz"),
        earliest("Modality").alias("_modality"),
        earliest("BuyIn").alias("_buyin"),
    )


def finish_dim_tournament(parts: DataFrame) -> DataFrame:
    return parts.select(
        "Owner",
        "TournID",
        "TournFirstHandTimeCET",
        "TournFirstHandTimeLocal",
        F.col("_tz.v").alias("TournTimezone"),
        F.col("_modality.v").alias("Modality"),
        F.col("_buyin.v").alias("BuyIn"),
    )


def merge_dim_tournament_parts(parts: DataFrame) -> DataFrame:
    """Combine several part rows of one key (mins of mins)."""
    return parts.groupBy("Owner", "TournID").agg(
        F.min("TournFirstHandTimeCET").alias("TournFirstHandTimeCET"),
        F.min("TournFirstHandTimeLocal").alias("TournFirstHandTimeLocal"),
        F.min("_tz").alias("_tz"),
        F.min("_modality").alias("_modality"),
        F.min("_buyin").alias("_buyin"),
    )


def build_dim_tournament(player_hands: DataFrame) -> DataFrame:
    """One row per (Owner, TournID): first hand times (taken independently),
    and the earliest non-NULL time zone, modality and buy-in."""
    return finish_dim_tournament(dim_tournament_parts(with_numeric_ids(player_hands)))


HAND_VALUES = ["HandStartTimeCET", "HandStartTimeLocal", "HandTimezone", "TableSize", "Playing", "Level", "Ante", "Blinds"]


def dim_hand_parts(rows: DataFrame) -> DataFrame:
    """One row per (Owner, TournID, HandID) with one consistent row of hand values
    (the smallest, so the choice is deterministic)."""
    return rows.groupBy("Owner", "TournID", "HandID").agg(F.min(F.struct(*HAND_VALUES)).alias("_h"))


def finish_dim_hand(parts: DataFrame) -> DataFrame:
    return parts.select(
        "Owner",
        "TournID",
        "HandID",
        F.col("_h.HandStartTimeCET").alias("HandStartTimeCET"),
        F.col("_h.HandStartTimeLocal").alias("HandStartTimeLocal"),
        F.col("_h.HandTimezone").alias("HandTimezone"),
        F.col("_h.TableSize").alias("TableSize"),
        F.col("_h.Playing").alias("Playing"),
        level_number(F.col("_h.Level")).alias("Level"),
        F.col("_h.Ante").alias("Ante"),
        F.get(F.col("_h.Blinds"), 0).alias("SmallBlind"),
        F.get(F.col("_h.Blinds"), 1).alias("BigBlind"),
    )


def build_dim_hand(player_hands: DataFrame) -> DataFrame:
    """One row per (Owner, TournID, HandID): times, sizes, numeric level, ante
    and the two blinds."""
    return finish_dim_hand(dim_hand_parts(with_numeric_ids(player_hands)))


def dim_final_rank_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Owner", "TournID", "Player").agg(
        F.max("FinalRank").alias("FinalRank"), F.max("Prize").alias("Prize")
    )


def build_dim_final_rank(player_hands: DataFrame) -> DataFrame:
    """One row per (Owner, TournID, Player): the largest FinalRank (a re-entered
    player keeps the worst finish) and the largest non-NULL Prize."""
    return dim_final_rank_parts(with_numeric_ids(player_hands))


# Reference SQL (DuckDB, over a view named player_hands): rows with digit ids.
DIGIT_ROWS_SQL = """
SELECT * FROM player_hands
WHERE regexp_full_match(TournID, '[0-9]+') AND regexp_full_match(HandID, '[0-9]+')
"""

# Reference SQL for build_dim_final_rank.
DIM_FINAL_RANK_SQL = f"""
SELECT Owner, CAST(TournID AS BIGINT) AS TournID, Player,
       max(FinalRank) AS FinalRank,
       max(CASE WHEN isnan(Prize) THEN NULL ELSE Prize END) AS Prize
FROM ({DIGIT_ROWS_SQL}) r
GROUP BY Owner, CAST(TournID AS BIGINT), Player
"""

# Reference SQL for build_dim_tournament.
DIM_TOURNAMENT_SQL = f"""
SELECT Owner, CAST(TournID AS BIGINT) AS TournID,
       min(HandStartTimeCET) AS TournFirstHandTimeCET,
       min(HandStartTimeLocal) AS TournFirstHandTimeLocal,
       min({{'t': HandStartTimeCET, 'v': HandTimezone}}) FILTER (WHERE HandTimezone IS NOT NULL).v AS TournTimezone,
       min({{'t': HandStartTimeCET, 'v': Modality}}) FILTER (WHERE Modality IS NOT NULL).v AS Modality,
       min({{'t': HandStartTimeCET, 'v': BuyIn}}) FILTER (WHERE BuyIn IS NOT NULL).v AS BuyIn
FROM ({DIGIT_ROWS_SQL}) r
GROUP BY Owner, CAST(TournID AS BIGINT)
"""

# Value of a Roman symbol in DuckDB SQL, for the level rule below.
_ROMAN_VALUE_SQL = (
    "CASE ch WHEN 'I' THEN 1 WHEN 'V' THEN 5 WHEN 'X' THEN 10 WHEN 'L' THEN 50 "
    "WHEN 'C' THEN 100 WHEN 'D' THEN 500 WHEN 'M' THEN 1000 END"
)
_ROMAN_SQL = (
    "list_reduce(list_reverse(string_split(upper(lvl), '')), lambda acc, ch: "
    f"{{'t': CASE WHEN ({_ROMAN_VALUE_SQL}) < acc.m THEN acc.t - ({_ROMAN_VALUE_SQL}) "
    f"ELSE acc.t + ({_ROMAN_VALUE_SQL}) END, 'm': greatest(acc.m, {_ROMAN_VALUE_SQL})}}, {{'t': 0, 'm': 0}}).t"
)

# Reference SQL for build_dim_hand (where a hand's rows agree on its values).
DIM_HAND_SQL = f"""
WITH h AS (
  SELECT Owner, CAST(TournID AS BIGINT) AS TournID, CAST(HandID AS BIGINT) AS HandID,
         min(HandStartTimeCET) AS HandStartTimeCET, min(HandStartTimeLocal) AS HandStartTimeLocal,
         min(HandTimezone) AS HandTimezone, min(TableSize) AS TableSize, min(Playing) AS Playing,
         min(Level) AS lvl,
         min(CASE WHEN isnan(Ante) THEN NULL ELSE Ante END) AS Ante,
         min(CASE WHEN isnan(Blinds[1]) THEN NULL ELSE Blinds[1] END) AS SmallBlind,
         min(CASE WHEN isnan(Blinds[2]) THEN NULL ELSE Blinds[2] END) AS BigBlind
  FROM ({DIGIT_ROWS_SQL}) r
  GROUP BY Owner, CAST(TournID AS BIGINT), CAST(HandID AS BIGINT)
)
SELECT Owner, TournID, HandID, HandStartTimeCET, HandStartTimeLocal, HandTimezone, TableSize, Playing,
       CAST(CASE WHEN regexp_full_match(lvl, '[0-9]+') THEN CAST(lvl AS BIGINT)
                 WHEN regexp_full_match(upper(lvl), '[IVXLCDM]+') THEN {_ROMAN_SQL} END AS BIGINT) AS Level,
       Ante, SmallBlind, BigBlind
FROM h
"""
