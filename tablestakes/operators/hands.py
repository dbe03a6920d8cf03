"""Cutting logs into hands, dropping reconnection repeats, and reading the
fields every hand must have.

A file is one row, so everything here is computed inside that row with array
functions: splitting, ordering, repeat removal and the per-file context need
no shuffle.  Repeats are found in O(n log n) by sorting (HandID, position)
pairs and comparing neighbours, never by comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.functions import text as tx
from tablestakes.functions.arrays import explode_kept, posexplode_kept
from tablestakes.functions.times import (
    eastern_moment,
    eastern_to_cet,
    hand_start_cet,
    hand_start_local,
    hand_timezone,
    parse_moment,
)

_HAND_SPLIT_RX = r"\n(?=PokerStars Hand #)"
_HAND_ID_RX = r"^PokerStars Hand #(\d+)"


def hand_texts(text: Column) -> Column:
    """The hands of a log, in order: each starts at a line beginning with the
    hand header; text before the first header is dropped; trailing blank lines
    are removed."""
    pieces = F.split(F.concat(F.lit("\n"), text), _HAND_SPLIT_RX)
    hands = F.slice(pieces, F.lit(2), F.size(pieces) - 1)
    return F.transform(hands, tx.strip_trailing_blank_lines)


def hand_id(hand: Column) -> Column:
    """Digits right after 'Hand #' on the first line, NULL if none."""
    return tx.extract(hand, _HAND_ID_RX)


def split_hands(logs: DataFrame) -> DataFrame:
    """One row per hand: ``source_file, hand_pos (1-based), HandID, text``."""
    return posexplode_kept(logs, hand_texts(F.col("text")), "p", "text", ["source_file"]).select(
        "source_file",
        (F.col("p") + 1).cast("bigint").alias("hand_pos"),
        hand_id(F.col("text")).alias("HandID"),
        "text",
    )


def with_kept_hands(logs: DataFrame, out: str = "kept") -> DataFrame:
    """Add ``out``: array<struct<hand_pos, HandID, text>> of the file's hands in
    order, keeping only the first copy of each HandID (NULL ids all kept)."""
    tagged = F.sort_array(
        F.transform(
            hand_texts(F.col("text")),
            lambda h, i: F.struct(hand_id(h).alias("HandID"), (i + 1).cast("bigint").alias("hand_pos"), h.alias("text")),
        )
    )
    sentinel = F.array(
        F.struct(
            F.lit(None).cast("string").alias("HandID"),
            F.lit(0).cast("bigint").alias("hand_pos"),
            F.lit(None).cast("string").alias("text"),
        )
    )
    df = logs.withColumn("_sorted", tagged)

    def flag(cur: Column, prev: Column) -> Column:
        first_copy = cur["HandID"].isNull() | ~prev["HandID"].eqNullSafe(cur["HandID"])
        return F.struct(
            cur["hand_pos"].alias("hand_pos"),
            cur["HandID"].alias("HandID"),
            cur["text"].alias("text"),
            (cur.isNotNull() & first_copy).alias("keep"),
        )

    flagged = F.zip_with(F.col("_sorted"), F.concat(sentinel, F.col("_sorted")), flag)
    kept = F.sort_array(F.filter(flagged, lambda x: x["keep"]))
    kept = F.transform(
        kept, lambda x: F.struct(x["hand_pos"].alias("hand_pos"), x["HandID"].alias("HandID"), x["text"].alias("text"))
    )
    return df.withColumn(out, kept).drop("_sorted")


def dedupe_hands(logs: DataFrame) -> DataFrame:
    """Hands of each file without reconnection repeats: the smallest hand_pos of
    each (source_file, HandID) stays; NULL HandIDs all stay."""
    hands = explode_kept(with_kept_hands(logs), F.col("kept"), "h", ["source_file"])
    return hands.select("source_file", "h.hand_pos", "h.HandID", "h.text")


# ---------------------------------------------------------------- hand headers

_TOURN_RX = r"Tournament #(\d+)"
_BUYIN_RX = r"Tournament #\d+, ([^ ]+)"
_MODALITY_RX = r"(?d)Tournament #\d+, [^ ]+ (.*?) - (?:Level|Match)"
_TABLE_SIZE_RX = r"(\d+)-max"
_OWNER_RX = r"(?md)^Dealt to (.*) \["
_DEALT_CARDS_RX = r"(?md)^Dealt to .* \[([^\[\]\n]*)\][^\[\n]*$"
_HAS_DEALT_RX = r"(?md)^Dealt to "
_TABLE_NAME_RX = r"(?md)^Table '([^'\n]*)'"
_LEVEL_RX = r" Level ([^ ]+)"
_BLINDS_RX = r"\((\d+(?:\.\d+)?)/(\d+(?:\.\d+)?)\)"
_ANTE_RX = r"(?md)^.*: posts the ante (\d+(?:\.\d+)?)"
_SUMMARY_LINE_RX = r"(?md)^\*\*\* SUMMARY \*\*\*"


def owner_cards(hand: Column) -> Column:
    """Cards in the brackets of the 'Dealt to' line, as many as there are; NULL without the line."""
    inside = F.regexp_extract(hand, _DEALT_CARDS_RX, 1)
    cards = F.filter(F.split(F.trim(inside), " +"), lambda c: c != "")
    return F.when(hand.rlike(_HAS_DEALT_RX), cards)


def seat_line_count(hand: Column) -> Column:
    """Seat lines 'Seat n: <name> (X in chips' before '*** HOLE CARDS ***'."""
    lines = tx.lines_of(hand)
    header = tx.lines_before(lines, tx.marker_index(lines, tx.HOLE_CARDS))
    return F.size(F.filter(header, lambda l: l.rlike(tx.SEAT_RX))).cast("bigint")


def context_fields(hand: Column, fl: Column | None = None, sl: Column | None = None) -> dict[str, Column]:
    """Tournament fields read from one hand: Modality, TableSize, BuyIn, TournID,
    Owner.  ``fl`` and ``sl`` may pass the hand's first and second line."""
    fl = tx.first_line(hand) if fl is None else fl
    sl = tx.second_line(hand) if sl is None else sl
    return {
        "Modality": F.coalesce(tx.extract(fl, _MODALITY_RX), F.lit("Unknown")),
        "TableSize": tx.extract(sl, _TABLE_SIZE_RX).try_cast("bigint"),
        "BuyIn": F.coalesce(tx.extract(fl, _BUYIN_RX), F.lit("Unknown")),
        "TournID": F.coalesce(tx.extract(fl, _TOURN_RX), F.lit("Unknown")),
        "Owner": tx.extract(hand, _OWNER_RX),
    }


def header_fields(hand: Column, fl: Column | None = None) -> dict[str, Column]:
    """Per-hand header fields: TableID, Level, Blinds, Ante, OwnersHand, Playing and times."""
    fl = tx.first_line(hand) if fl is None else fl
    table_name = F.regexp_extract(hand, _TABLE_NAME_RX, 1)
    blinds = F.when(
        fl.rlike(_BLINDS_RX),
        F.array(
            tx.exact_double(F.regexp_extract(fl, _BLINDS_RX, 1)),
            tx.exact_double(F.regexp_extract(fl, _BLINDS_RX, 2)),
        ),
    )
    antes = F.regexp_extract_all(hand, F.lit(_ANTE_RX), 1)
    return {
        "TableID": F.get(F.regexp_extract_all(table_name, F.lit(r"(\d+)"), 1), 1),
        "Level": tx.extract(fl, _LEVEL_RX),
        "Blinds": blinds,
        "Ante": F.array_max(F.transform(antes, tx.exact_double)),
        "OwnersHand": owner_cards(hand),
        "Playing": seat_line_count(hand),
        "HandStartTimeCET": hand_start_cet(fl),
        "HandStartTimeLocal": hand_start_local(fl),
        "HandTimezone": hand_timezone(fl),
    }


# Validation checks: (reason, test on the hand's fields) -- a hand failing any is bad.
def hand_problems(h: Column) -> Column:
    """Reasons a hand cannot be converted (empty when it is good)."""
    checks = [
        ("no summary section", ~h["text"].rlike(_SUMMARY_LINE_RX)),
        ("tournament id unknown", h["TournID"] == "Unknown"),
        ("hand id missing", h["HandID"].isNull()),
        ("table size missing", h["TableSize"].isNull()),
        ("table id missing", h["TableID"].isNull()),
        ("level missing", h["Level"].isNull()),
        ("blinds missing", h["Blinds"].isNull()),
        ("start time missing", h["HandStartTimeCET"].isNull()),
        ("owner cards missing", h["OwnersHand"].isNull()),
        ("owner cards not two", F.size(h["OwnersHand"]) != 2),
        ("no seat line", h["Playing"] == 0),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(reason)) for reason, test in checks]))


def hand_info(kept: Column) -> Column:
    """For each kept hand: position, id, text, tournament and header fields, and problems.

    Lambdas share no subexpressions, so the work is staged: the first pass cuts
    each hand's first lines and parses its moments once, the next passes read
    those struct fields."""

    def cut(k: Column) -> Column:
        fl = tx.first_line(k["text"])
        return F.struct(
            k["hand_pos"].alias("hand_pos"),
            k["HandID"].alias("HandID"),
            k["text"].alias("text"),
            fl.alias("fl"),
            tx.second_line(k["text"]).alias("sl"),
            parse_moment(eastern_moment(fl)).alias("et"),
        )

    def fields(c: Column) -> Column:
        ctx = context_fields(c["text"], c["fl"], c["sl"])
        hdr = header_fields(c["text"], c["fl"])
        hdr["HandStartTimeCET"] = eastern_to_cet(c["et"])
        return F.struct(
            c["hand_pos"].alias("hand_pos"),
            c["HandID"].alias("HandID"),
            c["text"].alias("text"),
            *[v.alias(n) for n, v in ctx.items()],
            *[v.alias(n) for n, v in hdr.items()],
        )

    staged = F.transform(F.transform(kept, cut), fields)
    return F.transform(staged, lambda h: h.withField("problems", hand_problems(h)))


def file_frame(logs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per log file with its kept hands and their header fields.

    Columns: ``source_file, hands`` (array of hand structs with ``problems``),
    the file's tournament context from its first hand (``Modality, TableSize,
    BuyIn, TournID, Owner``), ``n_hands``, ``bad_hands`` and ``rejected``,
    plus the ``carry`` columns of ``logs``.
    """
    df = with_kept_hands(logs).drop("text")
    df = df.withColumn("hands", hand_info(F.col("kept"))).drop("kept")
    first = F.get(F.col("hands"), 0)
    return df.select(
        "source_file",
        *carry,
        "hands",
        *[first[n].alias(n) for n in ("Modality", "TableSize", "BuyIn", "TournID", "Owner")],
        F.size("hands").cast("bigint").alias("n_hands"),
        F.size(F.filter("hands", lambda h: F.size(h["problems"]) > 0)).cast("bigint").alias("bad_hands"),
    ).withColumn("rejected", F.col("bad_hands") > 0)


HAND_HEADER_COLUMNS = [
    "TableID",
    "Level",
    "Blinds",
    "Ante",
    "OwnersHand",
    "Playing",
    "HandStartTimeCET",
    "HandStartTimeLocal",
    "HandTimezone",
]
CONTEXT_COLUMNS = ["Modality", "TableSize", "BuyIn", "TournID", "Owner"]


def hand_rows(files: DataFrame, keep=None, carry: tuple[str, ...] = (), only: Column | None = None) -> DataFrame:
    """Explode a file frame to one row per hand.

    Each row carries the file's context columns, the hand's header fields and
    ``problems``.  ``keep`` (a predicate on a hand struct) filters hands;
    ``only`` (a predicate on the file row) selects files; ``carry`` names
    further file-level columns to copy to every hand.

    Files are selected inside the explode rather than with a filter: a filter
    on columns derived from the parsed hands would be pushed below their
    projection and repeat the parse.
    """
    hands = F.col("hands") if keep is None else F.filter("hands", keep)
    if only is not None:
        hands = F.when(only, hands)
    return explode_kept(files, hands, "h", ["source_file", *CONTEXT_COLUMNS, *carry]).select(
        "source_file",
        *CONTEXT_COLUMNS,
        *carry,
        F.col("h.hand_pos").alias("hand_pos"),
        F.col("h.HandID").alias("HandID"),
        F.col("h.text").alias("text"),
        *[F.col(f"h.{c}").alias(c) for c in HAND_HEADER_COLUMNS],
        F.col("h.problems").alias("problems"),
    )
