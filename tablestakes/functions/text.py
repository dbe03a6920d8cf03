"""Column-expression builders over log text.

Every function takes Columns and returns a Column, so the same rule can be
applied to a top-level column or to a lambda variable inside ``transform``.
Patterns are constant literals: Spark compiles each once per task.  Player
names are arbitrary text and never go into a pattern; they are matched by
equality or ``startswith`` instead.  Names can hold characters that Java takes for
line ends, so patterns with ``.``, ``^`` or ``$`` carry the flag ``(?d)``: only a line
feed ends a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line markers of the log format.
HAND_START = "PokerStars Hand #"
HOLE_CARDS = "*** HOLE CARDS ***"
FLOP = "*** FLOP ***"
TURN = "*** TURN ***"
RIVER = "*** RIVER ***"
SUMMARY = "*** SUMMARY ***"
SECTION = "*** "

# A card: rank then suit.
CARD_RX = r"[23456789TJQKA][shdc]"
# A plain amount: digits with an optional decimal part.
NUM_RX = r"\d+(?:\.\d+)?"
# An amount as written after a verb: digit groups joined by '.' or ','.
WRITTEN_NUM_RX = r"\d+(?:[.,]\d+)*"
# A moment on the header line.
MOMENT_RX = r"\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}"
# A header seat line: seat number, name, chips, optional bounty.
SEAT_RX = r"(?d)^Seat (\d+): (.*) \((\d+(?:\.\d+)?) in chips(?:, [$€£]?(\d+(?:\.\d+)?) bounty)?"
# A summary seat line.
SUMMARY_SEAT_RX = r"^Seat (\d+): "


def nullif_empty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``c``, group ``group``; NULL when absent."""
    return nullif_empty(F.regexp_extract(c, pattern, group))


def to_double(c: Column) -> Column:
    """Lenient decimal read of text: NULL when empty or not a number."""
    return c.try_cast("double")


def exact_double(c: Column) -> Column:
    """Decimal text read exactly (via decimal) and returned as double."""
    return c.try_cast("decimal(30,6)").cast("double")


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def second_line(text: Column) -> Column:
    return F.substring_index(F.substring_index(text, "\n", 2), "\n", -1)


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def marker_index(lines: Column, marker: str) -> Column:
    """1-based index of the first line starting with ``marker``; 0 if none."""
    return F.array_position(F.transform(lines, lambda l: F.startswith(l, F.lit(marker))), True)


def lines_before(lines: Column, idx: Column) -> Column:
    """Lines before index ``idx`` (1-based), or all lines when ``idx`` is 0."""
    return F.when(idx > 0, F.slice(lines, F.lit(1), idx - 1)).otherwise(lines)


def section_lines(lines: Column, star_flags: Column, start: Column) -> Column:
    """Lines after the marker at ``start`` up to the next line starting '*** '.

    ``star_flags`` marks every line starting '*** '.  Empty when ``start`` is 0.
    """
    n = F.size(lines)
    rest = F.slice(lines, start + 1, F.greatest(n - start, F.lit(0)))
    rest_flags = F.slice(star_flags, start + 1, F.greatest(n - start, F.lit(0)))
    k = F.array_position(rest_flags, True)
    body = F.when(k > 0, F.slice(rest, F.lit(1), k - 1)).otherwise(rest)
    return F.when(start > 0, body).otherwise(F.array().cast("array<string>"))


def lines_after(lines: Column, start: Column) -> Column:
    """Lines after the marker at ``start`` to the end; empty when ``start`` is 0."""
    n = F.size(lines)
    return F.when(start > 0, F.slice(lines, start + 1, F.greatest(n - start, F.lit(0)))).otherwise(
        F.array().cast("array<string>")
    )


def cards_in(c: Column) -> Column:
    """All cards in ``c``, in order."""
    return F.regexp_extract_all(c, F.lit(f"({CARD_RX})"), 1)


def strip_trailing_blank_lines(text: Column) -> Column:
    """Remove trailing lines that are empty or white space only."""
    return F.regexp_replace(text, r"(?<![\s\h])([\h\x0B\f]*+)\n[\s\h]*+\z", "$1")


def rtrim_space(c: Column) -> Column:
    """Remove trailing white space of any kind."""
    return F.regexp_replace(c, r"(?<![\s\h])[\s\h]++\z", "")


def player_rest(lines: Column, prefix: Column) -> Column:
    """The text after ``prefix`` of every line starting with it, in order."""
    n = F.length(prefix)
    return F.transform(
        F.filter(lines, lambda l: F.startswith(l, prefix)),
        lambda l: l.substr(n + F.lit(1), F.lit(1 << 30)),
    )
