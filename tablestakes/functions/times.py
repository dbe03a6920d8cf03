"""Hand start times: Eastern wall clock to a fixed UTC+1 clock.

A header line carries one or two moments, ``yyyy/MM/dd H:mm:ss``.  The
Eastern one (``[... ET]``, or the one followed by `` ET``) is read as New York
time with its daylight saving and shown at a fixed UTC+1 offset, never with
summer time.  A repeated autumn hour takes its first (daylight) occurrence,
which is what ``convert_timezone`` does; a time inside the skipped spring hour
counts as 03:00:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestakes.functions.text import MOMENT_RX

EASTERN_ZONE = "America/New_York"
# A fixed offset, not a named zone: a named central European zone would add summer time.
TARGET_OFFSET = "+01:00"

_PARTS_RX = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
_BRACKETED_ET_RX = rf"\[({MOMENT_RX}) ET\]"
_PLAIN_ET_RX = rf"({MOMENT_RX}) ET(?![A-Za-z])"
_LOCAL_RX = rf"({MOMENT_RX}) ?([A-Za-z]*)[^\[\]\n]*\[{MOMENT_RX} ET\]"


def parse_moment(m: Column) -> Column:
    """A ``yyyy/MM/dd H:mm:ss`` text as TIMESTAMP_NTZ; NULL when absent or invalid."""
    parts = F.split(m, "[/ :]")
    fields = [F.get(parts, i).try_cast("int") for i in range(6)]
    return F.when(m.rlike(_PARTS_RX), F.call_function("try_make_timestamp_ntz", *fields))


def eastern_moment(line: Column) -> Column:
    """The Eastern moment text of a header line, NULL if none."""
    bracketed = F.regexp_extract(line, _BRACKETED_ET_RX, 1)
    plain = F.regexp_extract(line, _PLAIN_ET_RX, 1)
    return F.when(bracketed != "", bracketed).when(plain != "", plain)


def eastern_to_cet(et: Column) -> Column:
    """New York wall clock (TIMESTAMP_NTZ) to the fixed UTC+1 wall clock."""
    cet = F.convert_timezone(F.lit(EASTERN_ZONE), F.lit(TARGET_OFFSET), et)
    back = F.convert_timezone(F.lit(TARGET_OFFSET), F.lit(EASTERN_ZONE), cet)
    # A skipped wall-clock time does not survive the round trip: move it to the end of the gap.
    gap_end = F.call_function(
        "try_make_timestamp_ntz", F.year(et), F.month(et), F.dayofmonth(et), F.hour(et) + 1, F.lit(0), F.lit(0)
    )
    clamped = F.convert_timezone(F.lit(EASTERN_ZONE), F.lit(TARGET_OFFSET), gap_end)
    return F.when(back != et, clamped).otherwise(cet)


def hand_start_cet(line: Column) -> Column:
    return eastern_to_cet(parse_moment(eastern_moment(line)))


def hand_start_local(line: Column) -> Column:
    """The owner's clock: the unbracketed moment, only when the line has two."""
    return parse_moment(F.regexp_extract(line, _LOCAL_RX, 1))


def hand_timezone(line: Column) -> Column:
    z = F.regexp_extract(line, _LOCAL_RX, 2)
    return F.when(z != "", z)
