"""Words of whole Arrow batches as 64-bit numbers, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased.  Texts are handled in blocks cut
at white space, so memory follows the block size and not the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Characters of scripts that set no spaces between words: Han and kana, with about
# two to a word; Thai, Lao, Tibetan, Burmese and Khmer, with about four.
HAN = "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
THAI = "\u0e00-\u109f\u1780-\u17ff"
MARKS = "\u3001-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65“”‘’…—"
UNSPACED = re.compile(f"[{HAN}{THAI}]")
_HAN, _THAI, _MARKS = re.compile(f"[{HAN}]"), re.compile(f"[{THAI}]"), re.compile(f"[{MARKS}]")


def count_words(text: str) -> float:
    """Words of a text in any script, from its characters where no spaces part them."""
    text, han = _HAN.subn(" ", text)
    text, thai = _THAI.subn(" ", text)
    return len(_MARKS.sub(" ", text).split()) + han / 2 + thai / 4


def mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of ``h`` spread over all 64 bits (an invertible mix)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, piece) of ``data``, each cut at white space once it is BLOCK long."""
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + BLOCK)
        if end < n:
            found = [p for p in (data.rfind(c, at, end) for c in (b" ", b"\n", b"\t")) if p > at]
            if found:
                end = max(found) + 1
            else:  # one very long word: go on to its end
                found = [p for p in (data.find(c, end) for c in (b" ", b"\n", b"\t")) if p >= 0]
                end = min(found) + 1 if found else n
        yield at, data[at:end]
        at = end


def word_numbers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start offset and the 64-bit number of every word of ``data``."""
    starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, piece in _blocks(data.lower()):
        b = np.frombuffer(piece, np.uint8)
        solid = ~_SPACE[b]
        edge = np.diff(solid.astype(np.int8), prepend=0, append=0)
        s, e = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(s):
            continue
        length = e - s
        powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
        letters = b[solid]
        first = np.cumsum(length) - length
        place = np.arange(len(letters)) - np.repeat(first, length)
        h = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], first)
        starts.append(s + at)
        numbers.append(mixed(h))
    return np.concatenate(starts), np.concatenate(numbers)


def batch_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, its start within the text, its number), in text order;
    a null text has no words."""
    sizes = np.array([len(t) if t else 0 for t in texts], np.int64) + 1
    begins = np.cumsum(sizes) - sizes
    starts, numbers = word_numbers(b"\n".join(t or b"" for t in texts))
    rows = np.searchsorted(begins, starts, side="right") - 1
    return rows, starts - begins[rows] if len(rows) else starts, numbers


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``size`` bytes of text in the last column, so that
    numbers for each word stay few at a time; a longer text is alone."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.columns[-1]])
        cuts = np.flatnonzero(np.diff(sizes // size)) + 1 if len(sizes) else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
