"""Benchmark passages inside training texts, even where words were replaced.

A spaced seed is a mask over neighbouring words: the words it selects are
hashed, the others are ignored and may differ.  The three masks below were
chosen so that any 13 words with at most two replaced ones still agree on one
of them.  Training texts are hashed in the tasks that read them and only places
that can match the benchmark leave them; the stretch of words around each hit
is then compared word by word.  Benchmark passages too short for that are found
whole, by one hash of all their words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablestakes.llm.words import MARKS, UNSPACED, batch_words, count_words, mixed, slices
from tablestakes.session import frozen

PASSAGE = 13
REPLACED = 2
MASKS = ((0, 1, 2, 4, 5, 8, 9), (0, 1, 3, 6, 8, 9, 10), (0, 1, 2, 3, 5, 6, 7))
MAX_FILTER_BITS = 1 << 27  # 16 MB broadcast at most; a fuller filter lets more places through
_BUCKET = 1 << 15
_SLICE = 4 << 20


_MARKS = re.compile(f"[{MARKS}]")
_BLANK = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_SEEDS = pa.list_(pa.struct([("at", pa.int64()), ("hash", pa.int64())]))


def _letters(text: str | None) -> bytes | None:
    """Lower-cased text whose ASCII punctuation is blank.  In scripts without spaces
    every character becomes a word, and their punctuation is blank too."""
    if text and not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", _MARKS.sub(" ", text))
    return text.lower().encode().translate(_BLANK) if text else None


def seeds(numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of every masked place that lies within one row."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for k, mask in enumerate(MASKS):
        n = len(numbers) - mask[-1]
        if n > 0:
            h = np.full(n, k, np.uint64)
            for offset in mask:
                h = h * np.uint64(0x100000001B3) + numbers[offset : offset + n]
            at = np.flatnonzero(rows[:n] == rows[mask[-1] :])
            places.append(at)
            hashes.append(mixed(h[at]))
    return np.concatenate(places), np.concatenate(hashes)


def whole_hashes(numbers: np.ndarray, rows: np.ndarray, lengths: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of every run of so many words that lies within one row."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    h = np.full(len(numbers), len(MASKS), np.uint64)
    for n in range(1, min(max(lengths, default=0), len(numbers)) + 1):
        h = h[: len(numbers) - n + 1] * np.uint64(0x100000001B3) + numbers[n - 1 :]
        if n in lengths:
            at = np.flatnonzero(rows[: len(h)] == rows[n - 1 :])
            places.append(at)
            hashes.append(mixed(h[at]))
    return np.concatenate(places), np.concatenate(hashes)


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


def _pairs(at: np.ndarray, hashes: np.ndarray) -> list[dict]:
    return [{"at": p, "hash": h} for p, h in zip(at.tolist(), hashes.view(np.int64).tolist())]


def _benchmark_items(benchmark: DataFrame, id: str, text: str) -> DataFrame:
    """(item, least, item_words, item_seeds) of every passage that has words.  ``least``
    is how many of its words, which may be single characters, are as long as PASSAGE
    words; it is null for shorter passages, whose only seed is the hash of the whole."""
    schema = pa.schema([("item", _arrow(benchmark, id)), ("least", pa.int64()), ("item_words", pa.list_(pa.int64())), ("item_seeds", _SEEDS)])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_letters(t) for t in batch.column(1).to_pylist()]
            rows, _, numbers = batch_words(texts)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            out = []
            for item, text, a, b in zip(batch.column(0).to_pylist(), texts, ends, ends[1:]):
                if b > a:
                    least = math.ceil(PASSAGE * (b - a) / count_words(text.decode())) if UNSPACED.search(text.decode()) else PASSAGE
                    long = b - a >= least
                    found = _pairs(*(seeds(numbers[a:b], rows[a:b]) if long else whole_hashes(numbers[a:b], rows[a:b], {int(b - a)})))
                    out.append({"item": item, "least": least if long else None, "item_words": numbers[a:b].view(np.int64), "item_seeds": found})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    kind = benchmark.schema[id].dataType.simpleString()
    rows = benchmark.select(F.col(id).alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"item {kind}, least long, item_words array<long>, item_seeds array<struct<at: long, hash: long>>")


def _benchmark_filter(items: DataFrame) -> np.ndarray:
    """A packed bit filter with two bits for each benchmark seed, put together by
    Spark's bitmap aggregates.  It has 64 bits a seed, up to MAX_FILTER_BITS."""
    n = items.agg(F.sum(F.size("item_seeds"))).first()[0] or 0
    size = min(MAX_FILTER_BITS, max(_BUCKET, 1 << (64 * n).bit_length()))
    top = F.lit(size - 1).cast("long")
    places = F.array(F.col("hash").bitwiseAND(top), F.shiftrightunsigned("hash", 32).bitwiseAND(top))
    bits = items.select(F.explode("item_seeds.hash").alias("hash")).select(F.explode(places).alias("place"))
    maps = bits.groupBy(F.expr(f"place div {_BUCKET}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % _BUCKET).alias("bits")
    )
    packed = np.zeros(size // 8, np.uint8)
    for row in maps.collect():
        at = row.bucket * _BUCKET // 8
        packed[at : at + _BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return packed


def _in_filter(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    top = np.uint64(8 * len(packed) - 1)
    hit = np.ones(len(hashes), bool)
    for place in (hashes & top, (hashes >> np.uint64(32)) & top):
        hit &= (packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return hit


def _stretches(docs: DataFrame, packed: np.ndarray, lengths: set[int], id: str, text: str) -> DataFrame:
    """(doc, first, words, seeds, whole): stretches of words that may hold benchmark
    passages, with the seeds found in them and a passage's length on either side.
    Places that may be a whole passage of one of ``lengths`` are in rows of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(packed)
    schema = pa.schema([("doc", _arrow(docs, id)), ("first", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", _SEEDS), ("whole", _SEEDS)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE):
            rows, _, numbers = batch_words([_letters(t) for t in batch.column(1).to_pylist()])
            at, hashes = seeds(numbers, rows)
            hit = np.flatnonzero(_in_filter(shared.value, hashes))
            hit = hit[np.argsort(at[hit], kind="stable")]
            at, hashes = at[hit], hashes[hit]
            apart = (np.diff(at) > 2 * PASSAGE) | (np.diff(rows[at]) > 0)
            cuts = [0, *(np.flatnonzero(apart) + 1), len(at)] if len(at) else []
            out = []
            for a, b in zip(cuts, cuts[1:]):
                row = rows[at[a]]
                begin, end = np.searchsorted(rows, [row, row + 1])
                low, high = max(begin, at[a] - PASSAGE), min(end, at[b - 1] + 2 * PASSAGE)
                out.append({
                    "doc": batch.column(0)[int(row)].as_py(), "first": low - begin,
                    "words": numbers[low:high].view(np.int64), "seeds": _pairs(at[a:b] - low, hashes[a:b]), "whole": [],
                })
            at, hashes = whole_hashes(numbers, rows, lengths)
            hit = np.flatnonzero(_in_filter(shared.value, hashes))
            hit = hit[np.argsort(at[hit], kind="stable")]
            at, hashes = at[hit], hashes[hit]
            cuts = [0, *(np.flatnonzero(np.diff(rows[at])) + 1), len(at)] if len(at) else []
            for a, b in zip(cuts, cuts[1:]):
                row = rows[at[a]]
                places = _pairs(at[a:b] - np.searchsorted(rows, row), hashes[a:b])
                out.append({"doc": batch.column(0)[int(row)].as_py(), "first": 0, "words": [], "seeds": [], "whole": places})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(found, f"doc {kind}, first long, words array<long>, seeds array<struct<at: long, hash: long>>, whole array<struct<at: long, hash: long>>")


def overlaps(words: np.ndarray, item: np.ndarray, shift: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, equal words) of the stretches of ``words`` that agree with
    ``item`` laid ``shift`` words to the left: every PASSAGE neighbours in them
    have at most REPLACED differing words."""
    start, end = max(0, -shift), min(len(words), len(item) - shift)
    if end - start < PASSAGE:
        return
    same = np.concatenate([[0], np.cumsum(words[start:end] == item[start + shift : end + shift])])
    good = np.flatnonzero(same[PASSAGE:] - same[:-PASSAGE] >= PASSAGE - REPLACED)
    for run in np.split(good, np.flatnonzero(np.diff(good) > 1) + 1):
        if len(run):
            a, b = int(run[0]), int(run[-1]) + PASSAGE
            yield start + a, b - a, int(same[b] - same[a])


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Where texts repeat 13 or more words of a benchmark passage in order, with
    at most two of any 13 neighbouring words replaced.

    Case and ASCII punctuation don't count.  Texts without such a place do not
    appear; one place can overlap several items.  Null and empty texts have no
    words.  Benchmark passages of under 13 words are found where a text has them
    whole, without a replaced word; leave out of ``benchmark`` what is too common to
    tell anything, such as an answer of one word.  Repeated rows repeat their places;
    other columns are not looked at.

    In scripts without spaces each character is a word of the result, and passages
    need more of them: 26 in Chinese and Japanese, 52 in Thai and the like.

    Returns (``id``, ``item_id``, first_word, n_words, n_equal), with words
    counted from 0 in the text.
    """
    items = frozen(_benchmark_items(benchmark, item_id, item_text), "benchmark-items")
    short = items.where("least IS NULL").select("item", F.size("item_words").cast("long").alias("n"), F.col("item_seeds")[0]["hash"].alias("hash"))
    lengths = {r.n for r in short.select("n").distinct().collect()}  # each under the 52 of PASSAGE words
    found = _stretches(docs, _benchmark_filter(items), lengths, id, text).withColumn("stretch", F.monotonically_increasing_id())
    found = frozen(found, "stretches")
    whole = found.select("doc", F.inline("whole").alias("at", "hash")).join(short, "hash")
    whole = whole.select("doc", "item", F.col("at").alias("first_word"), F.col("n").alias("n_words"), F.col("n").alias("n_equal"))
    theirs = items.where("least IS NOT NULL").select("item", F.inline("item_seeds").alias("item_at", "hash"))
    ours = found.select("stretch", F.inline("seeds").alias("at", "hash"))
    meets = ours.join(theirs, "hash").select("stretch", "item", (F.col("item_at") - F.col("at")).alias("shift")).distinct()
    pairs = meets.join(found.drop("seeds", "whole"), "stretch").join(items.drop("item_seeds"), "item")
    schema = pa.schema([("doc", _arrow(docs, id)), ("item", _arrow(benchmark, item_id)), *((c, pa.int64()) for c in ("first_word", "n_words", "n_equal"))])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, item, least, first, shift, words, item_words in zip(*batch.columns):
                for start, n, equal in overlaps(words.values.to_numpy(), item_words.values.to_numpy(), shift.as_py()):
                    if n >= least.as_py():
                        out.append((doc.as_py(), item.as_py(), first.as_py() + start, n, equal))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema=schema)

    kinds = f"doc {docs.schema[id].dataType.simpleString()}, item {benchmark.schema[item_id].dataType.simpleString()}"
    checked = pairs.select("doc", "item", "least", "first", "shift", "words", "item_words").mapInArrow(
        verified, f"{kinds}, first_word long, n_words long, n_equal long"
    )
    return checked.unionByName(whole).withColumnsRenamed({"doc": id, "item": item_id})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the texts that overlap a benchmark passage; rows without an id stay."""
    leaked = frozen(benchmark_overlaps(docs, benchmark, id=id, **settings).select(id).distinct(), "contaminated")
    return docs.join(leaked, id, "left_anti")
