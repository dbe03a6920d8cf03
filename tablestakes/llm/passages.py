"""Runs of lines and sentences that repeat across a corpus, kept only where they come first.

Every unit long enough is normalised and hashed in the task that reads its
text.  The digests are grouped over the whole corpus to find the earliest place
of each, and every other place is removed by its character offsets, so the rest
of a text stays as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablestakes.llm.columns import free_name
from tablestakes.llm.words import HAN, MARKS, THAI, UNSPACED, count_words
from tablestakes.session import frozen

MIN_WORDS = 10
HOT = 1000
SPREAD = 256
_ENDS = re.compile(r"[.!?\n](?:(?<=\n)\s*|\s+)")
# Thai and Lao part sentences by a space.
_UNSPACED_ENDS = re.compile(r"[.!?]\s+|[。！？｡།။។]+[」』”’）]*\s*|(?<=[฀-໿]) +|\n\s*")
_UNSPACED_GAP = re.compile(rf"(?<=[{HAN}{THAI}{MARKS}])\s+(?=[{HAN}{THAI}{MARKS}])")


def _digest(words: str) -> bytes:
    return hashlib.blake2b(words.encode(), digest_size=16).digest()


def _pieces(text: str, ends: re.Pattern) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether a sentence or paragraph ends there) of what lies between
    sentence ends and line feeds."""
    start = 0
    for m in ends.finditer(text):
        feed = text.find("\n", m.start(), m.end())
        if feed < 0:
            yield start, m.end(), True
            start = m.end()
        else:
            last = text.rfind("\n", feed, m.end())
            yield start, feed, feed > m.start() or last > feed
            start = last + 1
    yield start, len(text), True


def _runs(cuts: list[int], before: list[float], least: float) -> Iterator[tuple[int, int]]:
    """Every stretch between two of ``cuts`` that has ``least`` words, but fewer
    without its first or without its last part.  Together they cover all of any
    longer stretch.  ``before`` has the number of words before each cut."""
    a = 0
    for b in cuts[1:]:
        if before[b] - before[cuts[a]] < least:
            if a:
                yield cuts[a - 1], b
            continue
        while before[b] - before[cuts[a]] >= least:
            yield cuts[a], b
            a += 1


def units_of(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """(start, length, digest) of every unit of ``min_words`` words or more.

    A unit is a run of neighbouring lines and sentences that is just long enough:
    without its first or without its last one it would be too short.  A passage
    thus has units of its own, whatever stands around it and however short its lines
    are.  Runs of whole sentences are also taken without regard to single line feeds, so a
    passage may be wrapped at another width.  Case and the kind and amount of white
    space don't count.  Scripts without spaces are measured by their characters.
    """
    unspaced = not text.isascii() and UNSPACED.search(text)
    spans, texts, before, sentences = [], [], [0], [0]
    for start, end, whole in _pieces(text, _UNSPACED_ENDS if unspaced else _ENDS):
        if words := text[start:end].lower().split():
            spans.append((start, end))
            texts.append(" ".join(words))
            before.append(before[-1] + (count_words(texts[-1]) if unspaced else len(words)))
        if whole and sentences[-1] < len(spans):
            sentences.append(len(spans))
    if before[-1] < min_words:
        return
    runs = dict.fromkeys(_runs(list(range(len(before))), before, min_words))
    if len(sentences) < len(before):
        runs |= dict.fromkeys(_runs(sentences, before, min_words))
    for a, b in runs:
        run = " ".join(texts[a:b])
        start = spans[a][0]
        yield start, spans[b - 1][1] - start, _digest(_UNSPACED_GAP.sub("", run) if unspaced else run)


def _units(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    schema = pa.schema([("doc", to_arrow_type(docs.schema[id].dataType)), ("start", pa.int64()), ("length", pa.int64()), ("digest", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column(1)):
                units = list(units_of(text.as_py() or "", min_words))
                found += units
                rows += [k] * len(units)
            starts, lengths, digests = zip(*found) if found else ((), (), ())
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.binary())], schema=schema)

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"doc {docs.schema[id].dataType.simpleString()}, start long, length long, digest binary")


def repeated_passages(docs: DataFrame, *, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every place of a run of lines or sentences that has an equal one earlier in the corpus.

    Texts are ranked by ``id``, places within a text by their offset; the first
    place of a unit is not returned, nor are places that overlap it.  Units of fewer than ``min_words`` words are
    left alone, since unrelated texts share them.  Null and empty texts have no
    units, rows without an id none that could be removed.  Rows that repeat an
    id are one text of that id: equal places in them count once.

    Returns (``id``, start, length, first_id, first_start), with character offsets
    in the text.  Places in one text can overlap.
    """
    units = frozen(_units(docs.where(F.col(id).isNotNull()), id, text, min_words), "units")
    place = F.struct("doc", "start", "length")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    first = frozen(first.where("first < last").select("digest", "first", "n"), "repeated-units")
    # Fewer than HOT units can each be over 1/HOT of all repeated places, so their
    # list is small; their places are dealt to SPREAD groups instead of one.
    places = first.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(first.where(F.col("n") * HOT > places).select("digest", F.lit(SPREAD).alias("spread")))
    spread = F.coalesce("spread", F.lit(1))
    dealt = units.join(hot, "digest", "left").withColumn("deal", F.pmod(F.xxhash64("doc", "start"), spread).cast("int"))
    first = first.join(hot, "digest", "left").select("digest", "first", F.explode(F.sequence(F.lit(0), spread - 1)).alias("deal"))
    later = dealt.join(first, ["digest", "deal"]).where(place > F.col("first"))
    overlapping = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("start") < F.col("first.start") + F.col("first.length"))
    later = later.where(~overlapping).distinct()
    return later.select(
        F.col("doc").alias(id), "start", "length", F.col("first.doc").alias("first_" + id), F.col("first.start").alias("first_start")
    )


def without(text: str | None, starts: list[int] | None, lengths: list[int] | None) -> str | None:
    """``text`` without the given places, which may overlap; where a whole line goes,
    so does the line feed that ends it."""
    if text is None or starts is None:
        return text
    spans: list[list[int]] = []
    for start, length in sorted(zip(starts, lengths)):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], start + length)
        else:
            spans.append([start, start + length])
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        whole = (start == 0 or text[start - 1] == "\n") and text[end : end + 1] == "\n"
        at = end + whole
    return "".join([*kept, text[at:]])


def without_repeated_passages(docs: DataFrame, *, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage removed from all texts but the first.

    Texts without a repeated passage are unchanged, byte for byte.  Texts that lose
    all their words are dropped.  Columns and their order stay.
    """
    spans = repeated_passages(docs, id=id, text=text, min_words=min_words)
    cuts = free_name(docs, "cuts")
    spans = frozen(spans.groupBy(id).agg(F.collect_list(F.struct("start", "length")).alias(cuts)), "repeated-passages")

    @F.pandas_udf("string")
    def trimmed(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([without(*row) for row in zip(texts, starts, lengths)], dtype=object)

    joined = docs.join(spans, id, "left")
    shorter = F.when(F.col(cuts).isNull(), F.col(text)).otherwise(trimmed(text, f"{cuts}.start", f"{cuts}.length"))
    out = joined.withColumn(text, shorter).where(F.col(cuts).isNull() | F.col(text).rlike(r"\S"))
    return out.select(docs.columns)
