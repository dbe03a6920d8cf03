"""Ranked lexical search: the best texts for each of a set of queries.

Texts are read once.  Each leaves its length and how often it has the terms that any
query asks for, from which the statistics of all texts are counted.  Then every block
of texts is searched for every query without looking a text up: lists of a term's
texts, highest impact first, are read side by side.  What has been read of a text is
the least it can score; what its unread lists can still give, at most their next
impact each, is added for the most.  Texts that can't reach the best ones any more
are left out, and reading ends once the scores of the rest are settled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablestakes.session import frozen

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
STRIPE = 1 << 20
QUERY_BYTES = 16 << 20
FIRST_READ = 64
# How strongly length counts, in percent, and how soon repeats of a term count less.
LENGTH_SHARE = 75
SATURATION = 8
SCALE = 1_000_000_000


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8 with A-Z in lower case, a stripe at a time."""
    at, end = 0, len(text or b"")
    while at < end:
        cut = min(end, at + STRIPE)
        while cut < end and text[cut] not in _SEPARATORS:
            cut += 1
        yield text[at:cut].lower().translate(_SPACES).split()
        at = cut


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): the number of terms of each text that has any, and how
    often it has those of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                size, counts = 0, Counter()
                for part in terms(value.as_py()):
                    size += len(part)
                    counts.update(map(number, part))
                counts.pop(None, None)
                sizes.append(size)
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([list(c.keys()) for c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for c in found], pa.list_(pa.int64())),
                ],
                ["id", "n", "terms", "counts"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(counted, f"id {kind}, n long, terms array<int>, counts array<long>").where("n > 0")


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, score) of the ``top`` of ``size`` texts by the sum of their impacts, and of
    all with the same score as the last of them; none with a sum of 0.

    ``lists`` holds (texts, impacts) with the highest impact first, each text once."""
    texts = np.arange(size)  # still in the running
    place = np.arange(size)  # where each text stands among them, or -1
    low = np.zeros(size, np.int64)
    unread = np.ones((len(lists), size))
    start, end = 0, FIRST_READ
    while True:
        following = np.zeros(len(lists))
        for k, (who, impact) in enumerate(lists):
            at = place[who[start:end]]
            here = at >= 0
            at = at[here]
            low[at] += impact[start:end][here]
            unread[k, at] = 0
            following[k] = impact[end] if end < len(impact) else 0
        # Sums stay far below 2**53, where floating point is exact.
        high = low + (following @ unread).astype(np.int64)
        least = max(1, int(np.partition(low, -top)[-top])) if len(low) > top else 1
        stay = high >= least
        texts, low, high, unread = texts[stay], low[stay], high[stay], unread[:, stay]
        if (low == high).all():
            return texts, low
        place = np.full(size, -1)
        place[texts] = np.arange(len(texts))
        start, end = end, end * 4


def _impact_lists(batch: pa.RecordBatch, weights: np.ndarray, texts: int, length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the texts of the batch that have it and their impacts, highest first."""
    n = batch.column(1).to_numpy()
    term_lists, count_lists = batch.column(2), batch.column(3)
    term, count = (c.flatten().to_numpy(zero_copy_only=False) for c in (term_lists, count_lists))
    who = np.repeat(np.arange(batch.num_rows), pc.list_value_length(term_lists).to_numpy(zero_copy_only=False))
    norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n * texts // length
    impact = weights[term] * (SCALE * count // (1000 * count + SATURATION * norm[who]))
    order = np.lexsort((-impact, term))
    term, who, impact = term[order], who[order], impact[order]
    cuts = np.flatnonzero(np.diff(term)) + 1
    return {int(t[0]): (w, i) for t, w, i in zip(np.split(term, cuts), np.split(who, cuts), np.split(impact, cuts)) if len(t)}


def _search_portion(docs: DataFrame, queries: list[tuple[int, bytes]], top: int) -> DataFrame:
    """(query, id, score): the best texts of every block for each of a portion of queries."""
    vocabulary: dict[bytes, int] = {}
    wanted = {q: Counter(vocabulary.setdefault(t, len(vocabulary)) for part in terms(text) for t in part) for q, text in queries}
    rows = frozen(_postings(docs, vocabulary), "term-counts")
    texts, length = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
            lists = _impact_lists(batch, weights, texts, length)
            found = [(np.zeros(0, np.int64),) * 3]
            for query, counts in wanted.items():
                asked = [(lists[t][0], lists[t][1] * k) for t, k in counts.items() if t in lists]
                if asked:
                    who, score = best_of_lists(asked, batch.num_rows, top)
                    best = np.lexsort((who, -score))[:top]
                    found.append((np.full(len(best), query), who[best], score[best]))
            query, who, score = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(query), batch.column(0).take(pa.array(who)), pa.array(score)], ["query", "id", "score"])

    return rows.mapInArrow(searched, f"query long, id {rows.schema['id'].dataType.simpleString()}, score long")


def search(
    docs: DataFrame, queries: DataFrame, *, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", top: int = 10
) -> DataFrame:
    """The ``top`` best texts of ``docs`` for every row of ``queries``.

    A text's score adds up the weights of the query's terms, repeats included: rare
    terms weigh more, repeats in the text count less and less, and long texts less than
    short ones.  All is whole-number arithmetic, so scores are the same everywhere.
    Only scores above 0 are returned; equal ones rank by ascending ``id``, rows without
    an id last.

    Null texts have no terms, and queries without any find nothing.  Repeated rows of
    either table are searched and found as often as they occur; other columns are not
    looked at.  Queries are taken in portions of about QUERY_BYTES of text, each of which
    reads the texts anew, so their number is not limited by memory.

    Returns (``query_id``, rank, ``id``, score).
    """
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).cast("binary").alias("text"))
    asked = frozen(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // QUERY_BYTES + 1
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    found = None
    for portion in range(portions):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(portions)) == portion).select("query", "text").collect()
        part = _search_portion(texts, [(r.query, bytes(r.text or b"")) for r in rows], top)
        found = part if found is None else found.union(part)
    # Spark keeps the top rows of each task before it brings a query's rows together.
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = asked.select("query", "query_id")
    return ranked.join(names, "query").select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score")
