"""Scores of texts under an n-gram language model learned from the corpus.

The model is an interpolated bigram model with modified Kneser-Ney smoothing.
Spark counts it: tasks count the word pairs of the texts they read, pairs are
shuffled in packed arrays by their first word, summed, and their second words
shuffled once more for the lower order.  The counts are stored as arrays sorted
by hash in the shared work folder.  Workers map these files into memory, so the
pages that texts touch are shared by all tasks of a machine.

The model grows with its training text: about 12 bytes for each distinct pair.
The work folder must be one that executors can open as a path, such as a mounted
shared folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.llm.words import batch_words, mixed, slices
from tablestakes.session import frozen, work_dir

END = np.uint64(0x5CB3A5D7E1F09A4B)  # stands for the end of a text, and precedes its first word
BUCKET_BYTES = 32 << 20  # of text, for each bucket of pairs
SLICE_BYTES = 16 << 20
HOT_SHARE = 0.001
_BLOB = "bucket int, a binary, b binary, c binary, d binary"
_BLOB_SCHEMA = pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in "abcd")])


class Model(NamedTuple):
    """Where the counts lie, and what holds for all of them."""

    path: str
    bits: int  # buckets are the first bits of a hash
    hot: np.ndarray  # sorted numbers of words whose pairs are dealt to all buckets
    hot_totals: np.ndarray  # for each: pairs, and followers seen once, twice and more often
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_classes: np.ndarray  # words that follow one, two and more words


def _pack(x: np.ndarray) -> bytes:
    return zstandard.compress(x.astype(np.uint32).tobytes(), 1)


def _unpack(x: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(x), np.uint32).astype(np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """(sorted distinct keys, index of the first row of each, sums of the values)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _buckets(before: np.ndarray, keys: np.ndarray, bits: int, hot: np.ndarray) -> np.ndarray:
    spread = np.where(np.isin(before, hot), keys, before)
    return (spread >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, token, token before it) of all texts, with END after each text's words."""
    rows, _, numbers = batch_words(texts)
    ends = np.searchsorted(rows, np.arange(len(texts)), side="right")
    tokens, rows = np.insert(numbers, ends, END), np.insert(rows, ends, np.arange(len(texts)))
    return rows, tokens, np.concatenate([[END], tokens[:-1]]).astype(np.uint64)


def _save(path: str, bucket: int, **columns: np.ndarray) -> None:
    """Whole files appear at once, so a repeated or lost task does no harm."""
    os.makedirs(path, exist_ok=True)
    for name, values in columns.items():
        part = f"{path}/.{name}-{bucket}-{os.getpid()}-{np.random.default_rng().integers(1 << 40)}"
        with open(part, "wb") as f:
            np.save(f, values)
        os.replace(part, f"{path}/{name}-{bucket}.npy")


def _local(path: str) -> str:
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory and can't open {path}; name a mounted shared folder in spark.checkpoint.dir")
    return unquote(url.path)


def _hot_words(texts: DataFrame) -> np.ndarray:
    """Every word that makes up over HOT_SHARE of all texts, and none of under half of that.
    They only decide how pairs are dealt to tasks, not what is counted.

    Tasks pass on the words over half the share of a slice of text.  What a word
    loses in other slices is under half the share of them, so the rest is enough."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            numbers = batch_words(batch.column(0).to_pylist())[2]
            words, counts = np.unique(numbers, return_counts=True)
            often = counts > HOT_SHARE / 2 * len(numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*words[often].view(np.int64), None], pa.int64()), pa.array([*counts[often], len(numbers)], pa.int64())], ["word", "n"]
            )

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(frequent, "word long, n long")
    counts = frozen(found.groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = counts.where("word IS NULL").first()
    hot = counts.where("word IS NOT NULL").where(F.col("n") > HOT_SHARE / 2 * (total.n if total else 0)).collect()
    return np.unique(np.append(np.array([r.word for r in hot], np.int64).view(np.uint64), END))


def _discounts(n: np.ndarray) -> np.ndarray:
    """How much to take off counts of 0, 1, 2 and more, from how many counts are
    1, 2, 3 and 4.  Kept above 0, so that unseen words keep some probability."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    off = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.05) for k, d in zip((1, 2, 3), off))])


def learn(docs: DataFrame, *, text: str = "text") -> Model:
    """Count the model over all texts of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    bits = max(0, int((size or 0) / BUCKET_BYTES).bit_length())
    hot = _hot_words(texts)
    path = _local(work_dir(spark, "bigrams"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            _, tokens, before = _tokens(batch.column(0).to_pylist())
            keys, first, counts = _summed(_pair_keys(before, tokens), np.ones(len(tokens), np.int64))
            before, tokens = before[first], tokens[first]
            order = np.lexsort((before, own := _buckets(before, keys, bits, hot)))
            before, tokens, counts, own = before[order], tokens[order], counts[order], own[order]
            cuts = np.searchsorted(own, np.arange((1 << bits) + 1))
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    u, followers = np.unique(before[a:b], return_counts=True)
                    yield pa.RecordBatch.from_pylist(
                        [{"bucket": bucket, "a": u.tobytes(), "b": _pack(followers), "c": tokens[a:b].tobytes(), "d": _pack(counts[a:b])}], schema=_BLOB_SCHEMA
                    )

    def sum_pairs(key: tuple, rows: pa.Table) -> pa.Table:
        numbers = lambda c: np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64)
        counts = lambda c: np.concatenate([_unpack(x) for x in rows.column(c).to_pylist()])
        before, words, n = np.repeat(numbers("a"), counts("b")), numbers("c"), counts("d")
        keys, first, n = _summed(_pair_keys(before, words), n)
        before, words = before[first], words[first]
        _save(path, key[0].as_py(), pair=keys, pair_count=n.astype(np.uint32))
        u, _, *totals = _summed(before, n, *((n == 1).astype(np.int64), (n == 2).astype(np.int64), (n > 2).astype(np.int64)))
        totals, spread = np.stack(totals, 1), np.isin(u, hot)
        _save(path, key[0].as_py(), context=u[~spread], context_total=totals[~spread])
        out = [{
            "bucket": -1, "a": u[spread].tobytes(), "b": totals[spread].tobytes(),
            "c": np.array([np.count_nonzero(n == k) for k in (1, 2, 3, 4)]).tobytes(), "d": b"",
        }]
        w, _, n, follows = _summed(words, n, np.ones(len(words), np.int64))
        cuts = np.searchsorted(_buckets(w, w, bits, hot[:0]), np.arange((1 << bits) + 1))
        out += [
            {"bucket": k, "a": w[a:b].tobytes(), "b": _pack(follows[a:b]), "c": n[a:b].tobytes(), "d": b""}
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
        ]
        return pa.Table.from_pylist(out, schema=_BLOB_SCHEMA)

    def sum_words(key: tuple, rows: pa.Table) -> pa.Table:
        numbers = np.frombuffer(b"".join(rows.column("a").to_pylist()), np.uint64)
        joined = lambda c: np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64)
        if key[0].as_py() < 0:
            u, _, *totals = _summed(numbers, *joined("b").reshape(-1, 4).T)
            out = {"a": u.tobytes(), "b": np.stack(totals, 1).astype(np.int64).tobytes(), "c": joined("c").reshape(-1, 4).sum(0).tobytes(), "d": b""}
        else:
            follows = np.concatenate([_unpack(x) for x in rows.column("b").to_pylist()])
            w, _, follows, n = _summed(numbers, follows, joined("c"))
            _save(path, key[0].as_py(), word=w, word_follows=follows, word_count=n)
            seen = [np.count_nonzero(follows == k) for k in (1, 2, 3, 4)]
            out = {"a": b"", "b": b"", "c": np.array([*seen, len(w), n.sum(), follows.sum()]).tobytes(), "d": b""}
        return pa.Table.from_pylist([{"bucket": key[0].as_py(), **out}], schema=_BLOB_SCHEMA)

    pairs = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count_pairs, _BLOB)
    summed = pairs.groupBy("bucket").applyInArrow(sum_pairs, _BLOB).groupBy("bucket").applyInArrow(sum_words, _BLOB)
    rows = {r.bucket: r for r in summed.collect()}  # a few numbers for each bucket
    if not rows:
        none = np.zeros(0, np.int64)
        return Model(path, 0, hot[:0], none.reshape(0, 4), 0, 0, 0, _discounts(np.zeros(4)), _discounts(np.zeros(4)), np.zeros(3))
    whole = rows.pop(-1)
    counts = sum(np.frombuffer(r.c, np.int64) for r in rows.values())
    classes = np.array([counts[0], counts[1], counts[4] - counts[0] - counts[1]])
    return Model(
        path, bits, np.frombuffer(whole.a, np.uint64), np.frombuffer(whole.b, np.int64).reshape(-1, 4), int(counts[5]), int(counts[4]), int(counts[6]),
        _discounts(np.frombuffer(whole.c, np.int64)), _discounts(counts[:4]), classes,
    )


class _Arrays:
    """Lookups in the sorted arrays of a model, mapped into memory."""

    def __init__(self, path: str, bits: int):
        self.path, self.bits, self.open = path, bits, {}

    def _column(self, name: str, bucket: int) -> np.ndarray | None:
        if (name, bucket) not in self.open:
            file = f"{self.path}/{name}-{bucket}.npy"
            self.open[name, bucket] = np.load(file, mmap_mode="r") if os.path.exists(file) else None
        return self.open[name, bucket]

    def find(self, name: str, keys: np.ndarray, buckets: np.ndarray, columns: dict[str, int]) -> list[np.ndarray]:
        """Values of ``columns`` (name: width) for ``keys``, 0 where there is none."""
        out = [np.zeros((len(keys), w), np.int64) for w in columns.values()]
        order = np.lexsort((keys, buckets))
        cuts = np.searchsorted(buckets[order], np.arange((1 << self.bits) + 1))
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            known = self._column(name, bucket) if b > a else None
            if known is not None and len(known):
                rows = order[a:b]
                at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
                hit = known[at] == keys[rows]
                for values, column in zip(out, columns):
                    found = self._column(f"{name}_{column}", bucket)[at[hit]]
                    values[rows[hit]] = found.reshape(len(found), values.shape[1])
        return out


def _log_probabilities(model: Model, arrays: _Arrays, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability, training count) of each token after the one before it."""
    words, at = np.unique(tokens, return_inverse=True)
    own = _buckets(words, words, model.bits, model.hot[:0])
    count, follows = (x[:, 0] for x in arrays.find("word", words, own, {"count": 1, "follows": 1}))
    total = arrays.find("context", words, own, {"total": 4})[0]
    if len(model.hot):
        place = np.minimum(np.searchsorted(model.hot, words), len(model.hot) - 1)
        total = np.where((model.hot[place] == words)[:, None], model.hot_totals[place], total)
    left = model.word_discounts[1:] @ model.word_classes / model.pairs if model.pairs else 1.0
    lower = (follows - model.word_discounts[np.minimum(follows, 3)]) / max(1, model.pairs) + left / (model.words + 1)

    keys, first, inverse = np.unique(_pair_keys(before, tokens), return_index=True, return_inverse=True)
    u, w = np.searchsorted(words, before[first]), at[first]
    pair = arrays.find("pair", keys, _buckets(before[first], keys, model.bits, model.hot), {"count": 1})[0][:, 0]
    seen = total[u, 0]
    back = np.where(seen > 0, total[u, 1:] @ model.pair_discounts[1:] / np.maximum(seen, 1), 1.0)
    p = (pair - model.pair_discounts[np.minimum(pair, 3)]) / np.maximum(seen, 1) + back * lower[w]
    return np.log10(p)[inverse], count[at]


def score(docs: DataFrame, model: Model, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text.

    Words are lower-cased (A-Z) runs of anything but ASCII white space; each text
    ends with one more token.  base_score is the sum of log10((c + 0.1) / (N + 0.1
    (V + 1))) with a token's count c, all N and V distinct training tokens; score is
    the model's.  Perplexity is 10 ** (-score / n_tokens).  A null text is empty.
    Repeated rows and rows without an id are each scored; other columns are not
    looked at.

    Returns (``id``, n_tokens, n_known, train_tokens, base_score, score).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        arrays = _Arrays(model.path, model.bits)
        for batch in slices(batches, SLICE_BYTES):
            if not batch.num_rows:
                continue
            rows, tokens, before = _tokens(batch.column(1).to_pylist())
            logs, counts = _log_probabilities(model, arrays, tokens, before)
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            sums = [np.bincount(rows, weights=x, minlength=batch.num_rows) for x in (np.ones(len(rows)), counts > 0, base, logs)]
            n, known = (pa.array(x.astype(np.int64)) for x in sums[:2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n, known, pa.array(np.full(batch.num_rows, model.tokens)), pa.array(sums[2]), pa.array(sums[3])], names
            )

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    out = rows.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumnRenamed("id", id)
