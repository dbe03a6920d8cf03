"""Token counts of whole texts for a byte-level BPE tokenizer.

A text's count is the sum of its pre-tokens' lengths in tokens.  Lengths come
from two tiers, both in the task that reads the text, so that no pre-token is
ever shuffled: a hash table of the corpus's most frequent pre-tokens, broadcast
once, and a cache in each Python worker that encodes what the table lacks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level BPE tokenizer cuts a text before merging bytes.
PRE_TOKENS = r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"
# Characters whose class differs between Unicode versions; texts with one of
# them are given to the tokenizer whole.
UNSETTLED = r"[՘֋֌࢏౜೜₏₝-₟Ꟁ-ꟿ꭬꭭\U00010000-\U0010ffff]"
LONG_TEXT = 1 << 20
LONG_PIECE = 64


class _Lengths(dict):
    """Pre-token -> number of tokens.  What is missing is encoded and, unless
    long, remembered; beyond ``room`` entries what was learned is dropped."""

    def __init__(self, frequent: dict[str, int], encode: Callable, room: int):
        super().__init__(frequent)
        self.frequent, self.encode, self.room = frequent, encode, room

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONG_PIECE:
            if len(self) >= self.room:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens as ``tokenizers`` does, without added begin or end tokens."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None, room: int = 500_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        spec["truncation"] = spec["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None
        self.pieces, self.unsettled = regex.compile(PRE_TOKENS), regex.compile(UNSETTLED)
        self.lengths = _Lengths(frequent or {}, self.tokenizer.encode, room)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text) or self.unsettled.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        found = self.pieces.findall(text) if len(text) < LONG_TEXT else (m.group() for m in self.pieces.finditer(text))
        return sum(map(self.lengths.__getitem__, found))


def frequent_lengths(docs: DataFrame, definition: str, text: str = "text", top: int = 4096) -> dict[str, int]:
    """Token lengths of the pre-tokens in the ``top`` most frequent words of all
    texts.  The words are ranked by a sketch of fixed size that each task fills
    and Spark merges, so the result is as small for any corpus."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where(F.length("word").between(1, LONG_PIECE - 1))
    ranked = words.agg(F.expr(f"approx_top_k(word, {top}, {4 * top})").alias("ranked")).first()[0] or []
    count = TokenCounter(definition)
    for row in ranked:
        count(row["item"])
        count(" " + row["item"])
    return dict(count.lengths)


@lru_cache(maxsize=2)
def _worker_counter(definition: str, frequent: tuple) -> TokenCounter:
    return TokenCounter(definition, dict(frequent))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, id: str = "doc_id", text: str = "text", limit: int = 512, top: int = 4096
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read.
    A null text counts as empty (0 bytes, 0 tokens); repeated rows and rows
    without an id are each counted; other columns are not looked at.

    Returns (``id``, n_bytes, n_tokens, over_limit).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = tuple(frequent_lengths(docs, definition, text, top).items())
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        count = _worker_counter(*shared.value)
        for batch in chain([first], batches):
            n = pa.array([count(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    )
    schema = f"id {docs.schema[id].dataType.simpleString()}, n_bytes long, n_tokens long"
    out = rows.mapInArrow(counted, schema)
    return out.select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
