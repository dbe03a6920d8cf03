"""Token ids of texts in compressed binary files that can be read in part.

A file is a series of zstandard frames, each the ids of one text as little-endian
unsigned 32-bit numbers.  It ends with two skippable frames: the texts' row ids as an
Arrow stream, and the seek table of zstandard's seekable format, with the packed and
unpacked size and a checksum of every frame.  Any zstandard program can unpack a file
whole; readers of this module unpack only the frames they are asked for.

Files are written by Spark's text writer (hence their names), one value each, and read
by its binary source.  So they can lie in any store, and what a lost or repeated task
has written never counts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestakes.llm.tokens import LONG_PIECE, UNSETTLED

# Marks of two skippable frames, and of the end of a seekable file.
ROW_IDS = 0x184D2A51.to_bytes(4, "little")
SEEK_TABLE = 0x184D2A5E.to_bytes(4, "little")
SEEKABLE = 0x8F92EAB1.to_bytes(4, "little")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOT = 9  # number of frames, a byte that says there are checksums, SEEKABLE
FILE_BYTES = 16 << 20
# Where texts can be cut: the space belongs to the word after it.
WORD_GAP = re.compile(" (?=[!-~À-ɏ])")
PIECE = 1 << 20


def _sized(mark: bytes, data: bytes) -> bytes:
    return mark + len(data).to_bytes(4, "little") + data


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pieces(text: str) -> Iterator[str]:
    """Pieces of a text too long to be encoded at once."""
    at = 0
    while len(text) - at > PIECE:
        gap = WORD_GAP.search(text, at + PIECE)
        if not gap:
            break
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


def packed_file(frames: list[bytes], entries: list[tuple[int, int, int]], ids: pa.Array) -> bytes:
    """A whole file but for its last four bytes, SEEKABLE."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([ids], ["id"])
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    rows = _sized(ROW_IDS, sink.getvalue().to_pybytes())
    table = np.array([*entries, (len(rows), 0, _checksum(b""))], ENTRY)
    foot = len(table).to_bytes(4, "little") + b"\x80"
    # The size of the last frame counts the four bytes that follow.
    seek = SEEK_TABLE + (table.nbytes + FOOT).to_bytes(4, "little") + table.tobytes() + foot
    return b"".join([*frames, rows, seek])


class TokenFile:
    """The row ids of a file (``ids``), the number of tokens of each text, and its tokens on demand."""

    def __init__(self, data: bytes):
        if len(data) < FOOT or data[-4:] != SEEKABLE or data[-5] != 0x80:
            raise ValueError("not a token file, or not whole")
        count = int.from_bytes(data[-FOOT:-5], "little")
        table = np.frombuffer(data, ENTRY, count, len(data) - FOOT - count * ENTRY.itemsize)
        self.data, self.table = data, table[:-1]
        self.starts = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
        rows = data[self.starts[-2] + 8 : self.starts[-1]]
        self.ids = pa.ipc.open_stream(rows).read_all().column(0).combine_chunks()
        self.tokens = self.table["size"].astype(np.int64) // 4

    def __getitem__(self, i: int) -> bytes:
        """The tokens of text ``i``, checked."""
        frame = self.data[self.starts[i] : self.starts[i + 1]]
        tokens = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self.table["size"][i]))
        if _checksum(tokens) != self.table["checksum"][i]:
            raise ValueError(f"the tokens of row {self.ids[i]} are damaged")
        return tokens


# The characters that stand for the bytes 0 to 255 in a byte-level vocabulary: printable
# ones for themselves, the others for those from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
LETTERS = "".join(chr(b if b in _PRINTED else next(_OTHERS)) for b in range(256))


def _characters(kind: str) -> str:
    """The characters up to U+FFFF that match ``kind``, as ranges for Python's own matcher,
    which is twice as fast with them as ``regex`` is with Unicode classes."""
    runs = regex.findall(f"{kind}+", "".join(map(chr, range(1 << 16))))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


def _matchers() -> tuple[re.Pattern, re.Pattern]:
    """What finds a character that isn't settled, and what cuts texts without one as PRE_TOKENS does."""
    letter, digit, space = map(_characters, (r"\p{L}", r"\p{N}", r"\s"))
    words = rf"'(?:[stmd]|re|ve|ll)| ?(?:[{letter}]+|[{digit}]+|[^{space}{letter}{digit}]+)|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(f"[^{_characters(f'[^{UNSETTLED[1:]}')}]"), re.compile(words)


class _WordTokens(dict):
    """Word -> its tokens as they are stored.  What is missing is taken from ``older`` words
    or encoded and, unless long, remembered."""

    def __init__(self, model, older: dict[str, bytes]):
        self.model, self.older = model, older

    def __missing__(self, word: str) -> bytes:
        tokens = self.older.get(word)
        if tokens is None:
            letters = codecs.charmap_decode(word.encode(), "strict", LETTERS)[0]
            tokens = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        if len(word) <= LONG_PIECE:
            self[word] = tokens
        return tokens


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, frequent words from memory.  Of
    at most about ``room`` words, those not met for longest are dropped first."""

    def __init__(self, definition: str, room: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsettled, self.words = _matchers()
        self.known, self.room = _WordTokens(self.tokenizer.model, {}), room

    def _piece(self, text: str) -> bytes:
        # Added tokens, and characters whose class differs between versions, are left to the library.
        if any(mark in text for mark in self.marks) or not text.isascii() and self.unsettled.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text as they are stored."""
        if len(self.known) > self.room // 2:
            self.known.older = {}
            self.known = _WordTokens(self.known.model, self.known)
        return b"".join(map(self._piece, _pieces(text or "")))


@lru_cache(maxsize=2)
def _worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, path: str, *, id: str = "doc_id", text: str = "text", end: int | None = 0, file_bytes: int = FILE_BYTES
) -> None:
    """Encode every text of ``docs`` and write the ids to the new folder ``path``, in the
    ascending order of ``id`` within and across files.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read; no begin or
    end tokens of its own are added, but ``end`` is put after every text unless it is
    None.  A file is closed once it holds ``file_bytes``.  A null text is empty.  Rows
    without an id come first; rows with the same id are all written, equal texts side by
    side.  Other columns are not looked at.  An empty table gives no files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([packed_file(frames, entries, pa.array(ids, id_type))], pa.binary())], ["value"])

        encode = _worker_encoder(shared.value)
        last = b"" if end is None else end.to_bytes(4, "little")
        pack = zstandard.ZstdCompressor(write_content_size=True)
        frames, entries, ids, held = [], [], [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for i, value in enumerate(batch.column(1)):
                tokens = encode(value.as_py()) + last
                frames.append(pack.compress(tokens))
                entries.append((len(frames[-1]), len(tokens), _checksum(tokens)))
                ids.append(batch.column(0)[i].as_py())
                held += len(frames[-1])
                if held >= file_bytes:
                    yield closed()
                    frames, entries, ids, held = [], [], [], 0
        if frames:
            yield closed()
        pa.default_memory_pool().release_unused()  # the worker may go on to other work

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    values = rows.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    # The writer ends every value with lineSep, here the bytes that end a seekable file.
    last = {"lineSep": SEEKABLE.decode("latin-1"), "encoding": "ISO-8859-1"}
    values.write.options(maxRecordsPerFile=1, compression="none", **last).text(path)


def read_tokens(spark: SparkSession, path: str, id_type: str = "long", only: Collection | None = None) -> DataFrame:
    """The texts written by ``write_tokens`` to ``path``.

    ``id_type`` is the type of their row ids.  With ``only``, just the texts with these
    row ids are unpacked and returned.  Damaged or incomplete files raise an error.

    Returns (file, first, id, n_tokens, tokens): files are numbered in the order of
    their texts, first is the number of tokens before the text in its file.
    """
    wanted = None if only is None else set(only)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0), batch.column(1)):
                file = TokenFile(data.as_py())
                ids = file.ids.to_pylist()
                first = np.cumsum(file.tokens) - file.tokens
                rows = np.array([i for i, x in enumerate(ids) if wanted is None or x in wanted], np.int64)
                # Texts are passed on as soon as they hold as much as a file may.
                for some in np.split(rows, np.flatnonzero(np.diff(first[rows] * 4 // FILE_BYTES)) + 1):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([number.as_py()] * len(some), pa.int64()),
                            pa.array(first[some]),
                            file.ids.take(pa.array(some)),
                            pa.array(file.tokens[some]),
                            pa.array([file[i] for i in some], pa.binary()),
                        ],
                        ["file", "first", "id", "n_tokens", "tokens"],
                    )

    # Spark names files by task and by their order within it.
    name = lambda group: F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", group).cast("long")
    files = spark.read.format("binaryFile").load(path).select((name(1) * 1_000_000 + name(2)).alias("file"), "content")
    return files.mapInArrow(unpacked, f"file long, first long, id {id_type}, n_tokens long, tokens binary")


def with_starts(texts: DataFrame) -> DataFrame:
    """``texts`` (all rows of ``read_tokens``, tokens not needed) with start, the number of
    tokens of all texts before."""
    totals = texts.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return texts.join(offsets, "file").withColumn("start", F.col("first") + F.col("offset"))
