"""The language of a text by how well each language's samples help compress it.

A compressor that starts with text of the right language as its dictionary
finds more matches and writes fewer bytes.  Each language has one dictionary of
raw training text; a text is compressed with all of them, in blocks, so that a
dictionary helps along the whole text and not only at its start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DICTIONARY_BYTES = 64 * 1024
PIECE = 1000
BLOCK = 4096
LEVEL = 6
NARROW = 0.01
_LETTER = regex.compile(r"\p{L}")
_SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _plain(text: str) -> bytes:
    """Lower-case words without ASCII digits and symbols, which say nothing of the language."""
    return b" ".join(text.lower().encode().translate(_SPACED).split())


def learn_dictionaries(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang", size: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """One dictionary for each non-null language of ``docs``.

    A dictionary is a bounded sample: pieces of PIECE characters, one from a
    place of its own in each of about ``2 * size / PIECE`` texts chosen by a hash
    of the id, up to ``size`` bytes.  Languages with fewer texts give all they have.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = labelled.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n"))
    share = {r.lang: min(1.0, 2 * size / PIECE / r.n) for r in counts.collect()}
    if not share:
        return {}
    chance = F.shiftrightunsigned(F.xxhash64(id, text), 11) / F.lit(float(1 << 53))
    wanted = F.element_at(F.create_map(*(F.lit(x) for kv in share.items() for x in kv)), F.col(lang))
    start = 1 + F.pmod(F.hash(id), F.greatest(F.lit(1), F.char_length(text) - PIECE)).cast("int")
    pieces = labelled.where(chance <= wanted).select(F.col(lang).alias("lang"), chance.alias("at"), F.substr(text, start, F.lit(PIECE)).alias("piece"))
    found: dict[str, list[bytes]] = {k: [] for k in sorted(share)}
    for row in sorted(pieces.collect(), key=lambda r: (r.lang, r["at"], r.piece)):
        found[row.lang].append(_plain(row.piece))
    return {k: b" ".join(v)[:size] for k, v in found.items()}


class Classifier:
    """Sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.compress = []
        for lang in self.langs:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(dict_data=raw, write_checksum=False, write_content_size=False, write_dict_id=False).compress)

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether the margin is narrow)."""
        if not text or not self.langs or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        plain = _plain(text)
        blocks = [plain[k : k + BLOCK] for k in range(0, len(plain), BLOCK)]
        sizes = [sum(len(compress(b)) for b in blocks) for compress in self.compress]
        best = min(sizes)
        score = 1 / sum(math.exp(min(0, best - s) / 2) for s in sizes)
        second = min((s for k, s in enumerate(sizes) if k != sizes.index(best)), default=math.inf)
        return self.langs[sizes.index(best)], score, second - best < NARROW * best


def identify(docs: DataFrame, dictionaries: dict[str, bytes], *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text.

    lang_pred is the language whose dictionary gives the smallest size (ties: the
    first by name), or ``und`` for null texts and texts without a letter; score
    weighs the sizes against each other; rejected marks texts whose two best
    sizes are within 1 percent, where lang_pred is a guess.  Repeated rows and
    rows without an id are each judged; other columns are not looked at.

    Returns (``id``, lang_pred, score, rejected).
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(shared.value)
        for batch in batches:
            found = list(zip(*(classify(t) for t in batch.column(1).to_pylist()))) or [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(found, kinds))], ["id", "lang_pred", "score", "rejected"]
            )

    kind = docs.schema[id].dataType.simpleString()
    out = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        judged, f"id {kind}, lang_pred string, score double, rejected boolean"
    )
    return out.withColumnRenamed("id", id)
