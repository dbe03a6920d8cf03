"""Spelling variants: words one edit apart, grouped under their usual spelling.

One edit leaves one half of a word as it is.  Every word is therefore sent to the
words that share its first half and to those that share its second half, and an
index of these words is searched there: the shared half exactly, then the other
half with one character inserted, deleted or replaced.

The index holds the ranks of all suffixes of its delimited words.  Words that end
in a given way are one interval of ranks, and one more character in front narrows
the interval.  For a shared first half, words are read from their end, so the same
index runs in both directions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.session import frozen

# Latin letters up to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
WORDS_HELD = 200_000
INDEX_WORDS = 40_000
SEARCHED_AT_ONCE = 10_000


def word_counts(docs: DataFrame, *, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of every maximal run of letters, with A-Z in lower case."""
    # A run is taken whole or, if too short, not at all.
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # Lower-casing bytes changes A-Z only.
                    counts.update(m.group() for m in runs.finditer(value.as_py().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield flushed()
                    counts.clear()
        yield flushed()

    found = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SuffixIndex:
    """Suffix ranks of distinct ``words``, given in code-point order."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = _code_points(words)
        self.alphabet = np.unique(letters)
        # 0 ends a word and stands before its first character.
        text = np.zeros(len(letters) + len(words), np.int64)
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.searchsorted(self.alphabet, letters) + 1
        self.size, self.words = len(text), len(words)
        order = _suffix_order(text, np.repeat(ends, lengths + 1) - np.arange(len(text)))
        self.before = np.roll(text, 1)[order]
        # Suffixes in the order of the character before them: where (character, rank)
        # lies here is the rank of the suffix with that character in front.
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of characters in this index; -1 for those no word has."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), max(0, len(self.alphabet) - 1))
        return np.where(self.alphabet[at] == letters, at + 1, -1) if len(self.alphabet) else np.full(len(letters), -1)

    def extended(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more character in front; empty where none has it.
        With 0, the numbers of the words that end there."""
        return np.searchsorted(self.steps, code * self.size + low), np.searchsorted(self.steps, code * self.size + high)

    def characters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, character) for each distinct character in front of each interval."""
        n = len(self.alphabet)
        width = high - low
        wide, narrow = np.flatnonzero(width > n), np.flatnonzero(width <= n)
        width = width[narrow]
        place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(low[narrow], width)
        seen = np.unique(np.repeat(narrow, width) * (n + 1) + self.before[place])
        every = (wide[:, None] * (n + 1) + np.arange(1, n + 1)).ravel()
        both = np.concatenate([seen[seen % (n + 1) > 0], every])
        return both // (n + 1), both % (n + 1)


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)


def _suffix_order(text: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there and end with their
    word; equal suffixes stay in text order.  Ranks by 1, 2, 4, ... characters."""
    rank, known = text, 1
    while known <= to_end.max(initial=0):
        following = np.zeros(len(text), np.int64)
        more = np.flatnonzero(to_end >= known)
        following[more] = rank[more + known] + 1
        _, rank = np.unique(rank * (len(text) + 2) + following, return_inverse=True)
        known *= 2
    return np.argsort(rank, kind="stable")


def one_edit_apart(index: SuffixIndex, queries: list[str], exact: np.ndarray, joint: bool) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for each word of the index that ends in the last ``exact``
    characters of a query and differs before them in one character.

    Several edits can give one word, as when one of two equal characters goes; only
    the one read first counts.  ``joint`` says whether edits that can also be made
    behind the place where the exact part begins are found here or by the
    search that keeps the other half."""
    lengths = np.fromiter(map(len, queries), np.int64, len(queries))
    codes = np.append(index.codes(_code_points(queries)), -1)
    first = np.cumsum(lengths) - lengths
    who = np.arange(len(queries))
    left, low, high = lengths.copy(), np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    while True:
        going = np.flatnonzero((left > lengths - exact) & (low < high))
        if not len(going):
            break
        left[going] -= 1
        low[going], high[going] = index.extended(codes[first[going] + left[going]], low[going], high[going])
    edited = []
    state = [a[low < high] for a in (who, left, low, high)]
    joined = True  # all states stand where the exact part begins
    while len(state[0]):
        who, left, low, high = state
        here = first[who] + left
        last = codes[here] if not joined else np.full(len(who), -2)
        some = left > 0
        ahead = np.where(some, codes[here - 1], -2)
        gone = some & (ahead != last) if not joined or joint else some & (ahead != codes[here])
        edited.append((who[gone], left[gone] - 1, low[gone], high[gone]))
        at, code = index.characters(low, high)
        new_low, new_high = index.extended(code, low[at], high[at])
        if not joined or joint:
            put = code != last[at]
            edited.append((who[at][put], left[at][put], new_low[put], new_high[put]))
        put = some[at] & (code != ahead[at])
        edited.append((who[at][put], left[at][put] - 1, new_low[put], new_high[put]))
        who, left = who[some], left[some] - 1
        low, high = index.extended(ahead[some], low[some], high[some])
        state = [a[low < high] for a in (who, left, low, high)]
        joined = False
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    who, left, low, high = map(np.concatenate, zip(*edited)) if edited else [np.zeros(0, np.int64)] * 4
    while len(who):
        done = left == 0
        code = np.where(done, 0, codes[first[who] + left - 1])
        low, high = index.extended(code, low, high)
        found.append((who[done & (low < high)], low[done & (low < high)]))
        on = ~done & (low < high)
        who, left, low, high = who[on], left[on] - 1, low[on], high[on]
    return tuple(map(np.concatenate, zip(*found)))


def _searched(key: tuple, rows: pa.Table) -> pa.Table:
    """For each word asked for in one group: how many words are near by this half, and the most frequent."""
    backwards = key[0].as_py()
    words, n, asked = (rows.column(c).to_pylist() for c in ("word", "n", "asked"))
    turned = (lambda w: w[::-1]) if backwards else (lambda w: w)
    held = sorted({(turned(w), k) for w, k, a in zip(words, n, asked) if not a})
    queries = [(w, k) for w, k, a in zip(words, n, asked) if a]
    index = SuffixIndex([w for w, _ in held])
    names = np.array([turned(w) for w, _ in held], object)
    counts = np.array([k for _, k in held], np.int64)
    by_name = np.empty(len(held), np.int64)
    by_name[np.argsort(names, kind="stable")] = np.arange(len(held))
    near, best = np.zeros(len(queries), np.int64), np.full(len(queries), -1)
    for a in range(0, len(queries), SEARCHED_AT_ONCE):
        part = [turned(w) for w, _ in queries[a : a + SEARCHED_AT_ONCE]]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        who, word = one_edit_apart(index, part, lengths // 2 if backwards else lengths - lengths // 2, joint=backwards)
        near[a : a + len(part)] = np.bincount(who, minlength=len(part))
        order = np.lexsort((by_name[word], -counts[word], who))
        top, at = np.unique(who[order], return_index=True)
        best[a + top] = word[order][at]
    some = best >= 0
    return pa.table(
        {
            "word": pa.array([w for w, _ in queries], pa.string()),
            "n": pa.array([k for _, k in queries], pa.int64()),
            "near": pa.array(near),
            "less": pa.array(-counts[best] if len(held) else near, pa.int64(), mask=~some),
            "form": pa.array(names[best] if len(held) else [None] * len(queries), pa.string(), mask=~some),
        }
    )


def _halves(words: DataFrame, index_words: int) -> DataFrame:
    """(backwards, half, word, n, asked, blocks, i, j): every word as it looks for others
    that share a half, and as it can be found by words of its length or one off.

    A half that more than ``index_words`` words share is cut into a grid: each block i
    of its words meets each block j of the words that ask for them."""
    size = F.char_length("word")
    entry = lambda back, length, asked: F.struct(
        F.lit(back).alias("backwards"),
        (F.substr("word", F.lit(1), length) if back else F.substr("word", size - length + 1)).alias("half"),
        F.lit(asked).alias("asked"),
    )
    first = lambda n: F.floor(n / 2).cast("int")
    second = lambda n: F.ceil(n / 2).cast("int")
    ways = [entry(True, first(size), True), entry(False, second(size), True)]
    ways += [entry(True, first(size + d), False) for d in (-1, 1)] + [entry(False, second(size + d), False) for d in (-1, 1)]
    rows = words.select("word", "n", F.explode(F.array(*ways)).alias("way")).select("word", "n", "way.*")
    often = rows.where(~F.col("asked")).groupBy("backwards", "half").agg(F.ceil(F.count("*") / index_words).alias("blocks"))
    # At most 4 rows for every index_words words; written so that Spark knows the size.
    often = frozen(often.where("blocks > 1"), "frequent-halves")
    rows = rows.join(often, ["backwards", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "blocks")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumns({"i": F.when(F.col("asked"), F.col("other")).otherwise(own), "j": F.when(F.col("asked"), own).otherwise(F.col("other"))})


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, n, n_near, near_n, near): for each of the distinct ``words`` (word, n), how
    many others are one edit away, and the one of largest n among them (of equal ones
    the first in code-point order)."""
    groups = max(1, -(-2 * words.count() // index_words))
    # Ordinary halves share groups; each cell of a cut half is a group of its own, so that
    # no two words meet twice.
    alone = F.when(F.col("blocks") > 1, F.struct("half", "i", "j"))
    part = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("half"), F.lit(groups)))
    dealt = _halves(words, index_words).select("backwards", part.alias("part"), alone.alias("alone"), "word", "n", "asked")
    found = dealt.groupBy("backwards", "part", "alone").applyInArrow(_searched, "word string, n long, near long, less long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("less", "form")))
    # A word that was cut into blocks was asked for in each of them.
    merged = found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.form").alias("near"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Follow forms to the last one.  Each pass doubles the steps taken; as every step
    leads to a more frequent word, chains are short."""
    ahead = frozen(words.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = frozen(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ahead = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(
    docs: DataFrame, *, text: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10, index_words: int = INDEX_WORDS
) -> DataFrame:
    """Words of the texts of ``docs`` and the spelling each is a variant of.

    Words are maximal runs of letters with A-Z in lower case, of at least
    ``min_length`` characters (2 or more) and ``min_count`` occurrences.  Two are near
    if one inserted, deleted or replaced character turns one into the other.  A word's
    form is its most frequent near word (of equal ones the first in code-point order) if
    that occurs ``times`` as often; root is where forms lead in the end, or the word.

    Null and empty texts have no words; repeated rows count as often as they occur;
    other columns are not looked at.  Without words the result is empty.

    Returns (word, form, root, n, n_near, form_n).
    """
    if min_length < 2:
        raise ValueError("words of one character have no halves")
    words = frozen(word_counts(docs, text=text, min_length=min_length, min_count=min_count), "words")
    usual = F.col("near_n") >= times * F.col("n")
    near = near_words(words, index_words)
    formed = near.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n"))
    return _with_roots(frozen(formed, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
