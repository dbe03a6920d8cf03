"""Near words and forms against brute force over all pairs."""

import random
import re
from collections import Counter

import pytest

from tablestakes.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length=7, min_count=2, times=10):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in counts.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def texts():
    """Invented words with misspellings of them, of few letters so that many are near."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abAé", k=rng.randint(5, 9))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "aaaaaaab"]
    words += ["conversion" + "".join(rng.choices("xyz", k=3)) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=2)) + "-" + " ".join([w] * rng.choice([1, 2, 40, 900])) for w in words]
    long = "lengthy" * 3000
    return [*texts, None, "", " 12 ", "ÀÉ×÷ abcdefg", "Σabcdefgh", f"{long} {long}\n{long}e {long}e"]


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 15])
def test_variants_equal_brute_force(spark, texts, index_words):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = rows_of(spelling.variants(docs, index_words=index_words))
    want = plain_variants(texts)
    assert got == want
    assert sum(r[1] is not None for r in want) > 20 and any(r[1] != r[2] for r in want if r[1])


def test_short_words(spark):
    texts = ["a b ab ba abc a", "b ab bb bb bb abcd abcd ac a a a a a a a a ab"]  # made up for the test
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows_of(spelling.variants(docs, min_length=2, min_count=1, times=2)) == plain_variants(texts, 2, 1, 2)
    with pytest.raises(ValueError):
        spelling.variants(docs, min_length=1)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
