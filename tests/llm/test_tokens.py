"""Token counts equal those of the tokenizer library on any text."""

import os
import random

import pytest

from tablestakes.llm import tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR names no tokenizer")

ODD = [
    None, "", " ", "   a", "a   ", "it's we'LL 'tis ''re", "a\n\n b\t\tc  d\x1cx\x85y", "<|endoftext|>", "x <|endoftext|>  y<|endoftext",
    "né à ü ñ 12½Ⅷ٣ 語語 ا", "😀😀 a😀", "z" * 5000, "ab " * 400_000, "՘a⃁", "_foo__bar-baz...", "\x00\x01",
]  # made up for the test


def test_counts_as_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    alphabet = [chr(c) for c in [*range(1, 0x250), *range(0x2000, 0x2070), *range(0x3000, 0x3040), 0x1F600]] + [" "] * 200 + list("'srteo") * 20
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x"), (None, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(FILE)
    got = tokens.count_tokens(docs, FILE, limit=20).collect()
    want = []
    for i, t, _ in rows:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 20))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.count_tokens(docs, FILE).collect() == []


def test_learned_lengths_stay_bounded():
    with open(FILE, encoding="utf-8") as f:
        count = tokens.TokenCounter(f.read(), {"the": 1}, room=50)
    assert count("".join(f" w{i}x" for i in range(500))) > 500
    assert len(count.lengths) <= 50 and count.lengths["the"] == 1
