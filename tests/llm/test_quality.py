"""Text statistics against plain counting, and rules learned from labels."""

import random
import re
from collections import Counter

from tablestakes.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_exclaims": text.count("!"),
        "n_lines": len(lines), "n_distinct_words": len(set(words)),
    }


def test_statistics(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "\n", "a b c d e", "a b c d e a b c d e", "é x 😀 <|#\x1c", "a " * 12, "x\r\nx\n x\nx\r\n", "w v " * 20_000]  # made up for the test
    texts += ["".join(rng.choice(["a", "B", "c!", "##"]) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    got = quality.with_statistics(docs)
    assert got.columns == [*docs.columns, "statistics"]
    for r in got.collect():
        want = plain(texts[r.doc_id])
        assert {k: r.statistics[k] for k in want} == want, texts[r.doc_id]


def test_learned_rules_separate_held_out_texts(spark):
    rng = random.Random(10)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(12, 80))]
        return " ".join(words if good else [w + rng.choice(["###", "$$"]) if rng.random() < 0.8 else w for w in words])

    rows = [(i, text(i % 4 > 0), i % 4 > 0) for i in range(1200)]  # made up for the test
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, "a b"), (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows[:800]] + [(3, None), (9999, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.verdicts(docs, labels).collect()}
    wrong = sum(got[i].kept != good for i, _, good in rows[800:])
    assert wrong <= 8
    assert not got[None].kept and got[None].base_failed and not got[5000].kept
    kept = quality.good_texts(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_without_labels_only_the_base_rule_counts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j ###"), (2, "a")], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, quality int")
    assert [r.doc_id for r in quality.good_texts(docs, none).collect()] == [1]
    assert quality.verdicts(docs.limit(0), none).collect() == []
