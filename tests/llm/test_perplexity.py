"""Scores against the smoothing formulas over plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tablestakes.llm import perplexity
from tablestakes.llm.words import word_numbers


def plain(train, texts):
    split = lambda t: [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()), None]
    pairs, words = Counter(), Counter()
    for t in train:
        seq = split(t)
        words.update(seq)
        pairs.update(zip([None, *seq], seq))
    follows = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        off = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
        return [0] + [min(max(d, 0.1), k - 0.05) for k, d in zip((1, 2, 3), off)]

    d2, d1 = discounts(pairs.values()), discounts(follows.values())
    total = Counter()
    left2 = Counter()
    for (u, _), c in pairs.items():
        total[u] += c
        left2[u] += d2[min(c, 3)]
    left1 = sum(d1[min(c, 3)] for c in follows.values()) / max(1, len(pairs)) if pairs else 1.0
    n, v = sum(words.values()), len(words)
    for t in texts:
        seq, score, base = split(t), 0.0, 0.0
        for u, w in zip([None, *seq], seq):
            p = (follows[w] - d1[min(follows[w], 3)]) / max(1, len(pairs)) + left1 / (v + 1)
            if total[u]:
                p = (pairs[u, w] - d2[min(pairs[u, w], 3)]) / total[u] + left2[u] / total[u] * p
            score += math.log10(p)
            base += math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1)))
        yield len(seq), sum(words[w] > 0 for w in seq), n, base, score


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BUCKET_BYTES", 3000)
    rng = random.Random(12)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(3000)]
    text = lambda: " ".join(rng.choices(words, k=rng.randint(0, 120))).replace("w1 ", "W1\t\n")
    train = [text() for _ in range(150)] + [None, "", "é É"]  # made up for the test
    texts = [text() for _ in range(60)] + [None, "", " \n", "unseen words", "w1 " * 30_000]
    frame = lambda rows: spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, score int")
    model = perplexity.learn(frame(train).repartition(5))
    assert model.bits > 1 and len(model.hot) > 3
    got = {r.doc_id: tuple(r)[1:] for r in perplexity.score(frame(texts), model).collect()}
    for i, want in enumerate(plain(train, texts)):
        assert got[i][:3] == want[:3] and got[i][3:] == pytest.approx(want[3:], rel=1e-9)


def test_words_frequent_in_one_text_are_spread(spark):
    docs = spark.range(20_000).selectExpr("if(id % 4000 = 7, repeat(concat('only', id, ' '), 5000), concat('a', id)) AS text")
    hot = perplexity.learn(docs).hot
    _, words = word_numbers(b"only7 only4007 only8007 only12007 only16007 a1")
    assert np.isin(words, hot).tolist() == [True] * 5 + [False]


def test_probabilities_sum_to_one(spark):
    train = spark.createDataFrame([("a b a c b b a d",), ("a a b",)], "text string")
    model = perplexity.learn(train)
    _, words = word_numbers(b"a b c d unseen")
    tokens = np.append(words, perplexity.END)
    arrays = perplexity._Arrays(model.path, model.bits)
    for before in tokens:
        logs, _ = perplexity._log_probabilities(model, arrays, tokens, np.full(len(tokens), before))
        assert sum(10**logs) == pytest.approx(1)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = perplexity.learn(docs)
    assert perplexity.score(docs, model).collect() == []
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert perplexity.score(one, model).first().train_tokens == 0
