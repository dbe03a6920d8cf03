"""Benchmark overlaps against a word-by-word comparison at every offset."""

import itertools
import random
import re

from tablestakes.llm import decontam


def plain(text, item, n=13, replaced=2):
    """Word positions of ``text`` in windows that agree with ``item``, or with all of a shorter one."""
    a, b = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item))
    found = set()
    if 0 < len(b) < n:
        n, replaced = len(b), 0
    for i in range(len(a) - n + 1):
        for j in range(len(b) - n + 1):
            if sum(x != y for x, y in zip(a[i : i + n], b[j : j + n])) <= replaced:
                found |= {(i + k, j + k) for k in range(n)}
    return found


def test_masks_meet_every_choice_of_replaced_words():
    for gone in itertools.combinations(range(decontam.PASSAGE), decontam.REPLACED):
        places = ([s + o for o in m] for m in decontam.MASKS for s in range(decontam.PASSAGE - m[-1]))
        assert any(not set(gone) & set(p) for p in places)


def test_overlaps(spark):
    rng = random.Random(8)
    words = [f"wörd{i}" for i in range(400)] + ["the", "of", "a"] * 40  # made up for the test
    items = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(30)] + [None, ""]
    texts = [None, "", " ".join(rng.choices(words, k=60_000))]
    for item in items[:30]:
        for changes in range(5):
            part = item.split(" ")[rng.randint(0, 5) :]
            for _ in range(min(changes, len(part))):
                part[rng.randrange(len(part))] = "new"
            texts.append(" ".join(rng.choices(words, k=rng.randint(0, 40)) + part + rng.choices(words, k=3)).replace(" the", ", The!"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {}
    for r in decontam.benchmark_overlaps(docs, bench).collect():
        got.setdefault((r.doc_id, r.item_id), set()).update(range(r.first_word, r.first_word + r.n_words))
    want = {}
    for i, t in enumerate(texts):
        for j, item in enumerate(items):
            if i != 2 and (found := plain(t, item)):
                want[i, j] = {k for k, _ in found}
    assert got == want and len(want) > 60
    clean = {r.doc_id for r in decontam.without_benchmark(docs, bench).collect()}
    assert clean == set(range(len(texts))) - {i for i, _ in want}


def test_short_items_and_scripts_without_spaces(spark):
    # Questions and texts made up for the test.
    items = ["What is the capital of Peru?", "秘鲁的首都是哪里？", "เมืองหลวงของเปรูคืออะไร", "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏闰余成岁"]
    texts = ["Quiz: what is the capital of Peru? Lima.", "问：秘鲁的首都是哪里？利马。", "ถาม เมืองหลวงของเปรูคืออะไร ลิมา", "他写道天地玄黄宇宙洪荒日月盈昃辰人列张寒来暑往秋收冬藏闰余成岁。"]
    clean = ["What is the capital of Chile?", "智利的首都是哪里？", "เมืองหลวงของชิลีคืออะไร", "天地玄黄宇宙洪荒日月盈昃辰宿"]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {tuple(r) for r in decontam.benchmark_overlaps(docs, bench).collect()}
    assert got == {(0, 0, 1, 6, 6), (1, 1, 1, 8, 8), (2, 2, 3, 23, 23), (3, 3, 3, 28, 27)}
    assert {r.doc_id for r in decontam.without_benchmark(docs, bench).collect()} == {4, 5, 6, 7}


def test_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id int, text string")
    bench = spark.createDataFrame([(7, text)], "item_id int, text string")
    assert sorted(map(str, (tuple(r) for r in decontam.benchmark_overlaps(docs, bench).collect()))) == [
        "(1, 7, 0, 20, 20)", "(1, 7, 0, 20, 20)", "(None, 7, 0, 20, 20)"]
    assert decontam.without_benchmark(docs, bench).count() == 1
    assert decontam.benchmark_overlaps(docs.limit(0), bench).collect() == []
    assert decontam.without_benchmark(docs, bench.limit(0)).count() == 3
