"""Repeated passages against a plain search through the texts in order."""

import random
import textwrap

from tablestakes.llm import passages


def runs(parts, least):
    """parts: (start, end, words).  Runs that are too short without their first or last part."""
    for i, (start, _, first) in enumerate(parts):
        words = []
        for _, end, last in parts[i:]:
            words = words + last
            if len(words) >= least:
                if len(words) - len(first) >= least and len(words) - len(last) >= least:
                    break
                yield start, end - start, tuple(words)


def plain(rows, least):
    """rows: (id, text), each id once, without full stops."""
    seen, places, texts = {}, set(), {}
    for i, text in sorted(r for r in rows if r[0] is not None):
        at, lines, paragraphs, new = 0, [], [], True
        for line in (text or "").split("\n"):
            part = (at, at + len(line), line.lower().split())
            at += len(line) + 1
            if part[2]:
                lines.append(part)
                paragraphs.append(part if new else (paragraphs[-1][0], part[1], paragraphs.pop()[2] + part[2]))
            new = not part[2]
        for start, length, key in sorted({*runs(lines, least), *runs(paragraphs, least)}):
            first = seen.setdefault(key, (i, start, length))
            if first[0] != i or start >= first[1] + first[2]:
                places.add((i, start, length, *first[:2]))
        spans, at, texts[i] = [p[1:3] for p in places if p[0] == i], 0, []
        for line in (text or "").split("\n"):
            if not any(s <= at and at + len(line) <= s + n for s, n in spans):
                texts[i].append(line)
            at += len(line) + 1
    return places, texts


def test_repeated_lines(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choices("ab cé dd E f1".split(), k=rng.randint(0, 8))) for _ in range(60)]  # made up for the test
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n"), (203, "a  B \tc d\r"), (204, "A b c d"), (205, "é\n" * 3 + "x y z w v\n" * 3000)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, start long")
    got = passages.repeated_passages(docs, min_words=4)
    places, texts = plain(rows, 4)
    assert {tuple(r) for r in got.collect()} == places and places
    kept = passages.without_repeated_passages(docs, min_words=4)
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    changed = {p[0] for p in places}
    for i, t in rows:
        if i not in changed:
            assert left[i] == t
        elif any(line.strip() for line in texts[i]):
            assert left[i].rstrip("\n") == "\n".join(texts[i]).rstrip("\n")
        else:
            assert i not in left


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c\nd")], "doc_id int, text string")
    assert [tuple(r) for r in passages.repeated_passages(docs, min_words=3).collect()] == [(2, 0, 5, 1, 0)]
    kept = passages.without_repeated_passages(docs, min_words=3).collect()
    assert sorted(r.text for r in kept) == ["a b c"] * 4 + ["d"]
    assert passages.without_repeated_passages(docs.limit(0)).collect() == []


def test_passage_set_into_other_lines(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    # Made-up prose: sentences of one to 20 words.
    prose = lambda n: " ".join(" ".join(word() for _ in range(rng.randint(1, 20))) + "." for _ in range(n))
    shared = prose(12)
    texts = [prose(3) + " " + word() + " " + shared + " " + prose(3) for _ in range(5)] + [prose(9) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert left[0] == texts[0] and all(left[i] == texts[i] for i in range(5, 10))
    inner = shared.split(". ")
    for i in range(1, 5):
        before, after = texts[i].split(shared)
        assert left[i].startswith(before) and left[i].endswith(after)
        assert len(left[i]) - len(before + after) <= len(shared) / 2
        assert not any(s in left[i] for s in inner[3:-3])


def test_short_sentence_before_a_repeated_one(spark):
    long = " ".join(f"w{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, f"Unlike this one. {long}"), (2, f"See this. {long} New end.")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert left == {1: f"Unlike this one. {long}", 2: "See this. New end."}


def test_short_lines_and_scripts_without_spaces(spark):
    rng = random.Random(6)
    made_up = lambda letters, n: "".join(rng.choices(letters, k=n))
    words = [made_up("abcdefghij", 6) for _ in range(120)]
    verse = "\n".join(" ".join(words[i : i + 8]) for i in range(0, 120, 8))
    prose = " ".join(" ".join(words[i : i + 12]) + "." for i in range(0, 120, 12))
    chinese = "".join(made_up("天地人山水火木金土日月星", 14) + "。" for _ in range(6))
    thai = " ".join(made_up("กขคงจฉชซ", 30) for _ in range(5))
    texts = []
    for k, shared in enumerate((verse, verse.replace("\n", "\n\n"), textwrap.fill(prose, 45), chinese, thai)):
        texts += [shared, f"One{k}.\n{shared}\nEnd{k}"]
    texts += ["Three. " + textwrap.fill(prose, 70), "三。" + textwrap.fill(chinese, 20), "好的。", "好的。", "ขอบคุณ", "ขอบคุณ"]
    texts += ["la la la\n" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert [left.get(i) for i in (0, 4, 6, 8)] == [texts[i] for i in (0, 4, 6, 8)]
    assert 2 not in left and all(left[2 * k + 1].split() == [f"One{k}.", f"End{k}"] for k in range(5))
    assert [left[i].strip() for i in range(10, 16)] == ["Three.", "三。", "好的。", "好的。", "ขอบคุณ", "ขอบคุณ"]
    assert left[16].split("\n")[:-1] == ["la la la"] * 4


def test_overlapping_places():
    assert passages.without("a. b. c\nd\ne", [0, 3, 8], [6, 4, 1]) == "e"
    assert passages.without("a. b. c\nd", [3], [3]) == "a. c\nd"
    assert passages.without("a", None, None) == "a"
