"""Fingerprints and groups against brute force over all pairs."""

import random

import xxhash

from tablestakes.llm import simhash


def plain_fingerprint(text, shingle=4):
    table = str.maketrans({c: " " for c in "\t\n\v\f\r"} | {chr(c): chr(c + 32) for c in range(65, 91)})
    words = [w for w in (text or "").translate(table).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """prints: (id, fingerprint) rows."""
    group = {i: i for i, _ in prints}
    moved = True
    while moved:
        moved = False
        for i, p in prints:
            low = min(group[j] for j, q in prints if (p ^ q).bit_count() <= 4)
            if low < group[i]:
                group[i], moved = low, True
    return group


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " É", "One two", "one\vtwo", "a b c d", "A b  c\td", " ".join(words * 2000)]  # made up for the test
    for _ in range(25):
        text = rng.choices(words, k=300)
        for _ in range(rng.randint(1, 5)):
            text[rng.randrange(300)] = "new"
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(i * 7 % 1009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [(i * 7 % 1009, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints}
    groups = plain_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = {r.doc_id for r in simhash.one_of_each_group(docs).collect()}
    assert kept == set(groups.values()) and len(kept) < len(texts)


def scattered(centres, copies, most, rng):
    """Fingerprints around common centres, at every distance up to 2 * most bits."""
    prints = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for flips in [*range(most + 1)] * copies:
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), flips)))
    return sorted(prints)


def frame_of(spark, prints):
    return spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "bits long")


def test_every_close_pair_shares_a_cell(spark):
    prints = scattered(12, 4, 4, random.Random(1))
    for most in (1, 4, 7):
        a = simhash.cells(frame_of(spark, prints), most)
        pairs = a.join(a.withColumnRenamed("bits", "other"), "cell").where("bits < other").select("bits", "other").distinct()
        met = {frozenset((a % 2**64, b % 2**64)) for a, b in pairs.collect()}
        assert {frozenset((p, q)) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= most} <= met


def test_groups_of_fingerprints(spark):
    """Also a dense group, and pairs that only one or two links connect."""
    rng = random.Random(8)
    prints = scattered(60, 2, 3, rng) + scattered(1, 250, 3, rng)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    prints = sorted({*prints, *chain})
    assert len(prints) > 1000
    for most in (1, 4, 7):
        got = {r.bits % 2**64: r.label for r in simhash.linked_groups(frame_of(spark, prints), most).collect()}
        want = {p: {q for q in prints if (p ^ q).bit_count() <= most} for p in prints}
        group, left = {}, set(prints)
        while left:
            found, new = set(), {left.pop()}
            while new:
                found |= new
                new = set().union(*(want[p] for p in new)) - found
            left -= found
            group |= dict.fromkeys(found, min(found))
        labels = {(group[p], got[p]) for p in prints}
        assert len(got) == len(prints) and len(labels) == len({g for g, _ in labels}) == len({l for _, l in labels})


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "zz")], "doc_id int, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert simhash.one_of_each_group(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_text_without_id_connects_others(spark):
    prints = [0, 0b1111, 0b11111111]
    groups = simhash.linked_groups(frame_of(spark, prints)).collect()
    assert len({r.label for r in groups}) == 1
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]  # made up for the test
    text = rng.choices(words, k=200)
    steps = [" ".join(["new"] * k + text[k:]) for k in range(0, 60)]
    bits = [simhash.fingerprint(t.encode()) for t in steps]
    far = [(a, b, c) for a in range(60) for b in range(a) for c in range(b) if (bits[a] ^ bits[c]).bit_count() > 4 >= max((bits[a] ^ bits[b]).bit_count(), (bits[b] ^ bits[c]).bit_count())]
    a, b, c = far[0]
    docs = spark.createDataFrame([(2, steps[a]), (None, steps[b]), (1, steps[c])], "doc_id int, text string")
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {1}


def test_cells_are_never_broadcast(spark, capsys):
    labelled = spark.createDataFrame([(0, 0, 1), (1, 1, 1), (255, 255, 1)], "bits long, label long, size long")
    links = simhash.links_across(labelled, 4)
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {tuple(sorted(r)) for r in links.collect()} == {(0, 1)}


def test_groups_of_all_texts_are_never_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four five"), (3, "six")], "doc_id int, text string")
    found = simhash.near_duplicates(docs)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}
