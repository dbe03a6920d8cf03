import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from tablestakes.functions.cards import RANKS, SUITS, combination_name, with_holding_score
from tablestakes.functions.levels import level_number

DECK = [r + s for r in RANKS for s in SUITS]


def _five_card_category(cards):
    ranks = sorted((RANKS.index(c[0]) for c in cards), reverse=True)
    suits = {c[1] for c in cards}
    counts = sorted(Counter(ranks).values(), reverse=True)
    distinct = sorted(set(ranks))
    straight = len(distinct) == 5 and (distinct[-1] - distinct[0] == 4 or distinct == [0, 1, 2, 3, 12])
    flush = len(suits) == 1
    if flush and straight and distinct == [8, 9, 10, 11, 12]:
        return 10
    if flush and straight:
        return 9
    if counts[0] == 4:
        return 8
    if counts[:2] == [3, 2]:
        return 7
    if flush:
        return 6
    if straight:
        return 5
    if counts[0] == 3:
        return 4
    if counts[:2] == [2, 2]:
        return 3
    if counts[0] == 2:
        return 2
    return 1


def brute_force_category(cards):
    """Best category over every five-card subset (fewer cards: rank counts only)."""
    if len(cards) >= 5:
        return max(_five_card_category(c) for c in itertools.combinations(cards, 5))
    counts = sorted(Counter(c[0] for c in cards).values(), reverse=True)
    return {4: 8, 3: 4}.get(counts[0], 3 if counts[:2] == [2, 2] else 2 if counts[0] == 2 else 1)


def test_scores_match_brute_force_on_random_holdings(spark):
    rng = random.Random(7)
    rows = []
    for n in (2, 5, 6, 7):
        for _ in range(1500):
            cards = rng.sample(DECK, n)
            rows.append(cards + [None] * (7 - n))
    # Every category appears: add one hand of each by construction.
    rows += [
        ["Ts", "Js", "Qs", "Ks", "As", "2d", "3c"],
        ["As", "2s", "3s", "4s", "5s", None, None],
        ["Ah", "2d", "3c", "4s", "5h", "9c", None],
        ["9h", "9d", "9c", "9s", "2d", None, None],
        ["2h", "2d", "3c", "3s", "3h", "2c", None],
    ]
    df = spark.createDataFrame(rows, ",".join(f"c{i} string" for i in range(7)))
    scored = with_holding_score(df, "c0", "c1", [f"c{i}" for i in range(2, 7)], "score")
    got = scored.withColumn("name", combination_name(F.col("score"))).collect()
    for r in got:
        cards = [r[f"c{i}"] for i in range(7) if r[f"c{i}"] is not None]
        assert r["score"] == brute_force_category(cards), cards
    assert {r["score"] for r in got} == set(range(1, 11))
    assert {r["name"] for r in got if r["score"] == 5} == {"Straight"}


def test_all_two_card_holdings(spark):
    pairs = [list(p) for p in itertools.combinations(DECK, 2)]
    df = spark.createDataFrame(pairs, "a string, b string")
    counts = {r["score"]: r["count"] for r in with_holding_score(df, "a", "b", [], "score").groupBy("score").count().collect()}
    assert counts == {1: 1248, 2: 78}


def test_unknown_hole_card_gives_null(spark):
    df = spark.createDataFrame([("Ah", None, "Ad")], "a string, b string, c string")
    assert with_holding_score(df, "a", "b", ["c"], "s").collect()[0]["s"] is None


def test_levels(spark):
    df = spark.createDataFrame([("IV",), ("XXIX",), ("XL",), ("xl",), ("5",), ("??",), (None,), ("",), ("I V",), ("MCMXCIV",)], "l string")
    got = [r["n"] for r in df.select(level_number(F.col("l")).alias("n")).collect()]
    assert got == [4, 29, 40, 40, 5, None, None, None, None, 1994]
