import re

from pyspark.sql import functions as F

from sample_logs import SAMPLE_HAND, log_files
from tablestakes.operators.events import dedupe_player_hands, hand_players, model_events, with_anchors
from tablestakes.operators.strength import build_fact_player_action
from tablestakes.plans.convert import convert
from tablestakes.schemas import FACT_COLUMNS, PLAYER_HANDS
from tablestakes.sources.tables import modelable, unmodelable


def _converted(spark, *hands):
    files = log_files(spark, {f"HH{i}.txt": h for i, h in enumerate(hands)})
    return convert(files).player_hands


def _row(**kw):
    base = {c.name: None for c in PLAYER_HANDS.fields}
    base.update(
        Modality="USD Hold'em No Limit",
        TableSize=6,
        BuyIn="$1",
        TournID="1",
        TableID="1",
        HandID="10",
        Level="I",
        Blinds=[25.0, 50.0],
        Owner="A",
        OwnersHand=["Ah", "Kh"],
        Playing=3,
        PreflopAction=[["", ""]],
        FlopAction=[["", ""]],
        TurnAction=[["", ""]],
        RiverAction=[["", ""]],
        AnteAllIn=False,
        PreflopAllIn=False,
        FlopAllIn=False,
        TurnAllIn=False,
        RiverAllIn=False,
        BoardFlop=[],
        BoardTurn=[],
        BoardRiver=[],
        RevealedCards=[None, None],
        Result="folded",
        PotBreakdown=[],
        FinalRank=-1,
    )
    base.update(kw)
    return tuple(base[c.name] for c in PLAYER_HANDS.fields)


def test_fact_of_the_sample_hand(spark):
    fact = build_fact_player_action(_converted(spark, SAMPLE_HAND))
    assert fact.columns == FACT_COLUMNS
    rows = fact.orderBy("ActionOrder").collect()
    got = [(r["Player"], r["Action"], r["ActionIndex"], r["AddedValue"], r["TotalValue"], r["Stack"], r["TotalPot"]) for r in rows]
    assert got == [
        ("Anna", "posts ante", 0, 5.0, 5.0, 995.0, 5.0),
        ("Ann", "posts ante", 0, 5.0, 5.0, 795.0, 10.0),
        ("hero", "posts ante", 0, 5.0, 5.0, 1195.0, 15.0),
        ("J. Doe", "posts ante", 0, 3.0, 3.0, 0.0, 18.0),
        ("Ann", "posts small blind", 0, 25.0, 30.0, 770.0, 43.0),
        ("hero", "posts big blind", 0, 50.0, 55.0, 1145.0, 93.0),
        ("Anna", "calls", 1, 50.0, 55.0, 945.0, 143.0),
        ("Ann", "folds", 1, 0.0, 30.0, 770.0, 143.0),
        ("hero", "raises", 1, 100.0, 155.0, 1045.0, 243.0),
        ("Anna", "calls", 2, 100.0, 155.0, 845.0, 343.0),
        ("hero", "bets", 1, 200.0, 200.0, 845.0, 543.0),
        ("Anna", "folds", 1, 0.0, 0.0, 845.0, 543.0),
    ]
    assert [r["ActionOrder"] for r in rows] == list(range(1, 13))
    assert {r["OwnerCombinationScore"] for r in rows if r["Round"] == "preflop"} == {2}
    assert {r["OwnerCombination"] for r in rows if r["Round"] == "flop"} == {"Three of a Kind"}
    flop = rows[10]
    assert (flop["BoardC1"], flop["BoardC3"], flop["BoardC4"]) == ("Ks", "3d", None)
    assert rows[0]["BoardC1"] is None and rows[0]["OwnerC1"] == "Kc"
    doe = [r for r in rows if r["Player"] == "J. Doe"][0]
    assert (doe["RevealedC1"], doe["RevealedC2"], doe["RevealedCombinationScore"]) == ("Qh", "5c", 1)
    assert doe["RevealedPokerHand"] == "a pair of Eights" and doe["Result"] == "lost at showdown"


def test_replay_of_the_documented_example(spark):
    rows = [
        _row(Player="A", Seat=1, Position="button", Stack=1000.0, PostedAnte=5.0, PreflopAction=[["calls", "50"], ["calls", "100"]]),
        _row(Player="B", Seat=2, Position="small blind", Stack=1000.0, PostedAnte=5.0, PostedBlind=25.0, PreflopAction=[["folds", ""]]),
        _row(Player="C", Seat=3, Position="big blind", Stack=1000.0, PostedAnte=5.0, PostedBlind=50.0, PreflopAction=[["raises", "100"]]),
    ]
    ev = model_events(spark.createDataFrame(rows, PLAYER_HANDS)).orderBy("ActionOrder").collect()
    by = {}
    for r in ev:
        by.setdefault(r["Player"], []).append((r["Action"], r["AddedValue"], r["TotalValue"]))
    assert by["A"] == [("posts ante", 5.0, 5.0), ("calls", 50.0, 55.0), ("calls", 100.0, 155.0)]
    assert by["B"][1] == ("posts small blind", 25.0, 30.0)
    assert by["C"][2] == ("raises", 100.0, 155.0)


def test_order_follows_seats_around_the_anchor(spark):
    # Seats 1, 2, 4, 9; the big blind in seat 2 never acts preflop.
    rows = [
        _row(Player="s1", Seat=1, Position="small blind", PostedBlind=25.0, PreflopAction=[["folds", ""]]),
        _row(Player="s2", Seat=2, Position="big blind", PostedBlind=50.0),
        _row(Player="s4", Seat=4, PreflopAction=[["raises", "100"]]),
        _row(Player="s9", Seat=9, Position="button", PreflopAction=[["calls", "150"]]),
    ]
    ev = model_events(spark.createDataFrame(rows, PLAYER_HANDS)).where(F.col("ActionIndex") > 0)
    assert [r["Player"] for r in ev.orderBy("ActionOrder").collect()] == ["s4", "s9", "s1"]


def test_unreadable_amount_masks_stack_and_pot(spark):
    rows = [
        _row(Player="A", Seat=1, Position="small blind", Stack=500.0, PostedBlind=25.0, PreflopAction=[["calls", "1,200"], ["folds", ""]]),
        _row(Player="B", Seat=2, Position="big blind", Stack=500.0, PostedBlind=50.0, PreflopAction=[["checks", ""]]),
    ]
    ev = {(r["Player"], r["ActionIndex"]): r for r in model_events(spark.createDataFrame(rows, PLAYER_HANDS)).collect()}
    bad = ev[("A", 1)]
    assert bad["Amount"] is None and bad["AddedValue"] is None and bad["Stack"] is None and bad["TotalPot"] is None
    assert ev[("A", 2)]["Stack"] == 475.0 and ev[("A", 2)]["TotalPot"] == 75.0


def test_anchors(spark):
    rows = [
        _row(Player="x", Seat=3, Position="big blind"),
        _row(Player="y", Seat=5),
        _row(Player="z", Seat=7, HandID="11", Position="button"),
    ]
    got = {r["HandID"]: (r["bb_seat"], r["button_seat"]) for r in with_anchors(hand_players(spark.createDataFrame(rows, PLAYER_HANDS))).collect()}
    assert got == {10: (3, 3), 11: (0, 7)}


def test_ids_that_end_in_a_line_feed_are_set_aside(spark):
    rows = spark.createDataFrame([("12", "3"), ("12\n", "3"), ("12", "3\n"), ("", "3"), (None, "3")], "TournID string, HandID string")
    assert [tuple(r) for r in modelable(rows).collect()] == [("12", "3")]
    assert unmodelable(rows).count() == 4


def test_generated_code_of_the_fact_is_small_enough_to_be_compiled(spark, capsys):
    # The JVM never compiles a method of more than 8,000 bytes, which would double the time.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        build_fact_player_action(spark.createDataFrame([_row(Player="A")], PLAYER_HANDS)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
