"""Event modeling: ``player_hands`` in, one row per post or action out.

A hand is the unit of work: no betting state crosses hands.  The plan
shuffles once, by hand: ``collect_set`` of each hand's player rows is
aggregated map-side, so exact repeats of a row (a file loaded many times)
collapse before the exchange and a hot group of copies never reaches one task
whole.  After that exchange every step runs inside the hand's row:

* dedupe   first row per Player in (Player, Owner) order: the smallest Owner
* anchors  big-blind and button seats from all kept rows
* events   antes and blinds as preflop posts, then the round actions
* order    one ``sort_array`` on (round, ActionIndex, phase, rotation)
* replay   an ``aggregate`` fold carrying the round level, each player's
           committed chips and ante, and the running per-player and hand sums

and ``inline`` turns the finished hand into event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.functions.arrays import first_per_key, set_at
from tablestakes.functions.cards import board_mask, board_scores, hole_mask
from tablestakes.schemas import BETTING_VERBS, PLAYER_HANDS_COLUMNS, ROUNDS
from tablestakes.sources.tables import LOAD_PLAYER_HANDS_SQL, modelable

HAND = ["TournID", "HandID"]

# Columns of a player row that modeling needs, Player first and Owner second
# so that sorting puts each player's smallest-Owner copy first.
MODEL_FIELDS = [
    "Player",
    "Owner",
    "Seat",
    "Position",
    "Stack",
    "PostedAnte",
    "PostedBlind",
    "Blinds",
    "OwnersHand",
    "PreflopAction",
    "FlopAction",
    "TurnAction",
    "RiverAction",
    "BoardFlop",
    "BoardTurn",
    "BoardRiver",
    "RevealedCards",
    "CardCombination",
    "Result",
    "Balance",
]
# Extra per-player fields the pot checks read.
POT_FIELDS = ["TotalPotLog", "PotBreakdown", "UncalledReturned"]
ROUND_ARRAYS = ["PreflopAction", "FlopAction", "TurnAction", "RiverAction"]
ADDING_VERBS = ["posts small blind", "posts big blind", "calls"]
RAISING_VERBS = ["bets", "raises"]
DEC = "decimal(30,6)"


def hand_key(per_owner: bool) -> list[str]:
    return ["Owner", *HAND] if per_owner else list(HAND)


def with_numeric_ids(df: DataFrame) -> DataFrame:
    """Digit-only rows with TournID and HandID as 64-bit integers."""
    ids = {"TournID": F.col("TournID").try_cast("bigint"), "HandID": F.col("HandID").try_cast("bigint")}
    out = modelable(df).withColumns(ids)
    return out.where(F.col("TournID").isNotNull() & F.col("HandID").isNotNull())


def dedupe_player_hands(player_hands: DataFrame) -> DataFrame:
    """One row per (TournID, HandID, Player): the copy with the smallest Owner.

    Exact repeats collapse; ids become 64-bit integers; rows with non-digit ids
    are left out.  A map-side ``min`` of the whole row keeps the choice
    deterministic and collapses copies before the shuffle.
    """
    rows = with_numeric_ids(player_hands)
    # Rows of one owner that differ are ranked as in hand_players, so the fact
    # rests on the rows kept here.
    ranked = [c for c in MODEL_FIELDS if c in rows.columns]
    rest = [c for c in dict.fromkeys([*ranked, *rows.columns]) if c not in ("TournID", "HandID", "Player", "Owner")]
    best = F.min(F.struct("Owner", *rest)).alias("_best")
    out = rows.groupBy("TournID", "HandID", "Player").agg(best)
    return out.select(*[F.col(c) if c in ("TournID", "HandID", "Player") else F.col(f"_best.{c}") for c in rows.columns])


def hand_players(player_hands: DataFrame, per_owner: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per hand: key columns and ``players``, the kept player rows
    (array of structs of ``MODEL_FIELDS`` plus ``extra``), sorted by Player."""
    keys = hand_key(per_owner)
    rows = with_numeric_ids(player_hands)
    grouped = rows.groupBy(*keys).agg(F.collect_set(F.struct(*MODEL_FIELDS, *extra)).alias("_rows"))
    grouped = grouped.withColumn("_sorted", F.sort_array("_rows"))
    return grouped.select(*keys, first_per_key(F.col("_sorted"), "Player").alias("players"))


def with_anchors(hands: DataFrame) -> DataFrame:
    """Add ``bb_seat`` (smallest big-blind seat, else 0) and ``button_seat``
    (smallest button seat, else the big blind's)."""

    def seat_of(position: str) -> Column:
        return F.array_min(F.transform(F.filter("players", lambda p: p["Position"] == position), lambda p: p["Seat"]))

    bb = F.coalesce(seat_of("big blind"), F.lit(0).cast("bigint"))
    return hands.withColumn("bb_seat", bb).withColumn("button_seat", F.coalesce(seat_of("button"), F.col("bb_seat")))


def _event(round_no: int, index: Column, phase: Column, rotation: Column, player_idx: Column, action: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(round_no).alias("round_no"),
        index.cast("bigint").alias("ActionIndex"),
        phase.cast("int").alias("phase"),
        rotation.cast("bigint").alias("rotation"),
        player_idx.cast("int").alias("player_idx"),
        action.alias("Action"),
        amount.cast("double").alias("Amount"),
    )


def blind_kind(p: Column) -> Column:
    """Which blind a posted blind is: by position, else by the nominal big blind."""
    return (
        F.when(p["Position"] == "big blind", F.lit("posts big blind"))
        .when(p["Position"].isin("small blind", "button"), F.lit("posts small blind"))
        .when(p["Position"].isNull() & (p["PostedBlind"] == F.get(p["Blinds"], 1)), F.lit("posts big blind"))
        .otherwise(F.lit("posts small blind"))
    )


def action_amount(verb: Column, text: Column) -> Column:
    """NULL for folds and checks; otherwise the trimmed text read as a decimal
    number, NULL when empty or not a number."""
    return F.when(verb.isin("folds", "checks"), F.lit(None).cast("double")).otherwise(
        F.trim(text).try_cast(DEC).cast("double")
    )


def player_events(p: Column, i: Column, bb_seat: Column, button_seat: Column) -> Column:
    """All events of one kept player row (index ``i`` in the hand's players)."""
    ante = F.when(
        p["PostedAnte"].isNotNull(),
        _event(0, F.lit(0), F.lit(0), p["Seat"], i, F.lit("posts ante"), p["PostedAnte"]),
    )
    kind = blind_kind(p)
    blind = F.when(
        p["PostedBlind"].isNotNull(),
        _event(0, F.lit(0), F.when(kind == "posts big blind", 2).otherwise(1), p["Seat"], i, kind, p["PostedBlind"]),
    )
    parts = [F.array_compact(F.array(ante, blind))]
    for r, arr in enumerate(ROUND_ARRAYS):
        anchor = bb_seat if r == 0 else button_seat
        rotation = F.pmod(p["Seat"] - (anchor + 1), F.lit(11))
        pairs = F.filter(p[arr], lambda x: F.get(x, 0).isin(*BETTING_VERBS))
        parts.append(F.transform(pairs, _action_event(r, rotation, i)))
    return F.concat(*parts)


def _action_event(round_no: int, rotation: Column, player_idx: Column):
    def make(x: Column, j: Column) -> Column:
        verb = F.get(x, 0)
        return _event(round_no, j + 1, F.lit(3), rotation, player_idx, verb, action_amount(verb, F.get(x, 1)))

    return make


def with_ordered_events(hands: DataFrame) -> DataFrame:
    """Add ``events``: every post and action of the hand in chronological order."""
    events = F.flatten(
        F.transform("players", lambda p, i: player_events(p, i, F.col("bb_seat"), F.col("button_seat")))
    )
    return hands.withColumn("events", F.sort_array(events))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


# What an event does to the chips of its player.
NOTHING, ANTE, ADD, RAISE, UNREADABLE = range(5)


def _move(e: Column) -> Column:
    """The parts of an event that the replay reads, its verb as one of the kinds above."""
    a = e["Action"]
    kind = F.when(a == "posts ante", ANTE).when(a.isin(*ADDING_VERBS), ADD).when(a.isin(*RAISING_VERBS), RAISE)
    kind = F.when(kind.isNotNull() & e["Amount"].isNull(), UNREADABLE).otherwise(F.coalesce(kind, F.lit(NOTHING)))
    return F.struct(e["round_no"].alias("rnd"), e["player_idx"].alias("idx"), e["Amount"].alias("x"), kind.alias("kind"))


def _replay(events: Column, n_players: Column) -> Column:
    """Fold the ordered events; returns one struct per event with AddedValue,
    TotalValue, the player's running added total and the hand's running pot."""
    # Per player: chips committed in round ``rnd``, the ante, and all chips added.
    nobody = F.struct(F.lit(-1).alias("rnd"), *[F.lit(0.0).alias(c) for c in ("committed", "ante", "cum")])
    out_type = "array<struct<AddedValue:double,TotalValue:double,cum_player:double,TotalPot:double>>"
    init = F.struct(
        F.lit(-1).alias("rnd"),
        F.lit(0.0).alias("level"),
        F.array_repeat(nobody, n_players).alias("seats"),
        F.lit(0.0).alias("pot"),
        F.array().cast(out_type).alias("out"),
    )

    def step(s: Column, e: Column) -> Column:
        kind, x = e["kind"], e["x"]

        def before(p: Column) -> Column:
            """The player's and the round's chips before the event."""
            return F.struct(
                F.when(e["rnd"] == s["rnd"], s["level"]).otherwise(F.lit(0.0)).alias("level"),
                F.when(e["rnd"] == p["rnd"], p["committed"]).otherwise(F.lit(0.0)).alias("c"),
                F.when(kind == ANTE, x).otherwise(p["ante"]).alias("ante"),
                p["cum"].alias("cum"),
            )

        def totals(b: Column) -> Column:
            total = F.when(kind == ADD, b["c"] + x).when(kind == RAISE, b["level"] + x).otherwise(b["c"])
            return F.struct(b.alias("b"), total.alias("total"))

        def moved(t: Column) -> Column:
            added = F.when(kind.isin(ANTE, ADD), x).when(kind == RAISE, t["total"] - t["b"]["c"]).otherwise(F.lit(0.0))
            return F.struct(t["b"].alias("b"), t["total"].alias("total"), added.alias("added"))

        def after(m: Column) -> Column:
            b, total, added = m["b"], m["total"], m["added"]
            cum, pot = b["cum"] + added, s["pot"] + added
            value = total + F.when(e["rnd"] == 0, b["ante"]).otherwise(F.lit(0.0))
            seat = F.struct(e["rnd"].alias("rnd"), total.alias("committed"), b["ante"].alias("ante"), cum.alias("cum"))
            row = F.struct(added.alias("AddedValue"), value.alias("TotalValue"), cum.alias("cum_player"), pot.alias("TotalPot"))
            # Folds and checks (and unreadable amounts) leave the seats as they are.
            return F.struct(
                e["rnd"].alias("rnd"),
                F.greatest(b["level"], total).alias("level"),
                F.when(kind.isin(ANTE, ADD, RAISE), set_at(s["seats"], e["idx"], seat)).otherwise(s["seats"]).alias("seats"),
                pot.alias("pot"),
                F.concat(s["out"], F.array(F.when(kind != UNREADABLE, row).otherwise(unread))).alias("out"),
            )

        return _with(_with(_with(_with(F.get(s["seats"], e["idx"]), before), totals), moved), after)

    unread = F.struct(*[F.lit(None).cast("double").alias(c) for c in ("AddedValue", "TotalValue", "cum_player", "TotalPot")])
    return F.aggregate(F.transform(events, _move), init, step, lambda s: s["out"])


def with_replay(hands: DataFrame) -> DataFrame:
    return hands.withColumn("replay", _replay(F.col("events"), F.size("players")))


def _lead(players: Column) -> Column:
    """The hand's lead row: the first kept row of the smallest Owner."""
    owner = F.array_min(F.transform(players, lambda p: p["Owner"]))
    return F.get(F.filter(players, lambda p: p["Owner"] == owner), 0)


def explode_events(hands: DataFrame, per_owner: bool = False) -> DataFrame:
    """One row per event with its order, amounts, player attributes and the
    hand's owner, owner cards and boards.

    The zipped (event, replay) pairs are exploded as they are; the event
    columns are then one generated projection that reads the acting player's
    attributes by index from the hand's ``players``, sharing the lookup."""
    keys = HAND
    rounds = F.array(*[F.lit(r) for r in ROUNDS])
    hands = with_round_scores(hands.withColumn("_lead", _lead(F.col("players"))))
    owner = F.col("Owner") if per_owner else F.col("_lead.Owner")
    heads = [
        owner.alias("Owner"),
        *keys,
        F.get(F.col("_lead.OwnersHand"), 0).alias("OwnerC1"),
        F.get(F.col("_lead.OwnersHand"), 1).alias("OwnerC2"),
        F.col("_lead.BoardFlop").alias("_flop"),
        F.col("_lead.BoardTurn").alias("_turn"),
        F.col("_lead.BoardRiver").alias("_river"),
        "_owner_scores",
        "_revealed_scores",
        "players",
    ]
    zipped = F.arrays_zip("events", "replay")
    ev = hands.select(*heads, F.posexplode_outer(zipped).alias("_k", "_z")).where(F.col("_z").isNotNull())
    e, r = F.col("_z.events"), F.col("_z.replay")
    p = F.get(F.col("players"), e["player_idx"])
    events = ev.select(
        "Owner",
        *keys,
        "OwnerC1",
        "OwnerC2",
        "_flop",
        "_turn",
        "_river",
        "_owner_scores",
        F.get("_revealed_scores", e["player_idx"]).alias("_revealed_scores"),
        (F.col("_k") + 1).cast("bigint").alias("ActionOrder"),
        F.element_at(rounds, e["round_no"] + 1).alias("Round"),
        p["Player"].alias("Player"),
        p["Seat"].alias("Seat"),
        p["Position"].alias("Position"),
        F.when(r["AddedValue"].isNotNull(), p["Stack"] - r["cum_player"]).alias("Stack"),
        p["PostedAnte"].alias("PostedAnte"),
        p["PostedBlind"].alias("PostedBlind"),
        e["Action"].alias("Action"),
        e["ActionIndex"].alias("ActionIndex"),
        e["Amount"].alias("Amount"),
        r["AddedValue"].alias("AddedValue"),
        r["TotalValue"].alias("TotalValue"),
        r["TotalPot"].alias("TotalPot"),
        F.get(p["RevealedCards"], 0).alias("RevealedC1"),
        F.get(p["RevealedCards"], 1).alias("RevealedC2"),
        p["CardCombination"].alias("RevealedPokerHand"),
        p["Result"].alias("Result"),
        p["Balance"].alias("Balance"),
    )
    return with_visible_board(events)


def with_round_scores(hands: DataFrame) -> DataFrame:
    """Add the hand categories on each round's visible board (preflop, flop, turn,
    river), computed once per hand rather than per event: ``_owner_scores`` of the
    owner's cards, and ``_revealed_scores`` of each player's revealed cards, in the
    order of ``players``.  ``hands`` carries the lead row in ``_lead``."""
    boards = [board_mask(f"_lead.{b}", n) for b, n in (("BoardFlop", 3), ("BoardTurn", 4), ("BoardRiver", 5))]
    revealed = hole_mask("get(p.RevealedCards, 0)", "get(p.RevealedCards, 1)")
    masks = {
        "_boards": F.expr(f"array(0L, {', '.join(boards)})"),
        "_owner_hole": F.expr(hole_mask("get(_lead.OwnersHand, 0)", "get(_lead.OwnersHand, 1)")),
        "_holes": F.expr(f"transform(players, p -> {revealed})"),
    }
    scores = {
        "_owner_scores": F.expr(board_scores("_owner_hole", "_boards")),
        "_revealed_scores": F.expr(f"transform(_holes, h -> {board_scores('h', '_boards')})"),
    }
    return hands.withColumns(masks).withColumns(scores).drop(*masks)


def with_visible_board(events: DataFrame) -> DataFrame:
    """BoardC1..BoardC5 as visible in the event's round; NULL preflop."""
    rnd = F.col("Round")
    board = F.when(rnd == "flop", F.col("_flop")).when(rnd == "turn", F.col("_turn")).when(rnd == "river", F.col("_river"))
    limit = F.when(rnd == "flop", 3).when(rnd == "turn", 4).when(rnd == "river", 5).otherwise(0)
    return events.withColumns(
        {f"BoardC{k}": F.when(F.lit(k) <= limit, F.get(board, k - 1)) for k in range(1, 6)}
    ).drop("_flop", "_turn", "_river")


def model_events(player_hands: DataFrame, per_owner: bool = False) -> DataFrame:
    """The full event table (fact columns plus Amount, without hand strength)."""
    hands = with_replay(with_ordered_events(with_anchors(hand_players(player_hands, per_owner))))
    return explode_events(hands, per_owner)


# Reference SQL (DuckDB, over a view named player_hands): kept rows, one per
# (TournID, HandID, Player), the smallest Owner's copy.
KEPT_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(TournID AS BIGINT) AS tid, CAST(HandID AS BIGINT) AS hid,
         row_number() OVER (PARTITION BY TournID, HandID, Player ORDER BY Owner) AS rn
  FROM player_hands
  WHERE regexp_full_match(TournID, '[0-9]+') AND regexp_full_match(HandID, '[0-9]+')
) WHERE rn = 1
"""

# Reference SQL for seat_anchors.
SEAT_ANCHORS_SQL = f"""
SELECT tid AS TournID, hid AS HandID,
       coalesce(min(Seat) FILTER (WHERE Position = 'big blind'), 0) AS bb_seat,
       coalesce(min(Seat) FILTER (WHERE Position = 'button'),
                min(Seat) FILTER (WHERE Position = 'big blind'), 0) AS button_seat
FROM ({KEPT_ROWS_SQL}) k
GROUP BY 1, 2
"""

# Reference SQL for post_events.
POST_EVENTS_SQL = f"""
WITH k AS ({KEPT_ROWS_SQL})
SELECT tid AS TournID, hid AS HandID, Player, Seat, 'preflop' AS Round, 'posts ante' AS Action,
       0 AS ActionIndex, PostedAnte AS Amount
FROM k WHERE PostedAnte IS NOT NULL AND NOT isnan(PostedAnte)
UNION ALL
SELECT tid, hid, Player, Seat, 'preflop',
       CASE WHEN Position = 'big blind' THEN 'posts big blind'
            WHEN Position IN ('small blind', 'button') THEN 'posts small blind'
            WHEN Position IS NULL AND PostedBlind = Blinds[2] THEN 'posts big blind'
            ELSE 'posts small blind' END,
       0, PostedBlind
FROM k WHERE PostedBlind IS NOT NULL AND NOT isnan(PostedBlind)
"""

# Reference SQL for explode_actions: the posts plus every betting pair.
EXPLODE_ACTIONS_SQL = f"""
WITH k AS ({KEPT_ROWS_SQL}),
pairs AS (
  SELECT tid, hid, Player, Seat, 'preflop' AS Round, 1 AS r, unnest(PreflopAction) AS a,
         generate_subscripts(PreflopAction, 1) AS i FROM k
  UNION ALL SELECT tid, hid, Player, Seat, 'flop', 2, unnest(FlopAction), generate_subscripts(FlopAction, 1) FROM k
  UNION ALL SELECT tid, hid, Player, Seat, 'turn', 3, unnest(TurnAction), generate_subscripts(TurnAction, 1) FROM k
  UNION ALL SELECT tid, hid, Player, Seat, 'river', 4, unnest(RiverAction), generate_subscripts(RiverAction, 1) FROM k
)
SELECT tid AS TournID, hid AS HandID, Player, Seat, Round, a[1] AS Action,
       row_number() OVER (PARTITION BY tid, hid, Player, r ORDER BY i) AS ActionIndex,
       CASE WHEN a[1] IN ('folds', 'checks') THEN NULL
            ELSE CAST(TRY_CAST(trim(a[2]) AS DECIMAL(30, 6)) AS DOUBLE) END AS Amount
FROM pairs WHERE a[1] IN ('folds', 'checks', 'calls', 'bets', 'raises')
UNION ALL
SELECT * FROM ({POST_EVENTS_SQL})
"""


# Reference SQL for dedupe_player_hands: NaN amounts cleaned, digit ids only,
# the smallest Owner's row per (TournID, HandID, Player), ids as integers.
DEDUPE_PLAYER_HANDS_SQL = f"""
WITH c AS ({LOAD_PLAYER_HANDS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY TournID, HandID, Player ORDER BY Owner) AS rn
  FROM c
  WHERE regexp_full_match(TournID, '[0-9]+') AND regexp_full_match(HandID, '[0-9]+')
)
SELECT {", ".join(f"CAST({c} AS BIGINT) AS {c}" if c in ("TournID", "HandID") else c for c in PLAYER_HANDS_COLUMNS)}
FROM r WHERE rn = 1
"""
