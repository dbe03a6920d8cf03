"""Field extraction: hand rows in, typed hand-level and player-level columns out.

Each hand is split into lines once and every kind of line is gathered into
its own array (header, rounds, summary, seat lines, returns).  Players are
then exploded from the seat lines, each with the lines that are theirs: those
starting with the exact name followed by ': ', and the summary line of their
seat number, so a name that is a prefix of another never takes the other's
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.functions import text as tx
from tablestakes.functions.arrays import explode_kept
from tablestakes.schemas import BETTING_VERBS, PLAYER_HANDS_COLUMNS

_VERB_RX = r"^(" + "|".join(BETTING_VERBS) + r")(?: |$)"
_ANY_VERB_RX = r"^(\S+)"
_AMOUNT_AFTER_VERB_RX = r"^\S+ (" + tx.WRITTEN_NUM_RX + r")"
_UNCALLED_RX = r"(?d)^Uncalled bet \((\d+(?:\.\d+)?)\) returned to (.*)$"
_SUMMARY_SEAT_RX = r"(?d)^Seat (\d+): (.*)$"
_POSITION_TAGS_RX = r"^((?: \((?:button|small blind|big blind)\))*)"
_POSITION_RX = r"^ \((button|small blind|big blind)\)"
_RESULT_WORD_RX = r"(?d)^.*\b(folded|won|lost|mucked)\b"
_BALANCE_RX = r"(?:collected|won) \((\d+(?:\.\d+)?)\)"
_SUMMARY_REVEAL_RX = r"(?:showed|mucked) \[([^\]]*)\]"
_BODY_SHOW_RX = r"^shows \[([^\]]*)\]"
_COMBINATION_RX = r"(?d) with (.*)$"
_ANTE_POST_RX = r"^posts the ante (\d+(?:\.\d+)?)"
_BLIND_POST_RX = r"^posts (?:small|big) blind (\d+(?:\.\d+)?)"
_BOUNTY_RXS = [
    r"^ wins the [$€£]?(\d+(?:\.\d+)?) bounty for eliminating ",
    r"(?d)^ wins [$€£]?(\d+(?:\.\d+)?) for eliminating .* and their own bounty increases",
    r"(?d)^ wins [$€£]?(\d+(?:\.\d+)?) for splitting the elimination of .* and their own bounty increases",
]
_FINISH_PLACE_RX = r"^ finished the tournament in (\d+)(?:st|nd|rd|th) place"
_WINS_TOURNAMENT_RX = r"^ wins the tournament"
_FINISHED_RX = r"^ finished the tournament"
_PRIZE_RX = r"and receive[sd] [$€£]?(\d+(?:\.\d+)?)"
_TICKET_RX = r"^ wins a '[^']*?[$€£](\d+(?:\.\d+)?)[^']*' ticket"
_TOTAL_POT_RX = r"^Total pot (\d+(?:\.\d+)?)"
_RAKE_RX = r"Rake (\d+(?:\.\d+)?)"
_MAIN_POT_RX = r"Main pot (\d+(?:\.\d+)?)\."
_SIDE_POT_RX = r"Side pot(?:-\d+)? (\d+(?:\.\d+)?)\."

_RESULT_NAMES = {
    "folded": "folded",
    "won": "won at showdown",
    "lost": "lost at showdown",
    "mucked": "mucked at showdown",
}

DEC = "decimal(30,6)"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


# ------------------------------------------------------------------ hand level


def with_hand_sections(hands: DataFrame) -> DataFrame:
    """Add the hand's line arrays: header, the four rounds, body, summary and
    all lines, plus seat, summary-seat and returned-bet structs."""
    lines = tx.lines_of(F.col("text"))
    df = hands.withColumn("_lines", lines)
    L = F.col("_lines")
    df = df.withColumn("_star", F.transform(L, lambda l: F.startswith(l, F.lit(tx.SECTION))))
    df = df.withColumns(
        {
            "_i_hole": tx.marker_index(L, tx.HOLE_CARDS),
            "_i_flop": tx.marker_index(L, tx.FLOP),
            "_i_turn": tx.marker_index(L, tx.TURN),
            "_i_river": tx.marker_index(L, tx.RIVER),
            "_i_summary": tx.marker_index(L, tx.SUMMARY),
        }
    )
    star = F.col("_star")
    df = df.withColumns(
        {
            "_header": tx.lines_before(L, F.col("_i_hole")),
            "_pre": tx.section_lines(L, star, F.col("_i_hole")),
            "_flop": tx.section_lines(L, star, F.col("_i_flop")),
            "_turn": tx.section_lines(L, star, F.col("_i_turn")),
            "_river": tx.section_lines(L, star, F.col("_i_river")),
            "_body": tx.lines_before(L, F.col("_i_summary")),
            "_summary": tx.lines_after(L, F.col("_i_summary")),
        }
    )
    seat = F.transform(
        F.filter("_header", lambda l: l.rlike(tx.SEAT_RX)),
        lambda l: F.struct(
            F.regexp_extract(l, tx.SEAT_RX, 1).try_cast("bigint").alias("Seat"),
            F.regexp_extract(l, tx.SEAT_RX, 2).alias("Player"),
            tx.exact_double(F.regexp_extract(l, tx.SEAT_RX, 3)).alias("Stack"),
            tx.exact_double(F.regexp_extract(l, tx.SEAT_RX, 4)).alias("Bounty"),
        ),
    )
    summary_seat = F.transform(
        F.filter("_summary", lambda l: l.rlike(_SUMMARY_SEAT_RX)),
        lambda l: F.struct(
            F.regexp_extract(l, _SUMMARY_SEAT_RX, 1).try_cast("bigint").alias("seat"),
            F.regexp_extract(l, _SUMMARY_SEAT_RX, 2).alias("after"),
        ),
    )
    uncalled = F.transform(
        F.filter(L, lambda l: l.rlike(_UNCALLED_RX)),
        lambda l: F.struct(
            tx.rtrim_space(F.regexp_extract(l, _UNCALLED_RX, 2)).alias("name"),
            F.regexp_extract(l, _UNCALLED_RX, 1).try_cast(DEC).alias("amount"),
        ),
    )
    return df.withColumns(
        {
            "_seats": seat,
            "_summary_seats": summary_seat,
            "_uncalled": uncalled,
            "_has_ante": F.exists(L, lambda l: l.contains(": posts the ante ")),
        }
    )


def board_fields(lines: Column) -> dict[str, Column]:
    """Cumulative boards from the round marker lines; [] when not reached."""

    def board(marker: str) -> Column:
        line = F.get(F.filter(lines, lambda l: F.startswith(l, F.lit(marker))), 0)
        return F.coalesce(tx.cards_in(line), _empty_strings())

    return {
        "BoardFlop": board(tx.FLOP + " ["),
        "BoardTurn": board(tx.TURN),
        "BoardRiver": board(tx.RIVER),
    }


def pot_fields(summary: Column) -> dict[str, Column]:
    """Logged total, rake and main/side pots from the summary 'Total pot' line."""
    line = F.get(F.filter(summary, lambda l: F.startswith(l, F.lit("Total pot"))), 0)
    total = tx.exact_double(F.regexp_extract(line, _TOTAL_POT_RX, 1))
    main = tx.exact_double(F.regexp_extract(line, _MAIN_POT_RX, 1))
    sides = F.transform(F.regexp_extract_all(line, F.lit(_SIDE_POT_RX), 1), tx.exact_double)
    breakdown = (
        F.when(main.isNotNull(), F.concat(F.array(main), sides))
        .when(total.isNotNull(), F.array(total))
        .otherwise(F.array().cast("array<double>"))
    )
    return {
        "TotalPotLog": total,
        "Rake": tx.exact_double(F.regexp_extract(line, _RAKE_RX, 1)),
        "PotBreakdown": breakdown,
    }


# ---------------------------------------------------------------- player level


def _actions(rests: Column, all_verbs: bool) -> Column:
    verb_rx = _ANY_VERB_RX if all_verbs else _VERB_RX
    picked = F.filter(rests, lambda r: r.rlike(verb_rx))
    pairs = F.transform(
        picked,
        lambda r: F.array(F.regexp_extract(r, verb_rx, 1), F.regexp_extract(r, _AMOUNT_AFTER_VERB_RX, 1)),
    )
    return F.when(F.size(pairs) > 0, pairs).otherwise(F.array(F.array(F.lit(""), F.lit(""))))


def _first_amount(rests: Column, rx: str) -> Column:
    hit = F.get(F.filter(rests, lambda r: r.rlike(rx)), 0)
    return tx.exact_double(F.regexp_extract(hit, rx, 1))


def _sum_decimal(amounts: Column) -> Column:
    """Exact sum of a decimal array as double; NULL for an empty array."""
    total = F.aggregate(amounts, F.lit(0).cast(DEC), lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast(DEC))).cast(DEC))
    return F.when(F.size(amounts) > 0, total.cast("double"))


def with_player_lines(hands: DataFrame) -> DataFrame:
    """Add to every struct of ``_seats`` the player's own lines, without the name.

    Spark evaluates an array function again wherever its result is used, so each of
    these is computed here, once per player, and then read by name."""
    df = hands.withColumns(
        {
            "_shows": F.filter("_body", lambda l: l.contains(": shows [")),
            "_ends": F.filter("_lines", lambda l: l.contains(" wins ") | l.contains(" finished the tournament")),
            "_named": F.transform("_seats", lambda s: s.withField("prefix", F.concat(s["Player"], F.lit(": ")))),
        }
    )

    def own_lines(s: Column) -> Column:
        spoken = {n: tx.player_rest(F.col(f"_{n}"), s["prefix"]) for n in ("header", "pre", "flop", "turn", "river", "shows")}
        return F.struct(
            *[s[c].alias(c) for c in ("Seat", "Player", "Stack", "Bounty")],
            *[rests.alias(n) for n, rests in spoken.items()],
            tx.player_rest(F.col("_ends"), s["Player"]).alias("ends"),
            F.get(F.filter("_summary_seats", lambda x: x["seat"] == s["Seat"]), 0)["after"].alias("after"),
            F.transform(
                F.filter("_uncalled", lambda u: u["name"] == tx.rtrim_space(s["Player"])), lambda u: u["amount"]
            ).alias("returned"),
        )

    return df.withColumn("_seats", F.transform("_named", own_lines)).drop("_shows", "_ends", "_named")


def player_fields(seat: Column, all_verbs: bool = False) -> dict[str, Column]:
    """Per-player fields of one seat struct of ``with_player_lines``."""
    player = seat["Player"]
    ends = seat["ends"]

    # Summary line of the same seat: the text after the name.
    after = seat["after"]
    rest = F.when(F.startswith(after, player), after.substr(F.length(player) + 1, F.lit(1 << 30))).otherwise(after)
    tags = F.regexp_extract(rest, _POSITION_TAGS_RX, 1)
    outcome = rest.substr(F.length(tags) + 1, F.lit(1 << 30))

    word = F.regexp_extract(outcome, _RESULT_WORD_RX, 1)
    result = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in _RESULT_NAMES.items() for x in kv]), word),
        F.lit("won without showdown"),
    )

    summary_cards = F.when(
        outcome.rlike(_SUMMARY_REVEAL_RX),
        F.filter(F.split(F.trim(F.regexp_extract(outcome, _SUMMARY_REVEAL_RX, 1)), " +"), lambda c: c != ""),
    )
    body_show = F.get(F.filter(seat["shows"], lambda r: r.rlike(_BODY_SHOW_RX)), 0)
    body_cards = F.when(
        body_show.isNotNull(),
        F.filter(F.split(F.trim(F.regexp_extract(body_show, _BODY_SHOW_RX, 1)), " +"), lambda c: c != ""),
    )
    shown = F.coalesce(summary_cards, body_cards)
    combination = F.when(
        outcome.rlike(r"\bshowed\b"), tx.nullif_empty(tx.rtrim_space(F.regexp_extract(outcome, _COMBINATION_RX, 1)))
    )

    bounty_lines = F.filter(ends, lambda r: F.exists(F.array(*[r.rlike(rx) for rx in _BOUNTY_RXS]), lambda b: b))
    bounty_amounts = F.transform(
        bounty_lines,
        lambda r: F.coalesce(*[F.regexp_extract(r, rx, 1).try_cast(DEC) for rx in _BOUNTY_RXS]),
    )

    places = F.transform(
        F.filter(ends, lambda r: r.rlike(_FINISH_PLACE_RX)),
        lambda r: F.regexp_extract(r, _FINISH_PLACE_RX, 1).try_cast("bigint"),
    )
    final_rank = (
        F.when(F.size(places) > 0, F.array_max(places))
        .when(F.exists(ends, lambda r: r.rlike(_WINS_TOURNAMENT_RX)), F.lit(1))
        .when(F.exists(ends, lambda r: r.rlike(_FINISHED_RX)), F.lit(0))
        .otherwise(F.lit(-1))
        .cast("bigint")
    )
    finish_lines = F.filter(ends, lambda r: r.rlike(_FINISHED_RX) | r.rlike(_WINS_TOURNAMENT_RX))
    prize = F.coalesce(_first_amount(finish_lines, _PRIZE_RX), _first_amount(ends, _TICKET_RX))

    def all_in(lines: Column) -> Column:
        return F.exists(lines, lambda r: r.contains("all-in"))

    return {
        "Player": player,
        "Seat": seat["Seat"],
        "Stack": seat["Stack"],
        "Bounty": seat["Bounty"],
        "PostedAnte": _first_amount(seat["header"], _ANTE_POST_RX),
        "Position": tx.extract(rest, _POSITION_RX),
        "PostedBlind": _first_amount(seat["header"], _BLIND_POST_RX),
        "PreflopAction": _actions(seat["pre"], all_verbs),
        "FlopAction": _actions(seat["flop"], all_verbs),
        "TurnAction": _actions(seat["turn"], all_verbs),
        "RiverAction": _actions(seat["river"], all_verbs),
        "AnteAllIn": F.col("_has_ante") & all_in(seat["header"]),
        "PreflopAllIn": all_in(seat["pre"]),
        "FlopAllIn": all_in(seat["flop"]),
        "TurnAllIn": all_in(seat["turn"]),
        "RiverAllIn": all_in(seat["river"]),
        "RevealedCards": F.array(F.get(shown, 0), F.get(shown, 1)),
        "CardCombination": combination,
        "Result": result,
        "Balance": tx.exact_double(F.regexp_extract(outcome, _BALANCE_RX, 1)),
        "UncalledReturned": _sum_decimal(seat["returned"]),
        "BountyWon": _sum_decimal(bounty_amounts),
        "FinalRank": final_rank,
        "Prize": prize,
    }


HAND_LEVEL = [
    "Modality",
    "TableSize",
    "BuyIn",
    "TournID",
    "TableID",
    "HandID",
    "HandStartTimeCET",
    "HandStartTimeLocal",
    "HandTimezone",
    "Level",
    "Ante",
    "Blinds",
    "Owner",
    "OwnersHand",
    "Playing",
    "BoardFlop",
    "BoardTurn",
    "BoardRiver",
    "TotalPotLog",
    "Rake",
    "PotBreakdown",
]


def player_rows(hand_rows: DataFrame, all_verbs: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """All 45 columns (plus ``source_file``) for every seated player of every hand.

    ``hand_rows`` holds one row per hand with the file context, the header
    fields and ``text``.  Hand-level fields are finished before the seats are
    exploded, and only a player's own lines travel with each player row; the
    player fields are then one projection, where Spark shares repeated
    subexpressions (a lambda would recompute them).  ``all_verbs``
    keeps every word after a player's name as an action, as older converted
    datasets did.  ``carry`` names hand-row columns kept after the 45.
    """
    df = with_player_lines(with_hand_sections(hand_rows))
    boards = board_fields(F.col("_lines"))
    pots = pot_fields(F.col("_summary"))
    hand_cols = [c for c in HAND_LEVEL if c not in boards and c not in pots]
    df = df.select(
        "source_file",
        *hand_cols,
        *carry,
        *[c.alias(n) for n, c in {**boards, **pots}.items()],
        "_seats",
        "_has_ante",
    )
    seats = explode_kept(df, F.col("_seats"), "_seat", ["source_file", *HAND_LEVEL, *carry, "_has_ante"])
    fields = player_fields(F.col("_seat"), all_verbs)
    return seats.select(
        "source_file",
        *[F.col(c) if c in HAND_LEVEL else fields[c].alias(c) for c in PLAYER_HANDS_COLUMNS],
        *carry,
    )
