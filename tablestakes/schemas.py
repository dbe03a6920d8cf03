"""Declared schemas of every table the library reads or writes.

Tables are always read and written with these types, never inferred ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_AS = T.ArrayType(T.StringType(), containsNull=True)
_AD = T.ArrayType(T.DoubleType(), containsNull=True)
_AAS = T.ArrayType(T.ArrayType(T.StringType(), containsNull=True), containsNull=True)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The converted table: one row per seated player per hand, 45 columns in order.
PLAYER_HANDS_FIELDS: list[tuple[str, T.DataType]] = [
    ("Modality", _S),
    ("TableSize", _L),
    ("BuyIn", _S),
    ("TournID", _S),
    ("TableID", _S),
    ("HandID", _S),
    ("HandStartTimeCET", _TS),
    ("HandStartTimeLocal", _TS),
    ("HandTimezone", _S),
    ("Level", _S),
    ("Ante", _D),
    ("Blinds", _AD),
    ("Owner", _S),
    ("OwnersHand", _AS),
    ("Playing", _L),
    ("Player", _S),
    ("Seat", _L),
    ("PostedAnte", _D),
    ("Position", _S),
    ("PostedBlind", _D),
    ("Stack", _D),
    ("Bounty", _D),
    ("PreflopAction", _AAS),
    ("FlopAction", _AAS),
    ("TurnAction", _AAS),
    ("RiverAction", _AAS),
    ("AnteAllIn", _B),
    ("PreflopAllIn", _B),
    ("FlopAllIn", _B),
    ("TurnAllIn", _B),
    ("RiverAllIn", _B),
    ("BoardFlop", _AS),
    ("BoardTurn", _AS),
    ("BoardRiver", _AS),
    ("RevealedCards", _AS),
    ("CardCombination", _S),
    ("Result", _S),
    ("Balance", _D),
    ("UncalledReturned", _D),
    ("BountyWon", _D),
    ("TotalPotLog", _D),
    ("Rake", _D),
    ("PotBreakdown", _AD),
    ("FinalRank", _L),
    ("Prize", _D),
]
PLAYER_HANDS = _struct(PLAYER_HANDS_FIELDS)
PLAYER_HANDS_COLUMNS = [n for n, _ in PLAYER_HANDS_FIELDS]
DOUBLE_COLUMNS = [n for n, t in PLAYER_HANDS_FIELDS if t == _D]

# The raw log listing, shaped like Spark's binaryFile source.
HAND_LOGS = _struct([("path", _S), ("modified_at", _TS), ("size", _L), ("content", T.BinaryType())])
LOG_DROPS = _struct([("path", _S), ("arrived_at", _TS), ("size", _L), ("content", T.BinaryType())])

# The event fact, 32 columns in order.
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Owner", _S),
    ("TournID", _L),
    ("HandID", _L),
    ("Round", _S),
    ("Player", _S),
    ("Seat", _L),
    ("Position", _S),
    ("Stack", _D),
    ("PostedAnte", _D),
    ("PostedBlind", _D),
    ("Action", _S),
    ("ActionIndex", _L),
    ("ActionOrder", _L),
    ("AddedValue", _D),
    ("TotalValue", _D),
    ("TotalPot", _D),
    ("BoardC1", _S),
    ("BoardC2", _S),
    ("BoardC3", _S),
    ("BoardC4", _S),
    ("BoardC5", _S),
    ("OwnerC1", _S),
    ("OwnerC2", _S),
    ("OwnerCombination", _S),
    ("OwnerCombinationScore", _L),
    ("RevealedC1", _S),
    ("RevealedC2", _S),
    ("RevealedCombination", _S),
    ("RevealedCombinationScore", _L),
    ("RevealedPokerHand", _S),
    ("Result", _S),
    ("Balance", _D),
]
FACT = _struct(FACT_FIELDS)
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]

DIM_TOURNAMENT = _struct(
    [
        ("Owner", _S),
        ("TournID", _L),
        ("TournFirstHandTimeCET", _TS),
        ("TournFirstHandTimeLocal", _TS),
        ("TournTimezone", _S),
        ("Modality", _S),
        ("BuyIn", _S),
    ]
)
DIM_HAND = _struct(
    [
        ("Owner", _S),
        ("TournID", _L),
        ("HandID", _L),
        ("HandStartTimeCET", _TS),
        ("HandStartTimeLocal", _TS),
        ("HandTimezone", _S),
        ("TableSize", _L),
        ("Playing", _L),
        ("Level", _L),
        ("Ante", _D),
        ("SmallBlind", _D),
        ("BigBlind", _D),
    ]
)
DIM_FINAL_RANK = _struct([("Owner", _S), ("TournID", _L), ("Player", _S), ("FinalRank", _L), ("Prize", _D)])

# Time and zone columns that never leave in a shared release.
TIME_COLUMNS = [
    "TournFirstHandTimeCET",
    "TournFirstHandTimeLocal",
    "TournTimezone",
    "HandStartTimeCET",
    "HandStartTimeLocal",
    "HandTimezone",
]

# Vocabularies.
ROUNDS = ["preflop", "flop", "turn", "river"]
RESULTS = ["folded", "won without showdown", "won at showdown", "lost at showdown", "mucked at showdown"]
POSITIONS = ["button", "small blind", "big blind"]
BETTING_VERBS = ["folds", "checks", "calls", "bets", "raises"]
ACTIONS = ["posts ante", "posts small blind", "posts big blind"] + BETTING_VERBS
COMBINATIONS = [
    "High Card",
    "One Pair",
    "Two Pair",
    "Three of a Kind",
    "Straight",
    "Flush",
    "Full House",
    "Four of a Kind",
    "Straight Flush",
    "Royal Flush",
]
