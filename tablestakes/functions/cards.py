"""Hand strength as pure column arithmetic (no UDF).

Cards become one 13-bit rank mask per suit (bit 0 is the two, bit 12 the ace).
From the masks: ``any`` ranks held at all, ``ge2``/``ge3``/``ge4`` ranks held in
at least 2/3/4 suits, and ``f`` the suit mask with five or more ranks (at most
one suit can have five of seven cards).  A straight is five consecutive bits of
a mask widened so that the ace also plays low.  The first true test wins:

10 royal flush, 9 straight flush, 8 four of a kind, 7 full house, 6 flush,
5 straight, 4 three of a kind, 3 two pair, 2 one pair, else 1 high card.

Kickers are ignored; cards are assumed distinct.  The masks are added as
columns in stages so that each is computed once and referenced by name, and
they are computed only where the score is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.schemas import COMBINATIONS

RANKS = "23456789TJQKA"
SUITS = "shdc"
ROYAL_MASK = 0x1F00  # ten to ace


def _card_bit_sql(card: str) -> str:
    """The card's bit in a 52-bit mask: 13 rank bits per suit, suits in SUITS order."""
    rank = f"instr('{RANKS}', substr({card}, 1, 1))"
    suit = f"instr('{SUITS}', substr({card}, 2, 1))"
    ok = f"{card} IS NOT NULL AND length({card}) = 2 AND {rank} > 0 AND {suit} > 0"
    return f"CASE WHEN {ok} THEN shiftleft(CAST(1 AS BIGINT), {rank} - 1 + 13 * ({suit} - 1)) ELSE CAST(0 AS BIGINT) END"


def _or(parts: list[str]) -> str:
    return "(" + " | ".join(parts) + ")"


def _and(parts: list[str]) -> str:
    return "(" + " & ".join(parts) + ")"


def _is_run(m: str) -> str:
    w = f"(shiftleft({m}, 1) | (shiftright({m}, 12) & 1))"
    return _and([f"shiftright({w}, {k})" for k in range(5)]) + " != 0"


RANK_MASKS = ("any", "ge2", "ge3", "ge4", "f")


def _rank_masks(m: list[str]) -> dict[str, str]:
    """The masks of ``RANK_MASKS`` from the four suit masks."""
    pairs = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]
    triples = [(0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3)]
    five_plus = " + ".join(f"CASE WHEN bit_count({x}) >= 5 THEN {x} ELSE 0 END" for x in m)
    masks = (
        _or(m),
        _or([f"({m[i]} & {m[j]})" for i, j in pairs]),
        _or([_and([m[i] for i in t]) for t in triples]),
        _and(m),
        f"({five_plus})",
    )
    return dict(zip(RANK_MASKS, masks))


def _category(any_: str, ge2: str, ge3: str, ge4: str, f: str) -> str:
    return f"""CAST(CASE
            WHEN ({f} & {ROYAL_MASK}) = {ROYAL_MASK} THEN 10
            WHEN {f} != 0 AND {_is_run(f)} THEN 9
            WHEN {ge4} != 0 THEN 8
            WHEN {ge3} != 0 AND bit_count({ge2}) >= 2 THEN 7
            WHEN {f} != 0 THEN 6
            WHEN {_is_run(any_)} THEN 5
            WHEN {ge3} != 0 THEN 4
            WHEN bit_count({ge2}) >= 2 THEN 3
            WHEN {ge2} != 0 THEN 2
            ELSE 1 END AS BIGINT)"""


def with_category_scores(df: DataFrame, specs: list[tuple[list[str], str, str | None]]) -> DataFrame:
    """Add one score column per ``(cards, out, when)`` spec: the 1..10 category
    of the best hand among the card columns ``cards`` (NULL cards skipped),
    NULL where the SQL condition ``when`` is false.

    The masks are written as SQL text and added in four stages shared by all
    specs, which keeps plan building cheap for these wide expressions."""
    stage1, stage2, stage3, final, temp = {}, {}, {}, {}, []
    for cards, out, when in specs:
        p = f"_{out}_"
        cols = [f"`{c}`" for c in cards]
        names = [f"{p}{s}" for s in SUITS]
        # One 52-bit mask per holding, then the four 13-bit suit masks from it.
        mask = " | ".join(_card_bit_sql(c) for c in cols)
        if when is not None:
            mask = f"CASE WHEN {when} THEN {mask} ELSE CAST(0 AS BIGINT) END"
        stage1[f"{p}all"] = f"({mask})"
        for k, n in enumerate(names):
            stage2[n] = f"CAST(shiftright({p}all, {13 * k}) & 8191 AS INT)"
        ranks = {f"{p}{k}": v for k, v in _rank_masks(names).items()}
        stage3.update(ranks)
        score = _category(*ranks)
        if when is not None:
            score = f"CASE WHEN {when} THEN {score} END"
        final[out] = score
        temp += [f"{p}all", *names, *ranks]
    for stage in (stage1, stage2, stage3, final):
        df = df.withColumns({k: F.expr(v) for k, v in stage.items()})
    return df.drop(*temp)


def hole_mask(first: str, second: str) -> str:
    """SQL text for the 52-bit mask of two hole cards; NULL unless both are known."""
    return f"CASE WHEN {first} IS NOT NULL AND {second} IS NOT NULL THEN {_card_bit_sql(first)} | {_card_bit_sql(second)} END"


def board_mask(cards: str, size: int) -> str:
    """SQL text for the 52-bit mask of the first ``size`` cards of an array."""
    return f"coalesce(aggregate(slice({cards}, 1, {size}), 0L, (m, c) -> m | {_card_bit_sql('c')}), 0L)"


def board_scores(hole: str, boards: str) -> str:
    """SQL text for the 1..10 categories of the hole cards ``hole`` with each of ``boards``
    (masks); NULL without hole cards.  Each stage is a ``transform``, so it is computed once."""
    suits = ", ".join(f"'{s}', CAST(shiftright(b | {hole}, {13 * k}) & 8191 AS INT)" for k, s in enumerate(SUITS))
    ranks = ", ".join(f"'{n}', {v}" for n, v in _rank_masks([f"m.{s}" for s in SUITS]).items())
    staged = f"transform(transform({boards}, b -> named_struct({suits})), m -> named_struct({ranks}))"
    return f"CASE WHEN {hole} IS NOT NULL THEN transform({staged}, r -> {_category(*[f'r.{n}' for n in RANK_MASKS])}) END"


def with_category_score(df: DataFrame, cards: list[str], out: str, when: str | None = None) -> DataFrame:
    """One score column; see ``with_category_scores``."""
    return with_category_scores(df, [(cards, out, when)])


def combination_name(score: Column) -> Column:
    """Category name of a score."""
    names = F.array(*[F.lit(n) for n in COMBINATIONS])
    return F.when(score.isNotNull(), F.element_at(names, score.cast("int")))


def holding_spec(hole1: str, hole2: str, board: list[str], out: str) -> tuple[list[str], str, str]:
    """A score spec for two hole cards plus a board; NULL unless both hole cards are known."""
    return [hole1, hole2, *board], out, f"`{hole1}` IS NOT NULL AND `{hole2}` IS NOT NULL"


def with_holding_score(df: DataFrame, hole1: str, hole2: str, board: list[str], out: str) -> DataFrame:
    """Category of two hole cards plus the board; NULL unless both hole cards are known."""
    return with_category_scores(df, [holding_spec(hole1, hole2, board, out)])
