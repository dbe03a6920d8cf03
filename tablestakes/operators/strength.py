"""Hand strength of the owner's and each revealer's cards at every event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.functions.cards import combination_name, holding_spec, with_category_scores
from tablestakes.operators.events import model_events
from tablestakes.schemas import FACT_COLUMNS, ROUNDS


def with_hand_strength(events: DataFrame) -> DataFrame:
    """Add OwnerCombination(Score) and RevealedCombination(Score) from the hole
    cards and the event's visible board; NULL unless both hole cards are known."""
    board = [f"BoardC{k}" for k in range(1, 6)]
    rounds = F.array(*[F.lit(r) for r in ROUNDS])
    round_no = F.array_position(rounds, F.col("Round")).cast("int") - 1
    df, specs = events, []
    for who in ("Owner", "Revealed"):
        scores, out = f"_{who.lower()}_scores", f"{who}CombinationScore"
        if scores in events.columns:
            # Computed once per hand and round before the events were exploded.
            df = df.withColumn(out, F.get(F.col(scores), round_no)).drop(scores)
        else:
            specs.append(holding_spec(f"{who}C1", f"{who}C2", board, out))
    df = with_category_scores(df, specs)
    return df.withColumns(
        {
            "OwnerCombination": combination_name(F.col("OwnerCombinationScore")),
            "RevealedCombination": combination_name(F.col("RevealedCombinationScore")),
        }
    )


def build_fact_player_action(player_hands: DataFrame, per_owner: bool = False) -> DataFrame:
    """The 32-column event fact.  ``per_owner`` models each owner's copy of a
    shared hand on its own (hand key includes Owner)."""
    return with_hand_strength(model_events(player_hands, per_owner)).select(*FACT_COLUMNS)
