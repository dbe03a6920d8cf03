"""Physical plan shape of the main jobs."""

import re

from sample_logs import SAMPLE_HAND, log_files
from tablestakes import jobs
from tablestakes.operators.strength import build_fact_player_action
from tablestakes.plans.convert import convert
from tablestakes.sources.tables import load_player_hands


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_shuffles_once_by_hand_and_runs_no_python(spark, data_dir):
    plan = _plan(build_fact_player_action(load_player_hands(spark, f"{data_dir}/sf0.01/player_hands.parquet")))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 1
    kind, keys = exchanges[0]
    assert kind == "hashpartitioning" and "TournID" in keys and "HandID" in keys
    assert "Python" not in plan
    # Only the columns modeling reads are scanned.
    scan = re.search(r"ReadSchema: struct<([^>]*(?:<[^>]*>)*[^>]*)>", plan)
    assert scan is None or "HandStartTimeCET" not in scan.group(1)


def test_dimensions_combine_map_side(spark, data_dir):
    for job in (jobs.build_dim_tournament, jobs.build_dim_hand, jobs.build_dim_final_rank):
        plan = _plan(job(spark, f"{data_dir}/sf0.01"))
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_" in plan


def test_conversion_parses_without_a_keyed_shuffle(spark):
    files = log_files(spark, {"HH1.txt": SAMPLE_HAND})
    plan = _plan(convert(files).player_hands)
    main = plan.split("InMemoryRelation")[0]
    assert "Exchange hashpartitioning" not in main
    assert "Python" not in plan
