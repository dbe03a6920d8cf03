"""Odd input that must neither stop a job nor lose rows in silence."""

import pytest
from pyspark.sql import functions as F

from sample_logs import SAMPLE_HAND, log_files, with_hand_id
from tablestakes import jobs
from tablestakes.operators.events import dedupe_player_hands
from tablestakes.operators.extract import player_rows
from tablestakes.operators.hands import file_frame, hand_rows
from tablestakes.operators.privacy import anonymize_table
from tablestakes.plans.convert import convert
from tablestakes.schemas import PLAYER_HANDS
from tablestakes.session import work_dir
from tablestakes.sources.logs import scan_logs
from tablestakes.sources.tables import load_player_hands, unmodelable
from tablestakes.streaming.ingest import IncrementalIngest


def _players(spark, text):
    return player_rows(hand_rows(file_frame(scan_logs(log_files(spark, {"HH1.txt": text})))))


def test_names_with_unusual_line_ends(spark):
    """A nickname made up for the test holds characters that Java takes for line ends."""
    before = {r.Player for r in _players(spark, SAMPLE_HAND).collect()}
    odd = "J.\u0085 \u2028Doe"
    after = _players(spark, SAMPLE_HAND.replace("J. Doe", odd))
    assert {r.Player for r in after.collect()} == before - {"J. Doe"} | {odd}
    assert after.first().Playing == len(before)


def test_very_many_blank_lines(spark):
    blank = "\n \t" * 100_000
    text = SAMPLE_HAND.rstrip() + blank + "\n" + with_hand_id(SAMPLE_HAND, 77).rstrip() + blank
    assert {r.HandID for r in _players(spark, text).select("HandID").distinct().collect()} >= {"77"}


def test_a_file_whose_first_hand_names_no_owner_still_converts_per_hand(spark):
    lines = SAMPLE_HAND.split("\n")
    bad = "\n".join(line for line in lines if not line.startswith("Dealt to"))
    text = bad.rstrip() + "\n\n" + with_hand_id(SAMPLE_HAND, 78)
    conv = convert(log_files(spark, {"HH1.txt": text}), per_hand=True)
    assert [r.status for r in conv.ledger.collect()] == ["DONE"]
    assert {r.HandID for r in conv.player_hands.collect()} == {"78"}


def test_ids_beyond_64_bits_are_set_aside(spark):
    rows = spark.createDataFrame([("1", "9" * 25, "a", "b"), ("1", "2", "a", "b")], "TournID string, HandID string, Player string, Owner string")
    full = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PLAYER_HANDS))
    assert unmodelable(full).count() == dedupe_player_hands(full).count() == 1


def test_files_that_arrive_later_are_seen(spark):
    """Two conversions of one folder in a session, with a file added between."""
    folder = work_dir(spark, "logs-test") + "/hand_logs.parquet"
    log_files(spark, {"HH1.txt": SAMPLE_HAND}).write.parquet(folder)
    tables = folder.rsplit("/", 1)[0]
    assert jobs.conversion_ledger(spark, tables).count() == 1
    log_files(spark, {"HH2.txt": with_hand_id(SAMPLE_HAND, 79)}).write.mode("append").parquet(folder)
    assert sorted(r.status for r in jobs.conversion_ledger(spark, tables).collect()) == ["DONE", "FAIL"]
    assert jobs.convert_logs(spark, tables).groupBy("HandID", "Player").count().where("count > 1").count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_deliveries_in_one_file_or_many_parts(spark, data_dir, parts):
    source = spark.read.parquet(f"{data_dir}/sf0.001/log_drops.parquet")
    tables = work_dir(spark, "drops-test")
    source.repartition(parts).write.parquet(f"{tables}/log_drops.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/player_hands.parquet").write.parquet(f"{tables}/player_hands.parquet")
    keys = ["Owner", "TournID", "HandID", "Player"]
    got = jobs.ingest_incremental(spark, tables).select(keys)
    want = jobs.ingest_incremental(spark, f"{data_dir}/sf0.001").select(keys)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_first_ingest_starts_again_after_an_interrupted_write(spark, data_dir):
    base = load_player_hands(spark, f"{data_dir}/sf0.001/player_hands.parquet")
    root = work_dir(spark, "interrupted")
    spark.range(0).write.parquet(f"{root}/fact/batch=0/_temporary/0")
    ingest = IncrementalIngest(spark, base, root)
    ingest.initialize()
    assert ingest.fact().count() > 0


def test_the_salt_stays_out_of_plans(spark):
    table = spark.createDataFrame([("a", "b")], "Player string, Owner string")
    released = anonymize_table(table, "made-up-secret", "full")
    row = released.first()
    assert row.Player != "a" and len(row.Player) == 16
    assert "made-up-secret" not in released._jdf.queryExecution().toString()


def test_keep_owner_release(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    clear = jobs.build_fact_player_action_job(spark, tables)
    owners = {r.Owner for r in jobs.owner_registry(spark, tables).collect()}
    released = jobs.share_keep_owner(spark, tables)
    assert released.columns == clear.columns and released.count() == clear.count()
    names = {r.Player for r in clear.select("Player").distinct().collect()}
    shown = {r.Player for r in released.select("Player").distinct().collect()}
    assert shown & names == owners & names and len(shown) == len(names)
