"""Written star schemas read back as the tables they were built from."""

import pytest

from tablestakes.operators.privacy import anonymize_table
from tablestakes.plans.model import SHARED_TABLES, share_star_schema, star_schema, write_star_schema
from tablestakes.sources.tables import load_player_hands


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def hands(spark, data_dir):
    return load_player_hands(spark, f"{data_dir}/sf0.001/player_hands.parquet")


def test_written_tables(spark, hands, tmp_path):
    out = str(tmp_path / "star")
    counts = {r.table_name: r.row_count for r in write_star_schema(spark, hands, out).collect()}
    tables = star_schema(hands)
    assert set(counts) == set(tables)
    for name, built in tables.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == built.columns
        assert rows_of(written) == rows_of(built) and counts[name] == written.count() > 0


def test_shared_tables(spark, hands, tmp_path):
    out = str(tmp_path / "shared")
    counts = {r.table_name: r.row_count for r in share_star_schema(spark, hands, out, "full", "pepper").collect()}
    assert set(counts) == set(SHARED_TABLES)
    for name in SHARED_TABLES:
        written = spark.read.parquet(f"{out}/{name}")
        assert rows_of(written) == rows_of(anonymize_table(star_schema(hands)[name], "pepper", "full"))
    assert {r.table_name for r in spark.read.parquet(f"{out}/manifest").collect()} == set(SHARED_TABLES)
