"""Incremental ingest: several micro-batches, a restart, and agreement with
batch builds over the final sink."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablestakes.operators.dimensions import build_dim_final_rank, build_dim_hand, build_dim_tournament
from tablestakes.operators.events import with_numeric_ids
from tablestakes.operators.privacy import anonymize_table, owners_of
from tablestakes.operators.strength import build_fact_player_action
from tablestakes.sources.tables import load_player_hands
from tablestakes.streaming.ingest import IncrementalIngest
from tablestakes.streaming.release import SharedRelease

KEY = ["Owner", "TournID", "HandID", "Player"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stage(tables, src, groups):
    """Write the deliveries of log_drops into ``src`` as ``groups`` files, in arrival order."""
    drops = pq.read_table(f"{tables}/log_drops.parquet").to_pandas().sort_values(["arrived_at", "path"])
    bounds = np.linspace(0, len(drops), groups + 1).astype(int)
    for n in range(groups):
        part = drops.iloc[bounds[n] : bounds[n + 1]]
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), f"{src}/d{n:03d}.parquet")


def test_batches_and_restart_match_batch_builds(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    base = load_player_hands(spark, f"{tables}/player_hands.parquet")
    src = tmp_path / "src"
    src.mkdir()
    _stage(tables, src, 3)

    ingest = IncrementalIngest(spark, base, str(tmp_path / "state"))
    ingest.run(str(src), max_files_per_trigger=1)
    first = ingest.added_rows().count()
    ingest.run(str(src), max_files_per_trigger=1)  # restart with nothing new
    assert ingest.added_rows().count() == first

    one_shot = IncrementalIngest(spark, base, str(tmp_path / "one"))
    one_shot.run(str(src))
    added = ingest.added_rows()
    assert _rows(added) == _rows(one_shot.added_rows())

    # Each hand once, never one already in the base table.
    assert added.select(*KEY).distinct().count() == added.count()
    hands = ["Owner", "TournID", "HandID"]
    assert added.select(*hands).distinct().join(base.select(*hands).distinct(), hands).count() == 0

    ledger = ingest.ledger()
    drops = spark.read.parquet(f"{tables}/log_drops.parquet")
    assert ledger.count() == drops.count()
    assert ledger.select("path").distinct().count() == drops.count()
    total_added = ledger.agg(F.sum("added_hands")).first()[0]
    assert total_added == added.select(*hands).distinct().count()
    assert ledger.where((F.col("status") == "FAIL") & (F.col("added_hands") != 0)).count() == 0

    sink = base.unionByName(added)
    assert _rows(ingest.dim_tournament()) == _rows(build_dim_tournament(sink))
    assert _rows(ingest.dim_hand()) == _rows(build_dim_hand(sink))
    assert _rows(ingest.dim_final_rank()) == _rows(build_dim_final_rank(sink))
    assert _rows(ingest.fact()) == _rows(build_fact_player_action(sink))


def test_ingest_goes_on_after_compaction(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    base = load_player_hands(spark, f"{tables}/player_hands.parquet")
    later, src = tmp_path / "later", tmp_path / "src"
    later.mkdir()
    src.mkdir()
    _stage(tables, later, 2)
    ingest = IncrementalIngest(spark, base, str(tmp_path / "state"))
    for part in sorted(later.iterdir()):
        (src / part.name).write_bytes(part.read_bytes())
        ingest.run(str(src))
        report = ingest.compact_dimensions().collect()
        assert _rows(ingest.compact_dimensions()) == sorted(map(tuple, report), key=repr)  # again: no change
        assert [r.differing_rows for r in report] == [0, 0, 0]
        assert len({r.tournaments for r in report}) == 1

    sink = base.unionByName(ingest.added_rows())
    assert _rows(ingest.dim_tournament()) == _rows(build_dim_tournament(sink))
    assert _rows(ingest.dim_hand()) == _rows(build_dim_hand(sink))
    assert _rows(ingest.dim_final_rank()) == _rows(build_dim_final_rank(sink))


def test_extended_release_equals_one_made_at_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    base = load_player_hands(spark, f"{tables}/player_hands.parquet")
    src = tmp_path / "src"
    src.mkdir()
    _stage(tables, src, 2)
    ingest = IncrementalIngest(spark, base, str(tmp_path / "state"))
    release = SharedRelease(ingest, str(tmp_path / "release"), "pepper")
    ingest.initialize()
    release.extend()
    before = release.through()
    ingest.run(str(src), max_files_per_trigger=1)
    release.extend()
    after = release.through()
    release.extend()  # nothing new
    assert before == 0 < after == release.through()

    sink = base.unionByName(ingest.added_rows())
    clear = {"fact_player_action": build_fact_player_action, "dim_tournament": build_dim_tournament, "dim_hand": build_dim_hand}
    for name, build in clear.items():
        whole = anonymize_table(build(sink), "pepper", "full")
        assert release.table(name).columns == whole.columns
        assert _rows(release.table(name)) == _rows(whole)
    counts = {(r.table_name, r.column_name): r.distinct_values for r in release.manifest().collect()}
    assert counts["dim_tournament", "TournID"] == release.table("dim_tournament").select("TournID").distinct().count()


def _ledger(ingest):
    return _rows(ingest.ledger().select("path", "arrived_at", "status", "hands", "added_hands"))


def test_order_and_size_of_batches_do_not_matter(spark, data_dir, tmp_path):
    """Deliveries in shuffled part files, one a batch, against all in a single batch."""
    tables = f"{data_dir}/sf0.001"
    base = load_player_hands(spark, f"{tables}/player_hands.parquet")
    drops = pq.read_table(f"{tables}/log_drops.parquet").to_pandas().sort_values(["arrived_at", "path"], ascending=False)
    # Growing copies of one log, the last delivered first, so that its hands are claimed again.
    groups = [drops.iloc[k::4] for k in range(4)]
    random.Random(1).shuffle(groups)
    for where in ("parts", "whole"):
        (tmp_path / where).mkdir()
    for n, part in enumerate(groups):
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), tmp_path / "parts" / f"{n}.parquet")
        os.utime(tmp_path / "parts" / f"{n}.parquet", (1000 + n, 1000 + n))
    pq.write_table(pa.Table.from_pandas(drops, preserve_index=False), tmp_path / "whole" / "all.parquet")
    parts, whole = (IncrementalIngest(spark, base, str(tmp_path / f"{name}-state")) for name in ("parts", "whole"))
    parts.run(str(tmp_path / "parts"), max_files_per_trigger=1)
    whole.run(str(tmp_path / "whole"))
    assert parts._replaced().count() > 0
    assert _ledger(parts) == _ledger(whole)
    assert _rows(parts.added_rows()) == _rows(whole.added_rows())
    assert _rows(parts.fact()) == _rows(whole.fact()) == _rows(build_fact_player_action(base.unionByName(whole.added_rows())))


def test_raw_logs_dropped_in_several_runs(spark, data_dir, tmp_path):
    logs = pq.read_table(f"{data_dir}/sf0.001/hand_logs.parquet").to_pandas().sort_values(["modified_at", "path"])
    logs = [(r.path.rsplit("/", 1)[-1], r.content, r.modified_at.timestamp()) for r in logs.itertuples()]
    logs.insert(3, ("HH empty.txt", b"", logs[2][2]))
    logs[-2] = ("HH [x] {1}.txt", *logs[-2][1:])
    lots, once = tmp_path / "lots", tmp_path / "once"
    for folder in (lots, once):
        (folder / "sub").mkdir(parents=True)
        (folder / "sub" / "HH9.txt").write_bytes(logs[0][1])

    def drop(folder, some):
        for name, content, modified in some:
            (folder / name).write_bytes(content)
            os.utime(folder / name, (modified, modified))

    grown = IncrementalIngest(spark, None, str(tmp_path / "grown"), model=False)
    seen = []
    for k in range(3):
        drop(lots, logs[len(logs) * k // 3 : len(logs) * (k + 1) // 3])
        grown.run_folder(str(lots))
        rows = _rows(grown.sink())
        assert set(map(repr, seen)) <= set(map(repr, rows))  # rows once added stay
        seen = rows
    grown.run_folder(str(lots))  # nothing new
    drop(once, logs)
    single = IncrementalIngest(spark, None, str(tmp_path / "single"), model=False)
    single.run_folder(str(once))
    assert seen and _rows(grown.sink()) == seen == _rows(single.sink())
    named = lambda ingest: sorted((r.path.rsplit("/", 1)[-1], r.status, r.hands, r.added_hands) for r in ingest.ledger().collect())
    assert named(grown) == named(single)
    names = [n for n, _, _ in logs if n.startswith("HH") and n.endswith(".txt")]
    assert [r[0] for r in named(grown)] == sorted(names)
    assert ("HH empty.txt", "FAIL", 0, 0) in named(grown)
    with pytest.raises(ValueError):
        single.run_folder(str(tmp_path / "logs [1]"))


def test_odd_names_repeat_no_other_files(spark, tmp_path, monkeypatch):
    names = ["HH1.txt", "HH2.txt", "HH3 .txt", "HH.txt", "HH [x].txt", "HH{1}.txt", "HH*?.txt"]
    for name in [*names, "notes [1].txt"]:
        (tmp_path / name).write_text("made up for the test")
    read = []
    ingest = IncrementalIngest(spark, None, str(tmp_path / "out"), model=False)
    monkeypatch.setattr(ingest, "_process_raw_logs", lambda files, _: read.extend(r.path.rsplit("/", 1)[-1] for r in files.collect()))
    ingest.run_folder(str(tmp_path))
    assert set(read) == set(names)
    assert [read.count(n) for n in names[:4]] == [1] * 4


def test_release_for_a_growing_group_equals_one_made_at_once(spark, data_dir, tmp_path):
    """Owners join in three lots, the largest name first, so smaller owners' copies of shared
    hands replace those released before."""
    rows = load_player_hands(spark, f"{data_dir}/sf0.001/player_hands.parquet")
    owners = sorted((r.Owner for r in rows.select("Owner").distinct().collect()), reverse=True)
    ingest = IncrementalIngest(spark, None, str(tmp_path / "state"))
    release = SharedRelease(ingest, str(tmp_path / "release"), "pepper", "keep-owner")
    names = set()
    for k in range(3):
        lot = owners[len(owners) * k // 3 : len(owners) * (k + 1) // 3]
        ingest.add_rows(rows.where(F.col("Owner").isin(lot)))
        ingest.add_rows(rows.where(F.col("Owner").isin(lot)))  # again: nothing new
        release.extend()
        so_far = rows.where(F.col("Owner").isin(owners[: len(owners) * (k + 1) // 3]))
        fact = build_fact_player_action(so_far)
        whole = anonymize_table(fact, "pepper", "keep-owner", owners_of(with_numeric_ids(so_far)))
        assert _rows(release.table("fact_player_action")) == _rows(whole)
        names.add(release.table("fact_player_action").where(F.col("Player").isin(owners)).select("Player").distinct().count())
    assert len(names) > 1
    assert {r.mode for r in release.manifest().collect()} == {"keep-owner"}
