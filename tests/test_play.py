"""Playing styles, profits, tickets and recovered hands, on made-up hands."""

import pytest
from sample_logs import CUT_HAND, KNOCKOUT_HAND, SAMPLE_HAND, log_files, with_hand_id
from tablestakes.operators.hands import file_frame, hand_rows
from tablestakes.plans.convert import convert, convert_folder
from tablestakes.plans.recover import recover_failed
from tablestakes.session import frozen
from tablestakes.sources.logs import scan_logs
from tablestakes.sources.tables import load_player_hands


@pytest.fixture(scope="module")
def rows(spark):
    files = log_files(spark, {"HH1.txt": SAMPLE_HAND, "HH2.txt": KNOCKOUT_HAND})
    once = frozen(convert(files).player_hands, "converted")
    return once.union(once)  # a table loaded twice


def by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_recovery_adds_good_hands_once(spark, tmp_path):
    again = with_hand_id(SAMPLE_HAND, 900009)
    files = log_files(
        spark,
        {
            "HH1.txt": SAMPLE_HAND,
            "HH2.txt": f"{SAMPLE_HAND}\n{again}",  # loses the collision with HH1
            "HH3.txt": f"{CUT_HAND}\n{KNOCKOUT_HAND}",  # one bad hand
            "HH4.txt": f"{again}\n{CUT_HAND}",
        },
    )
    table, *others = (str(tmp_path / n) for n in ("table", "quarantine", "ledger", "bad", "recovered"))
    failed = convert_folder(spark, files, table, *others[:2]).where("status = 'FAIL'")
    before = load_player_hands(spark, table).count()
    added = recover_failed(spark, files, failed, table, *others[2:])
    hands = {(r.Owner, r.TournID, r.HandID): r["count"] for r in added.groupBy("Owner", "TournID", "HandID").count().collect()}
    assert hands == {("hero", "5001", "900009"): 4, ("zed", "5002", "900002"): 3}
    assert load_player_hands(spark, table).count() == before + 7
    book = {r.source_file.split("/")[-1]: (r.recovered_hands, r.dropped_hands) for r in spark.read.parquet(others[3]).collect()}
    assert book == {"HH2.txt": (1, 0), "HH3.txt": (1, 1), "HH4.txt": (0, 1)}
    assert recover_failed(spark, files, failed, table, *others[2:]).count() == 0
    assert load_player_hands(spark, table).count() == before + 7


def test_recovery_reads_the_logs_once(spark, tmp_path):
    files = log_files(spark, {"HH1.txt": SAMPLE_HAND, "HH2.txt": f"{CUT_HAND}\n{KNOCKOUT_HAND}"})
    table, *others = (str(tmp_path / n) for n in ("table", "quarantine", "ledger", "bad", "recovered"))
    failed = convert_folder(spark, files, table, *others[:2]).where("status = 'FAIL'")
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    assert recover_failed(spark, files.mapInPandas(counted, files.schema), failed, table, *others[2:]).count() == 3
    assert read.value == 2
