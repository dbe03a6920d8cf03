"""Reading a real folder of log files."""

from sample_logs import SAMPLE_HAND
from tablestakes.plans.convert import convert
from tablestakes.sources.logs import read_log_folder


def test_folder_reads_only_hand_histories_at_top_level(spark, tmp_path):
    tmp_path = tmp_path / "logs [1]"
    tmp_path.mkdir()
    (tmp_path / "HH1.txt").write_bytes(b"\xef\xbb\xbf" + SAMPLE_HAND.replace("\n", "\r\n").encode())
    (tmp_path / "notes.txt").write_text("not a log")
    (tmp_path / "HHempty.txt").write_bytes(b"")
    (tmp_path / "HH2.txt.part").write_text(SAMPLE_HAND)
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "HH3.txt").write_text(SAMPLE_HAND)
    files = read_log_folder(spark, str(tmp_path))
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in files.collect())
    assert names == ["HH1.txt", "HHempty.txt"]
    assert set(files.columns) == {"path", "modified_at", "size", "content"}
    conv = convert(files)
    assert conv.player_hands.count() == 4
    ledger = {r["source_file"].rsplit("/", 1)[-1]: r for r in conv.ledger.collect()}
    assert ledger["HH1.txt"]["status"] == "DONE"
    assert (ledger["HHempty.txt"]["status"], ledger["HHempty.txt"]["hands"]) == ("FAIL", 0)
