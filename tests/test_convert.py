import datetime as dt

from pyspark.sql import functions as F

from sample_logs import CASH_HAND, CUT_HAND, KNOCKOUT_HAND, OMAHA_HAND, SAMPLE_HAND, log_files, with_hand_id
from tablestakes.operators.extract import player_rows
from tablestakes.operators.hands import dedupe_hands, file_frame, hand_rows, split_hands
from tablestakes.plans.convert import convert, convert_folder, existing_output_keys
from tablestakes.schemas import PLAYER_HANDS_COLUMNS
from tablestakes.sources.logs import scan_logs


def _players(spark, text, all_verbs=False):
    logs = scan_logs(log_files(spark, {"HH1.txt": text}))
    rows = player_rows(hand_rows(file_frame(logs)), all_verbs).collect()
    return {r["Player"]: r for r in rows}


def test_scan_selects_names_and_normalizes_text(spark):
    files = log_files(
        spark,
        {
            "HHa.txt": b"\xef\xbb\xbfline one\r\nline two  \rthree\xff",
            "HHempty.txt": b"",
            "summary.txt": b"x",
            "HHb.txt.part": b"x",
        },
    )
    out = {r["source_file"]: r["text"] for r in scan_logs(files).collect()}
    assert set(out) == {"/logs/HHa.txt", "/logs/HHempty.txt"}
    assert out["/logs/HHempty.txt"] == ""
    assert out["/logs/HHa.txt"] == "line one\nline two  \nthree�"


def test_split_ignores_chat_and_preamble(spark):
    text = "preamble\n" + KNOCKOUT_HAND + "\n\n  \n" + SAMPLE_HAND + "\n\n\n"
    hands = split_hands(scan_logs(log_files(spark, {"HH1.txt": text}))).orderBy("hand_pos").collect()
    assert [h["HandID"] for h in hands] == ["900002", "900001"]
    assert [h["hand_pos"] for h in hands] == [1, 2]
    assert hands[0]["text"].endswith("Six high")
    assert not hands[1]["text"].endswith("\n")


def test_dedupe_keeps_first_copy_per_file(spark):
    second = SAMPLE_HAND.replace("Rake 0", "Rake 1")
    text = SAMPLE_HAND + "\n" + KNOCKOUT_HAND + "\n" + second + "\nPokerStars Hand #x\nPokerStars Hand #y\n"
    files = log_files(spark, {"HH1.txt": text, "HH2.txt": SAMPLE_HAND})
    rows = dedupe_hands(scan_logs(files)).orderBy("source_file", "hand_pos").collect()
    got = [(r["source_file"][-7:], r["hand_pos"], r["HandID"]) for r in rows]
    assert got == [
        ("HH1.txt", 1, "900001"),
        ("HH1.txt", 2, "900002"),
        ("HH1.txt", 4, None),
        ("HH1.txt", 5, None),
        ("HH2.txt", 1, "900001"),
    ]
    assert "Rake 0" in rows[0]["text"]


def test_sample_hand_fields(spark):
    p = _players(spark, SAMPLE_HAND)
    assert set(p) == {"Anna", "Ann", "hero", "J. Doe"}
    hero, ann, anna, doe = p["hero"], p["Ann"], p["Anna"], p["J. Doe"]
    assert hero["HandStartTimeCET"] == dt.datetime(2024, 1, 10, 0, 5, 0)
    assert hero["HandStartTimeLocal"] == dt.datetime(2024, 1, 9, 20, 5, 0)
    assert hero["HandTimezone"] == "BRT"
    assert (hero["Modality"], hero["BuyIn"], hero["TournID"], hero["TableID"]) == (
        "USD Hold'em No Limit",
        "$2.70+$0.30",
        "5001",
        "3",
    )
    assert (hero["TableSize"], hero["Level"], hero["Blinds"], hero["Ante"]) == (6, "IV", [25.0, 50.0], 5.0)
    assert hero["Owner"] == "hero" and hero["OwnersHand"] == ["Kc", "Kd"] and hero["Playing"] == 4
    assert (ann["Seat"], ann["Stack"], ann["PostedAnte"], ann["PostedBlind"], ann["Position"]) == (
        2,
        800.0,
        5.0,
        25.0,
        "small blind",
    )
    # A prefix nickname never takes the other player's lines.
    assert anna["PreflopAction"] == [["calls", "50"], ["calls", "100"]]
    assert ann["PreflopAction"] == [["folds", ""]]
    assert anna["FlopAction"] == [["folds", ""]]
    assert hero["PreflopAction"] == [["raises", "100"]]
    assert hero["TurnAction"] == [["", ""]]
    assert (doe["AnteAllIn"], hero["AnteAllIn"], doe["PreflopAllIn"]) == (True, False, False)
    assert doe["FinalRank"] == 9 and hero["FinalRank"] == -1
    assert hero["Result"] == "won at showdown" and hero["Balance"] == 343.0
    assert anna["Result"] == "folded" and doe["Result"] == "lost at showdown"
    assert hero["UncalledReturned"] == 200.0 and anna["UncalledReturned"] is None
    assert hero["RevealedCards"] == ["Kc", "Kd"] and anna["RevealedCards"] == [None, None]
    assert hero["CardCombination"] == "a full house, Kings full of Eights"
    assert (hero["TotalPotLog"], hero["Rake"], hero["PotBreakdown"]) == (343.0, 0.0, [12.0, 331.0])
    assert (hero["BoardFlop"], hero["BoardTurn"]) == (["Ks", "8h", "3d"], ["Ks", "8h", "3d", "8c"])
    assert hero["BoardRiver"] == ["Ks", "8h", "3d", "8c", "2s"]


def test_knockout_hand_fields(spark):
    p = _players(spark, KNOCKOUT_HAND)
    mr, zed, ann = p["Mr (X): y"], p["zed"], p["Ann"]
    assert (zed["TableSize"], zed["TableID"], zed["Level"], zed["Playing"]) == (10, "7", "xl", 3)
    # Eastern time only, inside the skipped spring hour.
    assert zed["HandStartTimeCET"] == dt.datetime(2021, 3, 14, 8, 0, 0)
    assert zed["HandStartTimeLocal"] is None and zed["HandTimezone"] is None
    assert (mr["Seat"], mr["Stack"], mr["Bounty"], mr["Position"]) == (3, 5000.0, 0.25, None)
    assert ann["Seat"] == 10 and ann["Position"] == "button"
    assert mr["PreflopAction"] == [["raises", "700"], ["calls", "3000"]]
    assert ann["PreflopAction"] == [["raises", "100"]]
    assert (zed["PreflopAllIn"], ann["PreflopAllIn"], ann["AnteAllIn"]) == (True, True, False)
    assert mr["BountyWon"] == 0.75 and zed["BountyWon"] == 0.13 and ann["BountyWon"] is None
    assert (mr["FinalRank"], mr["Prize"]) == (1, 5.0)
    assert (zed["FinalRank"], zed["Prize"]) == (2, 2.94)
    assert (ann["FinalRank"], ann["Prize"]) == (3, None)
    assert ann["RevealedCards"] == ["6c", None]
    assert ann["CardCombination"] == "a straight flush, Six high"
    assert zed["Result"] == "lost at showdown" and mr["Balance"] == 8300.0
    assert mr["PotBreakdown"] == [8300.0]


def test_all_verbs_mode_keeps_other_words(spark):
    text = SAMPLE_HAND.replace("Anna: folds\nUncalled", "Anna: shows [Qs]\nAnna: folds\nUncalled")
    p = _players(spark, text, all_verbs=True)
    assert p["Anna"]["FlopAction"] == [["shows", ""], ["folds", ""]]
    p = _players(spark, text)
    assert p["Anna"]["FlopAction"] == [["folds", ""]]


def test_conversion_rejects_bad_files_and_settles_collisions(spark):
    files = log_files(
        spark,
        {
            "HH1.txt": SAMPLE_HAND + "\n" + with_hand_id(SAMPLE_HAND, 900010),
            "HH1 (1).txt": SAMPLE_HAND,
            "HHcut.txt": with_hand_id(SAMPLE_HAND, 900020).replace("Tournament #5001", "Tournament #6001")
            + "\n"
            + CUT_HAND.replace("Tournament #5001", "Tournament #6001"),
            "HHcash.txt": CASH_HAND,
            "HHomaha.txt": OMAHA_HAND,
            "HHempty.txt": "",
            "HHko.txt": KNOCKOUT_HAND,
        },
    )
    conv = convert(files)
    ledger = {r["source_file"][6:]: r for r in conv.ledger.collect()}
    assert {k: v["status"] for k, v in ledger.items()} == {
        "HH1.txt": "FAIL",
        "HH1 (1).txt": "DONE",
        "HHcut.txt": "FAIL",
        "HHcash.txt": "FAIL",
        "HHomaha.txt": "FAIL",
        "HHempty.txt": "FAIL",
        "HHko.txt": "DONE",
    }
    # ' ' sorts before '.', so the copy's name is the smaller one and wins.
    assert ledger["HH1 (1).txt"]["rows"] == 4 and ledger["HH1.txt"]["rows"] == 0
    assert ledger["HH1.txt"]["hands"] == 2 and ledger["HHempty.txt"]["hands"] == 0
    assert all(v["reason"] for v in ledger.values() if v["status"] == "FAIL")
    rows = conv.player_hands
    assert rows.columns == PLAYER_HANDS_COLUMNS
    assert rows.count() == 4 + 3
    assert rows.select("Owner", "TournID", "HandID", "Player").distinct().count() == 7
    quarantine = conv.quarantine.collect()
    bad = {(r["source_file"][6:], r["hand_pos"]): r for r in quarantine}
    assert bad[("HHcut.txt", 1)]["bad"] is False and bad[("HHcut.txt", 2)]["bad"] is True
    assert bad[("HHcut.txt", 2)]["reasons"] == ["no summary section"]
    assert "owner cards not two" in bad[("HHomaha.txt", 1)]["reasons"]
    keys = {r["source_file"][6:]: r for r in conv.assignments.collect()}
    assert keys["HH1 (1).txt"]["output_key"] == "20240110-T5001" and keys["HH1 (1).txt"]["written"]
    assert not keys["HH1.txt"]["written"]


def test_per_hand_mode_drops_only_bad_hands(spark):
    cut = CUT_HAND.replace("Tournament #5001", "Tournament #6001")
    files = log_files(spark, {"HHcut.txt": with_hand_id(SAMPLE_HAND, 900020).replace("#5001", "#6001") + "\n" + cut})
    conv = convert(files, per_hand=True)
    assert conv.player_hands.select("HandID").distinct().collect()[0]["HandID"] == "900020"
    ledger = conv.ledger.collect()[0]
    assert (ledger["status"], ledger["hands"], ledger["dropped_hands"], ledger["rows"]) == ("DONE", 2, 1, 4)
    assert [r["hand_pos"] for r in conv.quarantine.collect()] == [2]


def test_written_outputs_are_never_overwritten(spark, tmp_path):
    table, q, led = str(tmp_path / "ph"), str(tmp_path / "q"), str(tmp_path / "l")
    first = convert_folder(spark, log_files(spark, {"HH1.txt": SAMPLE_HAND}), table, q, led)
    assert [r["status"] for r in first.collect()] == ["DONE"]
    again = log_files(spark, {"HH2.txt": with_hand_id(SAMPLE_HAND, 900077), "HH3.txt": KNOCKOUT_HAND})
    convert_folder(spark, again, table, q, led)
    book = {r["source_file"][6:]: r["status"] for r in spark.read.parquet(led).collect()}
    assert book == {"HH1.txt": "DONE", "HH2.txt": "FAIL", "HH3.txt": "DONE"}
    stored = spark.read.parquet(table)
    assert stored.select("HandID").distinct().count() == 2
    assert existing_output_keys(spark, table).count() == 2
    assert stored.where(F.col("key_date") == "2024-01-10").count() == 4
