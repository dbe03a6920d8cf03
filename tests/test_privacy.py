import hashlib

import pytest
from pyspark.sql import functions as F

from tablestakes.functions.hashing import pseudonym
from tablestakes.operators.privacy import anonymize_table, check_release, pseudonymize_values, release_manifest


def test_digests_match_known_values(spark):
    # Nicknames made up for the test.
    df = spark.createDataFrame([("Ann",), ("ann",), (None,), ("Дмитрий 🙂",)], "Player string")
    sha = {r["Player"]: r["Pseudonym"] for r in pseudonymize_values(df, "Player", "salt").collect()}
    assert sha["Ann"] == "fac219499c0c6783"
    assert sha["ann"] != sha["Ann"] and None not in sha
    assert sha["Дмитрий 🙂"] == hashlib.sha256("saltДмитрий 🙂".encode()).hexdigest()[:16]
    blake = {r["Player"]: r["Pseudonym"] for r in pseudonymize_values(df, "Player", "salt", "blake2b").collect()}
    assert blake["Ann"] == "0bc2732ddf1bcc0c"
    kept_null = df.select(pseudonym(F.col("Player"), "salt").alias("p")).where(F.col("p").isNull()).count()
    assert kept_null == 1


def test_keep_owner_mode(spark):
    table = spark.createDataFrame(
        [("hero", 5001, "hero", 1, 5.0), ("hero", 5001, "villain", 2, None), ("hero", 5001, "other_owner", -1, None)],
        "Owner string, TournID bigint, Player string, FinalRank bigint, Prize double",
    )
    owners = spark.createDataFrame([("hero",), ("other_owner",)], "Owner string")
    out = {r["FinalRank"]: r for r in anonymize_table(table, "salt", "keep-owner", owners).collect()}
    assert out[1]["Player"] == "hero" and out[-1]["Player"] == "other_owner"
    assert out[2]["Player"] == hashlib.sha256(b"saltvillain").hexdigest()[:16]
    assert out[1]["TournID"] == hashlib.sha256(b"salt5001").hexdigest()[:16]
    assert out[1]["Owner"] == "hero"
    full = anonymize_table(table, "salt", "full").collect()
    assert {r["Owner"] for r in full} == {hashlib.sha256(b"salthero").hexdigest()[:16]}


def test_release_checks():
    with pytest.raises(ValueError):
        check_release("gdpr", "salt")
    with pytest.raises(ValueError):
        check_release("full", "")
    salt, origin = check_release("full", None)
    assert origin == "generated" and len(salt) == 32
    assert check_release("keep-owner", "s") == ("s", "supplied")


def test_manifest_drops_times_and_counts_distinct(spark):
    clear = spark.createDataFrame(
        [("o", 1, 10, "2024-01-01", 3), ("o", 1, 11, "2024-01-02", 3), ("p", 2, 10, None, None)],
        "Owner string, TournID bigint, HandID bigint, HandTimezone string, Playing bigint",
    )
    released = anonymize_table(clear, "salt", "full")
    assert "HandTimezone" not in released.columns
    m = {r["column_name"]: r for r in release_manifest({"dim_hand": clear}, {"dim_hand": released}, "full", "supplied").collect()}
    assert (m["HandTimezone"]["treatment"], m["HandTimezone"]["distinct_values"]) == ("dropped", None)
    assert (m["Owner"]["treatment"], m["Owner"]["distinct_values"]) == ("hashed", 2)
    assert (m["Playing"]["treatment"], m["Playing"]["distinct_values"]) == ("kept", 1)
    assert m["HandID"]["distinct_values"] == 2 and m["TournID"]["mode"] == "full"
    est = release_manifest({"dim_hand": clear}, {"dim_hand": released}, "full", "supplied", exact=False).collect()
    assert {r["column_name"]: r["distinct_estimate"] for r in est}["HandID"] == 2.0
