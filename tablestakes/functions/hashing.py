"""Salted pseudonyms.

The default digest is the first 16 hex digits of SHA-256 over the UTF-8 bytes
of salt followed by the value; it runs inside the JVM and DuckDB computes the
same.  BLAKE2b with an 8-byte digest (not a prefix of the 64-byte one) is
offered to stay joinable with datasets released under it; no built-in Spark
function computes it, so it runs as an Arrow-batched pandas UDF that hashes
each distinct value of a batch once.

The salt reaches the JVM digest as the value of a one-row table, so it appears
neither in ``explain`` output nor in event logs.
"""

from __future__ import annotations

import hashlib
import secrets

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

ALGORITHMS = ("sha256", "blake2b")


def generate_salt() -> str:
    """A fresh random salt: 16 random bytes as hex."""
    return secrets.token_hex(16)


def sha256_pseudonym(value: Column, salt: str) -> Column:
    hidden = SparkSession.active().createDataFrame([(salt,)], "salt string").scalar()
    return F.substring(F.sha2(F.concat(hidden, value), 256), 1, 16)


def blake2b_digest(salt: str, value: str) -> str:
    return hashlib.blake2b((salt + value).encode("utf-8"), digest_size=8).hexdigest()


def _blake2b_udf(salt: str):
    @pandas_udf("string")
    def blake(values: pd.Series) -> pd.Series:
        distinct = values.dropna().unique()
        digests = {v: blake2b_digest(salt, v) for v in distinct}
        return values.map(digests)

    return blake


def pseudonym(value: Column, salt: str, algorithm: str = "sha256") -> Column:
    """Salted 16-hex-digit digest of ``value``; NULL passes through."""
    if algorithm == "sha256":
        return sha256_pseudonym(value, salt)
    if algorithm == "blake2b":
        return _blake2b_udf(salt)(value)
    raise ValueError(f"unknown digest algorithm {algorithm!r}; use one of {ALGORITHMS}")
