"""Raw hand-history logs: listing a folder and decoding file contents.

A log folder is read with Spark's ``binaryFile`` source, which yields one row
per file (path, modification time, length, bytes); a table with the same
shape (``path, modified_at, size, content``) can stand in for a folder.
Decoding happens in the JVM: bytes become UTF-8 text with invalid sequences
replaced by U+FFFD, one leading byte-order mark is removed and CRLF / lone CR
become LF.  Nothing else changes.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File names selected from a log folder (case-sensitive glob).
LOG_NAME_GLOB = "HH*.txt"
LOG_NAME_RX = r"(?s)^HH.*\.txt$"


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def plain_path(path: str) -> str:
    """A pattern that means just ``path``, which may hold characters that patterns use."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def log_pattern(folder: str) -> str:
    """A path pattern for the ``HH*.txt`` files directly inside ``folder``."""
    return f"{plain_path(folder.rstrip('/'))}/{LOG_NAME_GLOB}"


def log_patterns(folder: str) -> tuple[str, str]:
    """``log_pattern`` in two: names without characters that patterns use, and names with them."""
    special = r"\[\]\{\}\*\?\\"
    rest = ""
    for _ in range(255 - len("HH.txt")):  # as long as a file name can be
        rest = f"{{,[^{special}]{rest}}}"
    place = plain_path(folder.rstrip("/"))
    return f"{place}/HH{rest}.txt", f"{place}/HH*[{special}]*.txt"


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``HH*.txt`` files directly inside ``folder``; subfolders are not opened.

    Returns ``path, modified_at, size, content``.  The listing runs in Spark's
    file index; only matching names are read.
    """
    empty = empty_logs(spark, folder)
    if not _listed(spark, log_pattern(folder)):
        return empty
    files = spark.read.format("binaryFile").load(log_pattern(folder))
    listed = files.select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size"), "content")
    return listed.unionByName(empty)


def _listed(spark: SparkSession, pattern: str) -> list:
    """Names, sizes and times of the files that match a pattern."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [f for f in jpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jpath) or [] if f.isFile()]


def empty_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The zero-length ``HH*.txt`` files directly inside ``folder``.

    Spark's ``binaryFile`` source yields no row for an empty file, but an
    empty log must still appear in the ledger; the folder's listing (file
    metadata only) supplies them."""
    rows = []
    for status in _listed(spark, log_pattern(folder)):
        if status.getLen() == 0:
            modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000)
            rows.append((status.getPath().toString(), modified, 0, bytearray()))
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size long, content binary")


def decode_log(content: Column) -> Column:
    """Bytes to normalized text: valid UTF-8, no leading BOM, LF line ends."""
    text = F.call_function("make_valid_utf8", content.cast("string"))
    text = F.regexp_replace(text, "^\\x{FEFF}", "")
    return F.regexp_replace(text, "\r\n?", "\n")


def select_logs(files: DataFrame) -> DataFrame:
    """Keep the files whose name matches ``HH*.txt``."""
    return files.where(file_name(F.col("path")).rlike(LOG_NAME_RX))


def scan_logs(files: DataFrame, carry: tuple[str, ...] = (), select_names: bool = True) -> DataFrame:
    """One row per hand-history file: ``source_file, text`` (plus ``carry``).

    Empty files give ``''``; equal contents under two names give two rows.
    With ``select_names=False`` every file is kept and ``name_ok`` tells
    whether its name matches ``HH*.txt``.
    """
    if select_names:
        files = select_logs(files)
        extra = []
    else:
        extra = [file_name(F.col("path")).rlike(LOG_NAME_RX).alias("name_ok")]
    return files.select(
        F.col("path").alias("source_file"), decode_log(F.col("content")).alias("text"), *carry, *extra
    )


def spread_thin_input(files: DataFrame) -> DataFrame:
    """Deal the rows of a log table stored in fewer files than the cluster has
    cores round-robin over all cores.

    Parsing costs far more per byte than moving bytes, and a few container
    files (or one row group) would otherwise feed a single task.  A folder of
    many log files already fills every core and is left as it is.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        n_files = len(files.inputFiles())
    except Exception:
        n_files = 0
    if 0 < n_files < cores:
        return files.repartition(cores)
    return files
