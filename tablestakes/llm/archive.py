"""WARC archives of web pages and their capture index.

Archives are written and read by Spark's text source, with the archive's record
boundary as line separator, so they can lie in any store Spark knows and large
files are read in parts.  The boundary ends in the id of the archive's warcinfo
record, drawn when it is written, which no payload can contain.

The index of captures is put in order as an external merge: each read task
sorts the captures of its part into a run, ranges of URL keys are dealt to
tasks, and each task merges its slices of the runs with a loser tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestakes.session import frozen

MIN_REVISIT = 1000
END = "\r\n\r\n"


def boundary(archive_id: str) -> str:
    """What every record of an archive starts with."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def _safe(value: Column) -> Column:
    """A header value without line ends or other control characters."""
    return F.regexp_replace(value, r"[\x00-\x1F\x7F]", "%20")


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed, so that a site's pages sort together:
    ``http://www.example.com/a?b`` becomes ``com,example)/a?b``."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    labels = F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\."))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(labels, ","), F.lit(")"), rest), F.lit(""))


def write_archive(
    pages: DataFrame, path: str, *, id: str = "page_id", url: str = "url", payload: str = "html", captured: Column | None = None
) -> str:
    """Write one WARC record per row to the new folder ``path``; returns the archive's id.

    Of records with equal payloads of at least MIN_REVISIT bytes, the one with the
    largest ``id`` is a response with the payload; the others revisit it and hold
    none.  All smaller ones are responses.  Rows that repeat an id keep a record each, and
    none loses a payload that no response holds.  A null payload is empty; a null URL
    gives a record without target.  ``captured`` is the time of capture; without
    it all records carry the time of writing.
    """
    archive_id = str(uuid.uuid4())
    body = F.coalesce(F.col(payload), F.lit(""))
    sha = F.sha1(body.cast("binary"))
    size = F.octet_length(body)
    large = pages.where((size >= MIN_REVISIT) & F.col(id).isNotNull()).select(F.col(id).alias("id"), sha.alias("sha"))
    last = large.groupBy("sha").agg(F.max("id").alias("refers_to"), F.min("id").alias("first")).where("first < refers_to")
    # Written first, so that Spark knows its size: pages move only if it is large.
    revisits = frozen(large.join(last, "sha").where("id < refers_to").select("id", "sha", "refers_to").distinct(), "revisits")
    rows = pages.select(
        F.col(id).alias("id"), F.col(url).alias("url"), body.alias("body"), sha.alias("sha"), (captured if captured is not None else F.current_timestamp()).alias("at")
    ).join(revisits, ["id", "sha"], "left")
    again = F.col("refers_to").isNotNull() & (F.octet_length("body") >= MIN_REVISIT)
    record = lambda x: F.concat(F.lit(f"<urn:page:{archive_id}:"), x.cast("string"), F.lit(">"))
    head = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(record(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        "WARC-Date": F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": _safe(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(F.col("body").cast("binary"))),
        "WARC-Refers-To": F.when(again, record(F.col("refers_to"))),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "X-Payload-Length": F.octet_length("body").cast("string"),
        "X-Page": F.col("id").cast("string"),
        "X-Refers-To-Page": F.when(again, F.col("refers_to").cast("string")),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(again, F.lit("0")).otherwise(F.octet_length("body").cast("string")),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in head.items()]
    text = F.concat(F.lit(boundary(archive_id)), *lines, F.lit("\r\n"), F.when(again, "").otherwise(F.col("body")))
    rows.select(text.alias("value")).write.option("lineSep", END).text(path)
    return archive_id


def read_archive(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of an archive written by ``write_archive``: (page, url, url_key,
    captured, record_type, refers_to, payload_bytes, payload_digest, payload, whole).

    payload_bytes and payload_digest are of the full payload, also for revisits;
    whole tells whether the payload has the length and digest its head states.
    """
    rows = spark.read.option("lineSep", boundary(archive_id)).text(path).where("value != ''")
    cut = F.instr("value", END)
    rows = rows.select(F.substr("value", F.lit(1), cut).alias("head"), F.substr("value", cut + len(END)).alias("rest"))
    rows = rows.withColumn("payload", F.expr(f"substr(rest, 1, char_length(rest) - {len(END)})")).drop("rest")
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)\r", 1), F.lit(""))
    digest = F.substring_index(field("WARC-Payload-Digest"), ":", -1)
    kind = field("WARC-Type")
    length = F.octet_length("payload")
    whole = (length.cast("string") == field("Content-Length")) & ((kind == "revisit") | (F.sha1(F.col("payload").cast("binary")) == digest))
    return rows.select(
        field("X-Page").cast("long").alias("page"), field("WARC-Target-URI").alias("url"), url_key(field("WARC-Target-URI")).alias("url_key"),
        field("WARC-Date").alias("captured"), kind.alias("record_type"), field("X-Refers-To-Page").cast("long").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"), digest.alias("payload_digest"), "payload", whole.alias("whole"),
    )


def merge_runs(runs: list[Iterator[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """The items of sorted ``runs`` in the order of ``key``; equal keys in the order
    of the runs.

    A loser tree: each inner node keeps the loser of the match played there, so
    replacing the winner takes one match on each level.
    """
    k = len(runs)
    if not k:
        return
    heads: list[tuple] = []

    def following(i: int) -> tuple:
        item = next(runs[i], None)
        return (True,) if item is None else (False, key(item), i, item)

    heads = [following(i) for i in range(k)]
    beats = lambda a, b: heads[a][:3] < heads[b][:3]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    champion = winners[1] if k > 1 else 0
    while not heads[champion][0]:
        yield heads[champion][3]
        heads[champion] = following(champion)
        node = (champion + k) // 2
        while node:
            if beats(losers[node], champion):
                losers[node], champion = champion, losers[node]
            node //= 2


def capture_history(records: DataFrame) -> DataFrame:
    """``records`` (without payloads) in the order of url_key, capture time and page.

    Each task of ``records`` sorts its captures into a run.  Rows are then dealt
    to tasks by ranges of that order, in which one URL's captures can be split,
    and the slices of the runs are merged there.  Partitions of the result follow
    one another in order.  Null fields come first.
    """
    order = ["url_key", "captured", "page"]
    runs = frozen(records.drop("payload").sortWithinPartitions(order), "capture-runs")
    names = runs.columns
    place = [names.index(c) for c in order]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        keys = list(zip(*([(v is not None, v or "" if isinstance(v, str) else v or 0) for v in table.column(p).to_pylist()] for p in place)))
        # A run's slice arrives in one piece; where the order breaks, the next begins.
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        slices = [iter(range(a, b)) for a, b in zip(cuts, cuts[1:])]
        rows = pa.array(merge_runs(slices, keys.__getitem__), pa.int64())
        yield from table.take(rows).combine_chunks().to_batches(max_chunksize=10_000)

    return runs.repartitionByRange(*order).mapInArrow(merged, runs.schema)
