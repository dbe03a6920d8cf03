"""Pages survive a round trip through a WARC archive; merging sorts."""

import hashlib
import random

from pyspark.sql import functions as F

from tablestakes.llm import archive
from tablestakes.session import work_dir


def test_round_trip(spark):
    big = "é<p>\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n" * 60  # made up for the test
    htmls = [None, "", "a", "a", big, big + "x", big, big, "\r\n", "\r\n\r\n", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "z" * 3_000_000]
    rows = [(i * 3, f"http://www.a{i % 3}.com/p?q={i}\r\nX: y" if i % 5 else None, h, "x") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(3)
    path = work_dir(spark, "warc-test")
    records = archive.read_archive(spark, path, archive.write_archive(pages, path)).cache()
    got = {r.page: r for r in records.collect()}
    assert len(got) == records.count() == len(rows) and all(r.whole for r in got.values())
    last = {h: i for i, _, h, _ in rows}
    for i, _, html, _ in rows:
        raw, r = (html or "").encode(), got[i]
        again = len(raw) >= 1000 and last[html] != i
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[html]) if again else ("response", None))
        assert r.payload == ("" if again else html or "")
    history = archive.capture_history(records).collect()
    key = lambda r: (r.url_key, r.captured, r.page)
    assert [key(r) for r in history] == sorted(map(key, got.values()))


def test_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = work_dir(spark, "warc-test")
    records = archive.read_archive(spark, path, archive.write_archive(pages, path))
    assert archive.capture_history(records).collect() == []


def test_merge_runs():
    rng = random.Random(7)
    for k in range(12):
        runs = [sorted((rng.randrange(9), i) for i in range(rng.randrange(30))) for _ in range(k)]
        got = list(archive.merge_runs([iter(r) for r in runs], lambda x: x[0]))
        assert got == [x for _, _, x in sorted((x[0], n, x) for n, r in enumerate(runs) for x in r)]


def test_repeated_ids_keep_their_payloads_and_dates_are_utc(spark):
    own, shared = "a" * 1500, "b" * 1500  # made up for the test
    rows = [(1, "http://x.org/", own), (1, "http://x.org/", shared), (2, "http://y.org/", shared)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        path = work_dir(spark, "warc-test")
        archive_id = archive.write_archive(pages, path, captured=F.lit("2024-05-01 12:00:00").cast("timestamp"))
        records = archive.read_archive(spark, path, archive_id).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.page, r.payload, r.refers_to) for r in records) == [(1, "", 2), (1, own, None), (2, shared, None)]
    assert {r.captured for r in records} == {"2024-05-01T03:00:00Z"}
