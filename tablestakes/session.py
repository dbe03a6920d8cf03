"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Logs are small files, so opening one is
# priced low and many are packed into one read task; AQE re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app: str = "tablestakes", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    b = b.config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate or output tables of one run.

    It lies under the shared folder the cluster names in
    ``spark.checkpoint.dir`` (or the context's checkpoint folder), else under
    Spark's warehouse folder; never on a machine-local temporary path.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def frozen(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared work folder and
    read back: later reads see that snapshot, whatever happens to its sources,
    and a lost executor re-reads the snapshot instead of recomputing it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While it is open, Spark lists many files or folders in a few tasks per core.  By
    default it starts a task for each, up to 10,000, which takes far longer than the listing."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
