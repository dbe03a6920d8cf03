"""Incremental ingest of delivered logs with Structured Streaming.

Deliveries are a stream of files: raw logs dropped into a folder, or Parquet files of
packed logs (``path, arrived_at, content``).  Each micro-batch is handled in
``foreachBatch``:

1. every delivery is converted as one file: name rule, decoding, repeat
   removal and whole-delivery validation, but no output-key collision rule;
2. a hand (Owner, TournID, HandID) belongs to the earliest delivery that holds it
   (smallest ``arrived_at``, then ``path``), unless the existing table has it.
   Batches may bring deliveries in any order: a hand is claimed again by an earlier
   delivery that comes later, and readers then leave out the rows of the old claim.
   So the result depends neither on the order nor on the size of batches, and
   archives arriving months late are still added once;
3. claims are kept in an index of keys, dealt to buckets by tournament.  A batch reads
   the buckets of its own tournaments only, however large the table has grown;
4. the added rows, the ledger and the quarantine are written into folders
   keyed by batch id, overwriting only that batch: a batch replayed after a
   failure rewrites the same output, and the checkpoint keeps the stream from
   reading a delivery twice after a restart;
5. mergeable parts of the three dimensions and the events of every hand
   whose kept copy changed are written per batch too.  Reading a dimension
   merges its parts (min / max are associative, so batch boundaries and
   arrival order do not matter); reading the fact takes, for each hand, the
   events of the latest batch that modeled it, so a hand's events are
   replaced, never duplicated.

The existing converted table (``base``) is never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestakes.operators import dimensions as dims
from tablestakes.operators.events import with_numeric_ids
from tablestakes.operators.extract import player_rows
from tablestakes.operators.hands import file_frame, hand_rows
from tablestakes.operators.strength import build_fact_player_action
from tablestakes.operators.validate import quarantine_hands
from tablestakes.schemas import FACT, LOG_DROPS, PLAYER_HANDS, PLAYER_HANDS_COLUMNS
from tablestakes.session import few_listing_tasks, frozen
from tablestakes.sources.logs import empty_logs, log_patterns, plain_path, scan_logs

HAND_KEY = ["Owner", "TournID", "HandID"]
# Which delivery a hand was taken from; those of the existing table have none.
CLAIMS = (
    T.StructType([T.StructField(c, T.StringType()) for c in HAND_KEY])
    .add("arrived_at", T.TimestampType())
    .add("source_file", T.StringType())
    .add("batch", T.LongType())
    .add("bucket", T.IntegerType())
)
RAW_FILES = (
    T.StructType().add("path", T.StringType()).add("modificationTime", T.TimestampType()).add("length", T.LongType()).add("content", T.BinaryType())
)
KEY_BUCKETS = 256
# The initial parts built from the existing table use batch 0; stream batch n writes n + 1.
BASE_BATCH = 0
FILES_PER_BATCH = 100
RAW_LOGS_PER_BATCH = 5_000
ODD_NAMES_PER_BATCH = 100
# Old files count as new when they first appear, whatever their time.
ANY_AGE = "36500d"


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def complete_parts(spark: SparkSession, prefix: str) -> list[int]:
    """The numbers of the completely written folders whose path is ``prefix`` and a number."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{prefix}*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [int(f.getPath().getParent().getName().removeprefix(prefix.rsplit("/", 1)[-1])) for f in found or []]


def _bucket(tournament: str = "TournID") -> Column:
    """The index bucket of a tournament, the same for an id with leading zeros."""
    number = F.col(tournament).try_cast("bigint").cast("string")
    return F.pmod(F.xxhash64(F.coalesce(number, F.col(tournament))), F.lit(KEY_BUCKETS)).cast("int")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)])


@dataclass
class IngestLayout:
    """Folders of one incremental ingest under ``root``."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("added", "claims", "replaced", "ledger", "quarantine", "checkpoint", "fact", "dim_tournament", "dim_hand", "dim_final_rank"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


class IncrementalIngest:
    """Adds newly delivered hands to a converted table, keeping the ledger,
    the quarantine, the dimensions and the fact current per batch.

    Without ``base`` the table starts empty.  With ``model`` false, only the converted
    table, the ledger and the quarantine are kept."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, root: str, model: bool = True):
        self.spark, self.model = spark, model
        self.base = spark.createDataFrame([], PLAYER_HANDS) if base is None else base.select(*PLAYER_HANDS_COLUMNS)
        self.layout = IngestLayout(root)

    # -- reading the state -------------------------------------------------

    def _read_batches(self, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        if not _exists(self.spark, path):
            return None
        df = self.spark.read.schema(_with_batch(schema)).parquet(path)
        return df if before is None else df.where(F.col("batch") < before)

    def added_rows(self, before: int | None = None) -> DataFrame:
        """Rows added by the stream (all batches, or batches before ``before``)."""
        df = self._read_batches(self.layout.added, PLAYER_HANDS, before)
        if df is None:
            return self.spark.createDataFrame([], PLAYER_HANDS)
        lost = self._replaced(before).select(*HAND_KEY, F.col("lost_batch").alias("batch"))
        return df.join(lost, [*HAND_KEY, "batch"], "left_anti").select(*PLAYER_HANDS_COLUMNS)

    def _replaced(self, before: int | None = None) -> DataFrame:
        """Claims that an earlier delivery took over in a later batch."""
        schema = T.StructType([*CLAIMS.fields[:3], T.StructField("lost_batch", T.LongType()), T.StructField("lost_file", T.StringType())])
        df = self._read_batches(self.layout.replaced, schema, before)
        return self.spark.createDataFrame([], _with_batch(schema)) if df is None else df

    def sink(self, before: int | None = None) -> DataFrame:
        """The converted table as the stream sees it: base plus added rows."""
        return self.base.unionByName(self.added_rows(before))

    def ledger(self) -> DataFrame:
        """One row per delivery: status, reason, hands, and how many were added from it."""
        df = self.spark.read.parquet(self.layout.ledger)
        lost = self._replaced().groupBy(F.col("lost_file").alias("path")).agg(F.count("*").alias("lost"))
        added = F.col("added_hands") - F.coalesce("lost", F.lit(0))
        return df.join(lost, "path", "left").select("path", "arrived_at", "status", "reason", "hands", added.alias("added_hands"))

    def _dim_parts(self, name: str) -> DataFrame:
        """The parts of a dimension: its latest complete snapshot, if any, and the
        batches after it."""
        path = getattr(self.layout, name)
        parts = self.spark.read.parquet(path)
        done = self._snapshot(name)
        if done is None:
            return parts.drop("batch")
        newer = parts.where(F.col("batch") > done).drop("batch")
        return self.spark.read.parquet(f"{path}_snapshots/through-{done}").unionByName(newer)

    def _snapshot(self, name: str) -> int | None:
        """The last batch that the latest complete snapshot holds."""
        return max(complete_parts(self.spark, f"{getattr(self.layout, name)}_snapshots/through-"), default=None)

    def _merged(self, name: str) -> DataFrame:
        """Parts of a dimension with every key once, still mergeable."""
        parts = self._dim_parts(name)
        if name == "dim_tournament":
            return dims.merge_dim_tournament_parts(parts)
        if name == "dim_hand":
            return parts.groupBy("Owner", "TournID", "HandID").agg(F.min("_h").alias("_h"))
        return dims.dim_final_rank_parts(parts)

    def dim_tournament(self) -> DataFrame:
        return dims.finish_dim_tournament(self._merged("dim_tournament"))

    def dim_hand(self) -> DataFrame:
        return dims.finish_dim_hand(self._merged("dim_hand"))

    def dim_final_rank(self) -> DataFrame:
        return self._merged("dim_final_rank")

    def compact_dimensions(self) -> DataFrame:
        """Rewrite the parts of each dimension as one snapshot with every key once.

        A snapshot counts from the moment its _SUCCESS file exists; until then
        readers use the parts, and afterwards only parts of later batches.  The
        parts it replaces stay on disk, unread.  Call it between runs.

        Returns (table_name, row_count, tournaments, differing_rows), where the
        last compares the dimension with its parts as read before.
        """
        reports = []
        for name in ("dim_tournament", "dim_hand", "dim_final_rank"):
            before = getattr(self, name)()
            path = getattr(self.layout, name)
            last = self.spark.read.parquet(path).agg(F.max("batch")).first()[0]
            if last != self._snapshot(name):
                self._merged(name).write.mode("overwrite").parquet(f"{path}_snapshots/through-{last}")
            after = getattr(self, name)()
            # Each row counts +1 in one table and -1 in the other.
            signed = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
            rows = signed.groupBy(*after.columns).agg(F.count_if(F.col("n") > 0).alias("rows"), F.abs(F.sum("n")).alias("odd"))
            tournaments = rows.groupBy("Owner", "TournID").agg(F.sum("rows").alias("rows"), F.sum("odd").alias("odd"))
            reports.append(
                tournaments.agg(
                    F.lit(name).alias("table_name"),
                    F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                    F.count_if(F.col("rows") > 0).alias("tournaments"),
                    F.coalesce(F.sum("odd"), F.lit(0)).alias("differing_rows"),
                )
            )
        return reports[0].union(reports[1]).union(reports[2])

    def fact(self) -> DataFrame:
        """Each hand's events from the latest batch that modeled it."""
        parts = self.spark.read.schema(_with_batch(FACT)).parquet(self.layout.fact)
        latest = parts.groupBy("TournID", "HandID").agg(F.max("batch").alias("batch"))
        return parts.join(latest, ["TournID", "HandID", "batch"], "left_semi").select(*FACT.fieldNames())

    # -- writing -----------------------------------------------------------

    def _write(self, df: DataFrame, path: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    def _write_claims(self, claims: DataFrame, batch: int) -> None:
        dealt = claims.select(*CLAIMS.fieldNames()[:5], _bucket().alias("bucket")).repartition("bucket")
        dealt.sortWithinPartitions("bucket", "TournID").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.layout.claims}/batch={batch}")

    def _known_claims(self, hands: DataFrame, batch: int) -> DataFrame:
        """Claims of earlier batches on tournaments of ``hands``, from their buckets alone."""
        touched = [r.bucket for r in hands.select(_bucket().alias("bucket")).distinct().collect()]
        claims = self.spark.read.schema(CLAIMS).parquet(self.layout.claims)
        return claims.where((F.col("batch") < batch) & F.col("bucket").isin(touched))

    def _write_dimensions(self, rows: DataFrame, batch: int) -> None:
        digits = with_numeric_ids(rows)
        self._write(dims.dim_tournament_parts(digits), self.layout.dim_tournament, batch)
        self._write(dims.dim_hand_parts(digits), self.layout.dim_hand, batch)
        self._write(dims.dim_final_rank_parts(digits), self.layout.dim_final_rank, batch)

    def _write_fact(self, rows: DataFrame, batch: int) -> None:
        fact = build_fact_player_action(rows)
        self._write(fact.sortWithinPartitions("TournID", "HandID", "ActionOrder"), self.layout.fact, batch)

    def initialize(self) -> None:
        """Index the existing table, and build its dimension and fact parts, once."""
        # _SUCCESS comes with the last file of a folder, and the fact is written last.
        last = self.layout.fact if self.model else self.layout.claims
        if _exists(self.spark, f"{last}/batch={BASE_BATCH}/_SUCCESS"):
            return
        unclaimed = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLAIMS.fields[3:5]]
        self._write_claims(self.base.select(*HAND_KEY).distinct().select("*", *unclaimed), BASE_BATCH)
        if self.model:
            self._write_dimensions(self.base, BASE_BATCH)
            self._write_fact(self.base, BASE_BATCH)

    def process_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of deliveries (``path, arrived_at, content``)."""
        batch = batch_id + 1
        deliveries = deliveries.repartition(self.spark.sparkContext.defaultParallelism)
        # A micro-batch is bounded by the trigger, so its parsed deliveries are
        # kept for the batch's several actions and released at the end.
        files = file_frame(
            scan_logs(deliveries, carry=("arrived_at",), select_names=False), carry=("arrived_at", "name_ok")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process_files(files, batch)
        finally:
            files.unpersist()

    def _process_files(self, files: DataFrame, batch: int) -> None:
        ok = F.col("name_ok") & (F.col("n_hands") > 0) & ~F.col("rejected")
        hands = hand_rows(files, carry=("arrived_at",), only=ok)

        # Earliest delivery of each hand within the batch, then among all batches.
        claim = F.struct(F.col("arrived_at").cast("timestamp").alias("arrived_at"), "source_file")
        firsts = frozen(hands.groupBy(*HAND_KEY).agg(F.min(claim).alias("claim")), "batch-hands")
        known = self._known_claims(firsts, batch)
        old = known.groupBy(*HAND_KEY).agg(F.min(F.struct("arrived_at", "source_file", "batch")).alias("old"))
        earlier = F.col("old").isNull() | (F.col("claim") < F.struct("old.arrived_at", "old.source_file"))
        winners = firsts.join(old, HAND_KEY, "left").where(earlier)  # a claim of the existing table is null, before all others
        winners = frozen(winners.select(*HAND_KEY, "claim.*", F.col("old.batch").alias("lost_batch"), F.col("old.source_file").alias("lost_file")), "new-hands")
        lost = winners.where("lost_batch is not null").select(*HAND_KEY, "lost_batch", "lost_file")
        self._write_claims(winners, batch)
        self._write(lost, self.layout.replaced, batch)

        rows = player_rows(hands.join(winners.select("source_file", *HAND_KEY), ["source_file", *HAND_KEY], "left_semi"))
        self._write(rows.select(*PLAYER_HANDS_COLUMNS), self.layout.added, batch)

        added_per_file = winners.groupBy("source_file").agg(F.count("*").alias("added_hands"))
        reason = (
            F.when(~F.col("name_ok"), F.lit("not a hand-history file name"))
            .when(F.col("n_hands") == 0, F.lit("no hands"))
            .when(F.col("rejected"), F.concat(F.lit("invalid hands: "), F.col("bad_hands").cast("string")))
        )
        book = files.select("source_file", "arrived_at", "name_ok", "n_hands", "bad_hands", "rejected").join(
            added_per_file, "source_file", "left"
        )
        book = book.select(
            F.col("source_file").alias("path"),
            F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
            F.when(reason.isNull(), F.lit("DONE")).otherwise(F.lit("FAIL")).alias("status"),
            reason.alias("reason"),
            F.col("n_hands").alias("hands"),
            F.when(reason.isNull(), F.coalesce(F.col("added_hands"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("added_hands"),
        )
        self._write(book, self.layout.ledger, batch)
        self._write(quarantine_hands(files), self.layout.quarantine, batch)

        if self.model:
            written = self.spark.read.schema(PLAYER_HANDS).parquet(f"{self.layout.added}/batch={batch}")
            self._write_dimensions(written, batch)
            self._model_changed_hands(written, known, lost, batch)

    def _model_changed_hands(self, written: DataFrame, known: DataFrame, lost: DataFrame, batch: int) -> None:
        """The events of hands whose kept copy is new: the hand is new to the table, or a
        copy was added whose Owner is smaller than any before, or replaced its own."""
        hand = ["TournID", "HandID"]
        new = with_numeric_ids(written).groupBy(*hand).agg(F.min("Owner").alias("new"))
        before = with_numeric_ids(known).groupBy(*hand).agg(F.min("Owner").alias("old"))
        both = new.join(before, hand, "left").join(with_numeric_ids(lost).select(*hand, F.lit(True).alias("again")).distinct(), hand, "left")
        changed = both.where(F.col("old").isNull() | (F.col("new") < F.col("old")) | F.col("again"))
        changed = frozen(changed.select(*hand, F.col("old").isNotNull().alias("shared")), "changed-hands")
        rows = with_numeric_ids(written).join(changed, hand, "left_semi")
        shared = changed.where("shared")
        if not shared.isEmpty():  # only then are rows of earlier batches needed
            rest = with_numeric_ids(self.sink(before=batch + 1)).join(shared, hand, "left_semi")
            rows = rows.join(shared, hand, "left_anti").unionByName(rest)
        self._write_fact(rows.withColumns({c: F.col(c).cast("string") for c in hand}), batch)

    def add_rows(self, rows: DataFrame) -> None:
        """Add rows that are already converted, as one batch, for tables that grow without a
        stream.  Hands that the table has are left out.  After a stop, call it again with
        the same rows."""
        self.initialize()
        last = self.layout.fact if self.model else self.layout.added
        batch = 1 + max(complete_parts(self.spark, f"{last}/batch="), default=BASE_BATCH)  # an unfinished one is written again
        known = self._known_claims(rows, batch)
        added = rows.select(*PLAYER_HANDS_COLUMNS).join(known.select(*HAND_KEY), HAND_KEY, "left_anti")
        unclaimed = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLAIMS.fields[3:5]]
        self._write_claims(added.select(*HAND_KEY).distinct().select("*", *unclaimed), batch)
        self._write(added, self.layout.added, batch)
        if self.model:
            written = self.spark.read.schema(PLAYER_HANDS).parquet(f"{self.layout.added}/batch={batch}")
            self._write_dimensions(written, batch)
            self._model_changed_hands(written, known, self._replaced(before=0), batch)

    # -- running -----------------------------------------------------------

    def run(self, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Process every delivery available at ``source`` and stop; safe to call
        again after a stop or a failure.

        ``source`` is a folder of Parquet files shaped like ``LOG_DROPS``, or a
        pattern that names such files or folders.  A backlog is taken in batches
        of ``max_files_per_trigger`` files."""
        reader = self.spark.readStream.schema(LOG_DROPS).format("parquet")
        self._run(self._new_files(reader, source, max_files_per_trigger), self.process_batch)

    def run_folder(self, folder: str, max_files_per_trigger: int = RAW_LOGS_PER_BATCH) -> None:
        """Convert the ``HH*.txt`` files directly inside ``folder`` that no earlier run has
        seen, and stop; safe to call again after a stop or a failure.  A file arrives when
        it was last modified; what is written to it after a run is not read."""
        if plain_path(folder) != folder:
            raise ValueError(f"a folder whose name holds pattern characters can't be streamed: {folder}")
        raw = self.spark.readStream.schema(RAW_FILES).format("binaryFile")
        plain, odd = log_patterns(folder)
        # Spark's file stream gives a batch once more for each of its names that holds pattern
        # characters, so these names come in a stream of their own, a few at a time.
        files = self._new_files(raw, plain, max_files_per_trigger)
        files = files.union(self._new_files(raw, odd, min(max_files_per_trigger, ODD_NAMES_PER_BATCH)))
        self._run(files, self._process_raw_logs)
        # The file source gives no row for an empty file.
        empty = empty_logs(self.spark, folder)
        if _exists(self.spark, self.layout.ledger):
            empty = empty.join(self.ledger(), "path", "left_anti")
        empty = frozen(empty.select("path", F.col("modified_at").cast("timestamp_ntz").alias("arrived_at")), "empty-logs")
        if not empty.isEmpty():
            none = F.lit(0).cast("bigint")
            row = empty.select("*", F.lit("FAIL").alias("status"), F.lit("no hands").alias("reason"), none.alias("hands"), none.alias("added_hands"))
            row.write.mode("append").parquet(f"{self.layout.ledger}/batch={BASE_BATCH}")

    def _process_raw_logs(self, files: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of raw files, in which a file may come several times."""
        files = files.dropDuplicates(["path"])
        self.process_batch(files.select("path", F.col("modificationTime").alias("arrived_at"), "content"), batch_id)

    def _new_files(self, reader, source: str, files: int) -> DataFrame:
        with few_listing_tasks(self.spark):
            return reader.options(maxFilesPerTrigger=files, maxFileAge=ANY_AGE).load(source)

    def _run(self, stream: DataFrame, process) -> None:
        self.initialize()
        written = stream.writeStream.foreachBatch(process).option("checkpointLocation", self.layout.checkpoint)
        with few_listing_tasks(self.spark):
            written.trigger(availableNow=True).start().awaitTermination()
