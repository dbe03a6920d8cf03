"""A shared release that grows with an ingest.

The first call releases the whole star schema; each later one adds only the
tournaments and hands that the ingest has changed since, under the same salt, so
old and new rows keep joining.  A release part replaces earlier rows of the same
tournament or hand when the release is read.

In a release for a study group, owners stand in clear.  Once a player becomes an owner,
the hands they played before are released again with their name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestakes.operators.privacy import anonymize_table, check_release, release_manifest
from tablestakes.session import frozen
from tablestakes.streaming.ingest import IncrementalIngest, complete_parts

# Rows are replaced together for one value of these columns.
REPLACED_BY = {
    "fact_player_action": ["TournID", "HandID"],
    "dim_tournament": ["TournID"],
    "dim_hand": ["TournID", "HandID"],
}


class SharedRelease:
    """The fact, dim_tournament and dim_hand of ``ingest``, pseudonymized under ``root``.

    In ``full`` mode all players and owners are hashed, in ``keep-owner`` mode all but
    those who own a log by now.  There the replaced part files still hold the pseudonym a
    new owner had before; hand on the tables as read, not the files, if that matters.
    The salt and the mode must be the same for every extension; the salt is never stored.
    """

    def __init__(self, ingest: IncrementalIngest, root: str, salt: str, mode: str = "full"):
        self.salt, self.origin = check_release(mode, salt)
        self.mode = mode
        self.ingest, self.root, self.spark = ingest, root, ingest.spark

    def _clear(self, name: str) -> DataFrame:
        return self.ingest.fact() if name == "fact_player_action" else getattr(self.ingest, name)()

    def _parts(self, name: str) -> DataFrame:
        """Keys and batches of what the ingest has written for a table."""
        layout = self.ingest.layout
        return self.spark.read.parquet(layout.fact if name == "fact_player_action" else getattr(layout, name))

    def through(self) -> int:
        """The last ingest batch that a complete release part holds, or -1.  A part
        is complete once its manifest is."""
        return max(complete_parts(self.spark, f"{self.root}/manifest/through="), default=-1)

    def _owners(self) -> DataFrame:
        """Every owner and the first batch that had a log of theirs."""
        return self._parts("dim_tournament").groupBy("Owner").agg(F.min("batch").alias("since"))

    def extend(self) -> None:
        """Release what the ingest has changed since the last complete part.  Call it
        between runs of the ingest; after a stop, call it again."""
        done = self.through()
        last = self._parts("dim_tournament").agg(F.max("batch")).first()[0]
        if last is None or last <= done:
            return
        owners = frozen(self._owners(), "release-owners") if self.mode == "keep-owner" else None
        for name, key in REPLACED_BY.items():
            changed = self._parts(name).where(F.col("batch") > done).select(*key)
            clear = self._clear(name)
            if owners is not None and "Player" in clear.columns:
                joined = owners.where(F.col("since") > done).select(F.col("Owner").alias("Player"))
                changed = changed.union(clear.join(joined, "Player", "left_semi").select(*key))
            changed = changed.distinct()
            extended = clear.join(changed, key, "left_semi").select(*clear.columns)
            released = anonymize_table(extended, self.salt, self.mode, owners)
            order = [c for c in ("TournID", "HandID", "Owner", "ActionOrder") if c in released.columns]
            dealt = released.repartition(*key).sortWithinPartitions(*order)
            dealt.write.mode("overwrite").parquet(f"{self.root}/{name}/through={last}")
        tables = {name: self._clear(name) for name in REPLACED_BY}
        manifest = release_manifest(tables, {name: self.table(name, last) for name in REPLACED_BY}, self.mode, self.origin)
        manifest.write.mode("overwrite").parquet(f"{self.root}/manifest/through={last}")

    def table(self, name: str, through: int | None = None) -> DataFrame:
        """A released table, each tournament or hand from its latest part.  A part that is
        still being written is left out, so that all tables show the same state."""
        key = REPLACED_BY[name]
        through = self.through() if through is None else through
        parts = self.spark.read.parquet(f"{self.root}/{name}").where(F.col("through") <= through)
        latest = parts.groupBy(*key).agg(F.max("through").alias("through"))
        columns = [c for c in parts.columns if c != "through"]
        return parts.join(latest, [*key, "through"], "left_semi").select(*columns)

    def manifest(self) -> DataFrame:
        """Treatment and distinct values of every column, for the release as it stands."""
        return self.spark.read.parquet(f"{self.root}/manifest/through={self.through()}")
