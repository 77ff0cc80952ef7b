"""A merge-on-read Parquet table that supports upserts without a full rewrite per batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators.merge import get_latest_records, merge_latest
from cohortscope.sources.sinks import write_table
from cohortscope.sources.versions import VersionStore

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class UpsertTable:
    """A snapshot plus subsequent change batches, merged by keeping the highest ``version`` per key.

    Upsert cost depends only on the batch size. Every ``compact_after`` batches, the changes are
    compacted into a new snapshot. Superseded directories are no longer read and can be removed by a
    retention policy.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    version: Sequence[str]
    compact_after: int = 100

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` (one row per key) as the initial snapshot, unless the table exists."""
        self._snapshots.publish(_BEFORE_FIRST_BATCH, partial(write_table, df))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Idempotent for a given ``batch_id``."""
        snapshot_id = self._snapshots.latest()
        self._changes.publish_batch(
            get_latest_records(changes, self.keys, self.version), batch_id
        )
        if batch_id - snapshot_id >= self.compact_after:
            self._snapshots.publish(batch_id, partial(write_table, self.read()))

    def read(self) -> DataFrame:
        """Return the latest row for each key, ignoring uncommitted batches."""
        snapshot_id = self._snapshots.latest()
        snapshot = self.spark.read.parquet(self._snapshots.path(snapshot_id))
        change_paths = [
            self._changes.path(n) for n in self._changes.finished() if n > snapshot_id
        ]
        if not change_paths:
            return snapshot
        return merge_latest(
            snapshot, self.spark.read.parquet(*change_paths), self.keys, self.version
        )

    @property
    def _snapshots(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/snapshots")

    @property
    def _changes(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/changes")
