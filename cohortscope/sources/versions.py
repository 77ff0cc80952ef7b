"""Versioned result storage in which only committed versions are visible to readers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortscope import filesystem
from cohortscope.errors import InputError
from cohortscope.sources.sinks import write_table


@dataclass(frozen=True)
class VersionStore:
    """Stores each version in a subdirectory of ``folder``, with a commit marker written last.

    Committed versions are immutable, so a crash at any point leaves the latest one intact.
    """

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self.folder}/{version}"

    def finished(self) -> list[int]:
        """List the committed versions in ascending order."""
        return sorted(
            map(int, filesystem.list_names(self.spark, f"{self.folder}/_finished"))
        )

    def latest(self) -> int:
        """Return the latest committed version; raise if there is none."""
        versions = self.finished()
        if not versions:
            raise InputError(f"there is no table or model in {self.folder}")
        return versions[-1]

    def publish(self, version: int, write: Callable[[str], object]) -> bool:
        """Write a version with ``write`` and commit it. Return False if already committed."""
        marker = f"{self.folder}/_finished/{version}"
        if filesystem.exists(self.spark, marker):
            return False
        write(self.path(version))
        filesystem.write_text(self.spark, marker, "")
        return True

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a streaming micro-batch as a table.

        A replayed batch is still evaluated, since the stream would not commit its state otherwise.
        """
        if not self.publish(batch_id, partial(write_table, batch_df)):
            batch_df.write.format("noop").mode("append").save()
