"""Backfill a streaming job by replaying a stored feed in arrival order."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortscope.functions.sql import quoted
from cohortscope.sources.sinks import write_table
from cohortscope.sources.versions import VersionStore

DELIVERIES = 3


def replay(
    feed: DataFrame,
    arrival_col: str,
    staging_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DELIVERIES,
) -> None:
    """Replay ``feed`` in equal time windows of non-null ``arrival_col``, running the job for each.

    Like a scheduled job, each run processes the available data and stops, and the next resumes from
    the checkpoint. Batches are stored in ``staging_dir`` keyed by window end time, so subsequent
    calls replay only newer records.
    """
    spark = feed.sparkSession
    batch_store = VersionStore(spark, staging_dir)
    arrival_micros = f"unix_micros(timestamp({quoted(arrival_col)}))"
    start, end = feed.selectExpr(
        f"coalesce(min({arrival_micros}), 0)", f"coalesce(max({arrival_micros}), 0) + 1"
    ).first()

    def process_available() -> None:
        reader = spark.readStream.schema(feed.schema).option(
            "recursiveFileLookup", True
        )
        start_job(reader.parquet(staging_dir)).awaitTermination()

    if batch_store.finished():
        process_available()
        start = min(batch_store.latest(), end)
    boundaries = {
        start + (end - start) * step // num_batches for step in range(num_batches + 1)
    }
    for lower, upper in pairwise(sorted(boundaries)):
        time_range = (
            f"BETWEEN timestamp_micros({lower}) AND timestamp_micros({upper - 1})"
        )
        batch_store.publish(
            upper,
            partial(write_table, feed.where(f"{quoted(arrival_col)} {time_range}")),
        )
        process_available()
