"""Helpers for starting streaming queries and deduplicating redelivered messages."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cohortscope.session import bind_to_session, create_isolated_session

# RocksDB keeps state on executor disks instead of the JVM heap, and changelog checkpointing
# uploads only the changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    With a trigger ``interval`` such as "1 minute", the query runs indefinitely; otherwise it
    processes the available data and stops. ``state_partitions`` defaults to the session's shuffle
    partitions. A ``repeat_window`` such as "60 days" bounds the deduplication state and assumes no
    message is redelivered after that window. Spark fixes both state settings on the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None
    repeat_window: str | None = None


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None] | str,
    output_dir: str,
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``, resuming from the checkpoint in ``output_dir`` if one exists.

    ``sink`` is either a ``foreachBatch`` function or the path of a Parquet table to append to. The
    query runs in an isolated session.
    """
    settings = dict(_STATE_STORE)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    stream = bind_to_session(
        create_isolated_session(stream.sparkSession, settings), stream
    )
    writer = stream.writeStream.outputMode(mode)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )


def deduplicate_messages(
    messages: DataFrame, key: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate identical rows by their non-null ``key`` across all micro-batches.

    There is no event-time watermark, so late messages are never dropped. The state store holds only
    keys, for the repeat window if set and otherwise indefinitely. Spark's streaming deduplication
    has no map-side step, so each Arrow batch is deduplicated first to avoid skew from a hot key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    locally_deduplicated = messages.mapInArrow(
        deduplicate_batches, messages.schema.toNullable()
    )
    if options.repeat_window is None:
        return locally_deduplicated.dropDuplicates([key])
    timestamped = locally_deduplicated.withColumn("_delivered", current_timestamp())
    timestamped = timestamped.withWatermark("_delivered", options.repeat_window)
    return timestamped.dropDuplicatesWithinWatermark([key]).drop("_delivered")
