"""Restore files from a table that holds one row per line."""

from pyspark.sql import DataFrame


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write each ``file_id``'s ``line_text`` in ``line_no`` order to a new ``output_dir``."""
    partition_lines(lines).write.partitionBy("file_id").text(
        output_dir, compression="none"
    )


def partition_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``line_text``, range-partitioned and sorted by file and line number.

    This spreads a large extract evenly across tasks, even if its line numbers have gaps. When
    written partitioned by ``file_id``, concatenating the part files in name order reproduces the
    extract byte for byte.
    """
    sort_keys = ["file_id", "line_no"]
    partitioned = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return partitioned.select("file_id", "line_text")
