"""Parquet and CSV sinks for job results.

Rerunning a job replaces its results using Spark's overwrite mode. Destinations that contain
anything other than Spark output are rejected, and failed writes raise an exception.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.types import StructType

from cohortscope import filesystem
from cohortscope.errors import InputError

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches Spark output: part files, commit markers, checksums and partition directories.
_SPARK_OUTPUT = re.compile(r"part-|[_.]|\w+=")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute ``df``."""
    _overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in parallel as CSV part files with headers."""
    _overwrite_writer(df, path).csv(path, **_CSV_OPTIONS)


def write_partitioned_text(lines: DataFrame, path: str, partition_col: str) -> None:
    """Write a column of lines as uncompressed text files, partitioned by ``partition_col``."""
    _overwrite_writer(lines, path).partitionBy(partition_col).text(
        path, compression="none"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export or report written by this module."""
    return spark.read.csv(path, schema=schema, **_CSV_OPTIONS)


def write_report(df: DataFrame, path: str, *order_by: str | Column) -> None:
    """Write a small aggregate table as a single sorted CSV file."""
    write_csv(df.coalesce(1).sortWithinPartitions(*order_by), path)


def write_partitioned_report(
    df: DataFrame, path: str, partition_col: str, *order_by: str | Column
) -> None:
    """Write an aggregate table as one sorted CSV file per value of ``partition_col``."""
    sorted_df = df.repartition(partition_col).sortWithinPartitions(
        partition_col, *order_by
    )
    _overwrite_writer(sorted_df, path).partitionBy(partition_col).csv(
        path, **_CSV_OPTIONS
    )


def require_disjoint_dirs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Raise if the directories overlap, as output could overwrite input or be read as input."""
    outer, inner = sorted(
        filesystem.qualify_path(spark, path) + "/" for path in (input_dir, output_dir)
    )
    if inner.startswith(outer):
        raise InputError(f"the input {input_dir} and the output {output_dir} overlap")


def require_stored_outside(table: DataFrame, output_dir: str) -> None:
    """Raise if ``table`` reads files under ``output_dir``, where they could be overwritten."""
    prefix = filesystem.qualify_path(table.sparkSession, output_dir) + "/"
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    conflict = (
        filesystem.input_files(table)
        .where(path.startswith(prefix))
        .select(path)
        .first()
    )
    if conflict:
        raise InputError(
            f"the input {conflict[0]} lies inside the output folder {output_dir}"
        )


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    for name in filesystem.list_names(df.sparkSession, path):
        if not _SPARK_OUTPUT.match(name):
            raise InputError(
                f"will not replace {path}: {name} is not an earlier result"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
