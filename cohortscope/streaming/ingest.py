"""Exactly-once streaming ingestion of delimited case files into the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortscope import filesystem
from cohortscope.errors import InputError
from cohortscope.plans.ingest import (
    RAW_SCHEMA,
    EXPECTED_HEADERS,
    build_file_status_report,
    scan_case_files,
)
from cohortscope.small_tables import create_local_df
from cohortscope.sources.headers import csv_dialect_detect, has_any_column_expr
from cohortscope.sources.sinks import require_disjoint_dirs, write_table
from cohortscope.sources.text_files import (
    DEFAULT_ENCODING,
    as_pattern,
    get_extract_path,
    with_part_number,
    with_file_id,
)
from cohortscope.streaming.runner import StreamOptions, start
from cohortscope.workspace import run_concurrently

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1000


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    encoding: str = DEFAULT_ENCODING,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append records from new extracts in ``input_dir`` to the ``raw`` table.

    Extracts must be complete when they appear. The stream carries only file paths, and each
    micro-batch is read like a directory of files with mixed dialects. A multipart extract is loaded
    in full by the batch that contains its first part. Each batch writes its own partition, which is
    overwritten on replay. The ``files`` table records whether each extract was loaded or rejected.
    """
    require_disjoint_dirs(spark, input_dir, output_dir)
    if not filesystem.exists(spark, input_dir):
        raise InputError(f"there is no folder {input_dir}")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = _get_new_extract_patterns(
            spark, [row.file_path for row in batch_df.collect()]
        )
        if not paths:
            return
        files = csv_dialect_detect(spark, paths, encoding)
        is_usable = has_any_column_expr(EXPECTED_HEADERS)
        *_, rejected = run_concurrently(
            spark,
            lambda: write_table(
                scan_case_files(files.where(is_usable)),
                f"{output_dir}/raw/batch={batch_id}",
            ),
            lambda: write_table(
                build_file_status_report(files), f"{output_dir}/files/batch={batch_id}"
            ),
            files.extracts.where(f"NOT {is_usable}").select("path").collect,
        )
        for row in rejected:
            log.warning("skipped %s: it has none of the case columns", row.path)

    listing = spark.readStream.format("binaryFile").load(
        input_dir,
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # Moved files retain their original modification time, which may be very old.
        maxFileAge="36500d",
    )
    return start(
        listing.select("_metadata.file_path"), ingest_batch, output_dir, options
    )


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all records ingested into the raw table so far."""
    if not filesystem.exists(spark, f"{output_dir}/raw"):
        return create_local_df(spark, [], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(f"{output_dir}/raw").drop("batch")


def _get_new_extract_patterns(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return path patterns for the extracts whose first part file is in ``uris``."""
    extract_paths = [uri for uri in uris if get_extract_path(uri) == uri]
    if multipart_dirs := {get_extract_path(uri) for uri in uris}.difference(
        extract_paths
    ):
        patterns = list(map(as_pattern, multipart_dirs))
        listing = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
        parts = with_file_id(
            listing.selectExpr("_metadata.file_path AS path", "length AS size")
        )
        first_parts = (
            with_part_number(parts).where("part = 0").where(col("path").isin(uris))
        )
        extract_paths += [get_extract_path(row.path) for row in first_parts.collect()]
    return list(map(as_pattern, extract_paths))
