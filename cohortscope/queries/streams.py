"""Run the streaming jobs over the stored update feed and extracts until all input is processed.

Rerunning a job with the same ``output_dir`` resumes it from its checkpoint.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortscope import registry
from cohortscope.queries.inputs import load_case_points, build_preset_segmenter
from cohortscope.registry import CATEGORIES, NUMERIC_INPUTS
from cohortscope.small_tables import create_local_df
from cohortscope.sources.archive import partition_lines
from cohortscope.sources.sinks import write_partitioned_text
from cohortscope.sources.tables import Tables
from cohortscope.sources.versions import VersionStore
from cohortscope.streaming import categorical, ingest, numeric
from cohortscope.streaming.replay import DELIVERIES, replay
from cohortscope.workspace import new_folder


def stream_extract_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each extract file exactly once, in micro-batches, and return the raw table."""
    lines = Tables(spark, tables_dir).read("extract_lines")
    output_dir = output_dir or new_folder(spark, "stream")
    input_store = VersionStore(spark, f"{output_dir}/inbox")
    input_store.publish(
        0, lambda path: write_partitioned_text(partition_lines(lines), path, "file_id")
    )
    input_dir = input_store.path(0)
    output_dir = f"{output_dir}/loaded"
    n_files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True).count()
    files_per_batch = min(math.ceil(n_files / DELIVERIES) or 1, ingest.FILES_PER_BATCH)
    ingest.start_file_ingest(
        spark, input_dir, output_dir, files_per_batch
    ).awaitTermination()
    return ingest.ingested_records(spark, output_dir)


def stream_kmeans_scoring(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming record once, using the preset centroids and registry-wide scaling."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "stream")
    model = build_preset_segmenter(tables, load_case_points(tables))
    job = partial(numeric.start_scoring, model=model)
    _replay_updates(tables, NUMERIC_INPUTS, job, output_dir)
    return numeric.scored_updates(spark, output_dir)


def stream_cluster_profile(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts and means per numeric segment and return the latest profile."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "stream")
    model = build_preset_segmenter(tables, load_case_points(tables))
    job = partial(numeric.start_profile, model=model)
    _replay_updates(tables, NUMERIC_INPUTS, job, output_dir)
    return numeric.current_profile(spark, output_dir)


def stream_kmeans_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the preset centroids from the feed and return their positions, counts and shifts."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "stream")
    model = build_preset_segmenter(tables, load_case_points(tables))
    job = partial(numeric.start_refresh, model=model)
    _replay_updates(tables, NUMERIC_INPUTS, job, output_dir)

    state = numeric.current_centroids(spark, output_dir)
    rows = [
        (
            cluster,
            *centroid,
            state.absorbed[i],
            math.dist(centroid, model.kmeans.prototypes[i]),
        )
        for i, (cluster, centroid) in enumerate(state.kmeans.numbered())
    ]
    centroid_schema = ", ".join(
        f"{column} double" for column in registry.SCALED_COLUMNS
    )
    return create_local_df(
        spark, rows, f"cluster int, {centroid_schema}, n bigint, shift double"
    )


def stream_kmodes_daily_cost(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming records to the preset modes and return daily counts and costs per cluster."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "stream")
    job = partial(
        categorical.start_daily_cost, catalog=tables.catalog(), model=tables.modes()
    )
    _replay_updates(tables, CATEGORIES, job, output_dir)
    return categorical.daily_costs(spark, output_dir)


def stream_assignment_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each case's categorical segment as corrections and new records arrive."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "stream")
    job = partial(
        categorical.start_assignment_upsert,
        records=tables.records(),
        catalog=tables.catalog(),
        model=tables.modes(),
    )
    _replay_updates(tables, CATEGORIES, job, output_dir)
    return categorical.current_assignments(spark, output_dir)


def _replay_updates(
    tables: Tables,
    columns: Sequence[str],
    job: Callable[..., StreamingQuery],
    output_dir: str,
) -> None:
    metadata_columns = [registry.CASE_ID, *registry.UPDATE_ORDER, registry.RECEIVED_AT]
    feed = tables.updates().select(*metadata_columns, *columns)
    replay(
        feed,
        registry.RECEIVED_AT,
        f"{output_dir}/inbox",
        partial(job, output_dir=output_dir),
    )
