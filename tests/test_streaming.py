"""Streaming tests for restarts, crashes before commit, and late or duplicate input."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortscope.operators.kmeans import KMeansModel
from cohortscope.queries import streams, streams_sql
from cohortscope.queries.inputs import load_case_points, build_preset_segmenter
from cohortscope.small_tables import create_local_df
from cohortscope.sources import versions
from cohortscope.sources.tables import Tables
from cohortscope.streaming import categorical, ingest, numeric
from cohortscope.streaming.runner import StreamOptions
from tests.support import assert_rows, column, write_files

OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture(scope="module")
def tables(spark, odd_registry):
    return Tables(spark, odd_registry.folder)


@pytest.fixture(scope="module")
def segmenter(tables):
    return build_preset_segmenter(tables, load_case_points(tables))


@pytest.fixture
def run_badly(spark, tables, tmp_path):
    """Stream the newest updates, then all updates, simulating a pre-commit crash each time."""

    def run(start_query, options=OPTIONS, **kwargs) -> str:
        updates_df = tables.updates()
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "out")
        original_conf = spark.conf.getAll
        for batch_df in (updates_df.where("updated_at > '2022-01-02'"), updates_df):
            batch_df.write.parquet(input_dir, "append")
            for simulate_crash in (True, False):
                stream_df = spark.readStream.schema(updates_df.schema).parquet(
                    input_dir
                )
                query = start_query(
                    stream_df, output_dir=output_dir, options=options, **kwargs
                )
                query.awaitTermination()
                if simulate_crash:
                    delete_last_commit(output_dir)
        assert original_conf.items() <= spark.conf.getAll.items()
        return output_dir

    return run


def delete_last_commit(output_dir: str) -> None:
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def test_scoring(spark, odd_registry, segmenter, run_badly):
    output_dir = run_badly(numeric.start_scoring, model=segmenter)
    odd_registry.assert_matches(
        numeric.scored_updates(spark, output_dir), streams_sql.SCORED_UPDATES
    )


@pytest.mark.parametrize("repeat_window", [None, "1 day"])
def test_profile(spark, odd_registry, segmenter, run_badly, repeat_window):
    options = replace(OPTIONS, repeat_window=repeat_window)
    output_dir = run_badly(numeric.start_profile, options, model=segmenter)
    odd_registry.assert_matches(
        numeric.current_profile(spark, output_dir), streams_sql.UPDATE_PROFILE
    )


def test_refresh_processes_each_message_exactly_once(
    spark, odd_registry, segmenter, run_badly
):
    centroids = numeric.current_centroids(
        spark, run_badly(numeric.start_refresh, model=segmenter)
    )
    assert sum(centroids.absorbed) == len(odd_registry.rows(streams_sql.SCORED_UPDATES))


def test_daily_cost(spark, odd_registry, tables, run_badly):
    output_dir = run_badly(
        categorical.start_daily_cost, catalog=tables.catalog(), model=tables.modes()
    )
    odd_registry.assert_matches(
        categorical.daily_costs(spark, output_dir), streams_sql.DAILY_COSTS
    )


def test_assignment_upsert(spark, odd_registry, tables, run_badly):
    output_dir = run_badly(
        categorical.start_assignment_upsert,
        records=tables.records(),
        catalog=tables.catalog(),
        model=tables.modes(),
    )
    assignments_df = categorical.current_assignments(spark, output_dir)
    odd_registry.assert_matches(assignments_df, streams_sql.CURRENT_ASSIGNMENTS)


def test_repeat_window_evicts_expired_deduplication_state(spark, segmenter, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    options = replace(OPTIONS, repeat_window="1 millisecond")
    for start, end in [(0, 50), (50, 53)]:
        batch_df = spark.range(start, end).selectExpr(
            "id AS update_id", "id AS id_registro"
        )
        batch_df.write.parquet(input_dir, "append")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        query = numeric.start_scoring(stream_df, segmenter, output_dir, options)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert numeric.scored_updates(spark, output_dir).count() == 53


@pytest.mark.parametrize(("decay", "position"), [(1.0, 1.0), (0.5, 1.6), (0.0, 4.0)])
def test_decay_controls_centroid_update_rate(spark, decay, position):
    initial = numeric.StreamingCentroids(
        KMeansModel(["x"], [0, 1], [[0.0], [50.0]]), [6.0, 6.0], [0, 0]
    )
    batch_df = create_local_df(spark, [(3.0,), (5.0,)], "x double")
    updated = initial.absorb(batch_df, decay)
    assert updated.kmeans.prototypes == [[pytest.approx(position)], [50.0]]
    assert updated.absorbed == [2, 0]
    assert initial.absorb(batch_df.limit(0), decay) == initial


def test_files_are_loaded_once_across_crashes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    deliveries = [
        {"other.csv": "FOLIO\n1\n"},
        {"a.csv": "EDAD,UCI\n1,2\n1,2\n", "b c.csv": "UCI;EDAD\n2;3\n"},
        {"old.csv": "EDAD\n4\n"},
    ]
    for files in deliveries:
        write_files(input_dir, files)
        if "old.csv" in files:
            os.utime(input_dir / "old.csv", (1e9, 1e9))
            delete_last_commit(output_dir)
        ingest.start_file_ingest(
            spark, str(input_dir), output_dir, files_per_batch=1
        ).awaitTermination()
    assert sorted(column(ingest.ingested_records(spark, output_dir), "edad")) == [
        "1",
        "1",
        "3",
        "4",
    ]
    status_counts_df = (
        spark.read.parquet(f"{output_dir}/files").groupBy("status").count()
    )
    assert_rows(status_counts_df, [("loaded", 3), ("rejected", 1)])


def test_multipart_extract_is_loaded_in_one_batch(spark, tmp_path):
    parts = {
        "file_id=7/part-0": "UCI;EDAD\n;1\n",
        "file_id=7/part-1": ";2\n",
        "file_id=7/a": "",
    }
    input_dir = write_files(tmp_path / "in box", parts)
    output_dir = str(tmp_path / "out")
    ingest.start_file_ingest(
        spark, input_dir, output_dir, files_per_batch=1
    ).awaitTermination()
    assert sorted(column(ingest.ingested_records(spark, output_dir), "edad")) == [
        "1",
        "2",
    ]
    assert column(spark.read.parquet(f"{output_dir}/files"), "file_id") == [7]


def test_failed_publish_preserves_previous_profile(
    spark, segmenter, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")

    def append_and_process(start: int, end: int) -> None:
        batch_df = spark.range(start, end).selectExpr(
            "id AS update_id", "id AS id_registro"
        )
        batch_df.write.parquet(input_dir, "append")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        query = numeric.start_profile(stream_df, segmenter, output_dir, OPTIONS)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        query.awaitTermination()

    def fail_after_partial_write(df, path: str) -> None:
        write_files(Path(path), {"part-0.parquet": "made up: a torn write"})
        raise OSError("made up: a full disk")

    append_and_process(0, 5)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="full disk"
    ):
        patch.setattr(versions, "write_table", fail_after_partial_write)
        append_and_process(5, 8)
    assert column(numeric.current_profile(spark, output_dir), "n") == [5]
    append_and_process(8, 9)
    assert column(numeric.current_profile(spark, output_dir), "n") == [9]


def test_second_run_processes_only_new_updates(spark, odd_registry, tmp_path):
    snapshot_dir = tmp_path / "earlier"
    output_dir = tmp_path / "out"
    shutil.copytree(odd_registry.folder, snapshot_dir)
    all_updates = pq.read_table(snapshot_dir / "case_updates.parquet")
    initial_updates = all_updates.filter(
        pc.less(pc.year(all_updates["received_at"]), 2023)
    )
    pq.write_table(initial_updates, snapshot_dir / "case_updates.parquet")
    streams.stream_kmodes_daily_cost(spark, str(snapshot_dir), str(output_dir))
    result_df = streams.stream_kmodes_daily_cost(
        spark, odd_registry.folder, str(output_dir)
    )
    odd_registry.assert_matches(result_df, streams_sql.DAILY_COSTS)
    assert (
        len(initial_updates)
        < pq.read_table(output_dir / "inbox").num_rows
        == len(all_updates)
    )
