"""Tests for lookup joins above and below the broadcast threshold, merges and the upsert table."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortscope.errors import InputError
from cohortscope.operators import joins
from cohortscope.operators.merge import merge_latest
from cohortscope.plans.updates import merge_case_updates
from cohortscope.small_tables import create_local_df
from cohortscope.sources.tables import Tables
from cohortscope.sources.upsert_table import UpsertTable
from tests.support import assert_rows, column

KEYS = ["hot"] * 40 + [None] * 30 + ["cold", "unmatched"]
VERSIONED_SCHEMA = "key int, version int, value string"


@pytest.mark.usefixtures("join_strategy")
def test_lookup_join_is_null_safe_and_preserves_rows(spark):
    df = create_local_df(spark, [(key,) for key in KEYS], "key string")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)]
    lookup_df = create_local_df(spark, lookup_rows, "key string, value int")
    matched_rows = [row for key in KEYS for row in lookup_rows if row[0] == key]
    expected = {
        "inner": matched_rows,
        "left": [*matched_rows, ("unmatched", None)],
        "left_semi": [(key,) for key in KEYS[:-1]],
        "left_anti": [("unmatched",)],
    }
    for how, expected_rows in expected.items():
        assert_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected_rows)


@pytest.mark.usefixtures("join_strategy")
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    skewed_df = spark.range(0, 1600, numPartitions=16).selectExpr("id DIV 1600 AS key")
    joined_df = joins.lookup_join(skewed_df, spark.range(9).toDF("key"), ["key"])
    partition_sizes = Counter(
        column(joined_df.select(spark_partition_id().alias("task")), "task")
    )
    assert partition_sizes.total() == 1600
    assert max(partition_sizes.values()) <= 400


def test_join_attributes_requires_join_key(spark):
    predictions_df = create_local_df(spark, [(1, 0), (2, 1)], "id int, cluster int")
    source_df = create_local_df(spark, [(1, "x")], "id int, value string")
    assert_rows(
        joins.join_attributes(predictions_df, source_df, "id"),
        [(1, 0, "x"), (2, 1, None)],
    )
    with pytest.raises(InputError, match="predictions: id"):
        joins.join_attributes(predictions_df.drop("id"), source_df, "id")


@pytest.mark.usefixtures("join_strategy")
def test_merge_ignores_duplicate_and_stale_changes(spark):
    current_df = create_local_df(
        spark, [(1, "stored"), (2, "stored")], "key int, value string"
    )
    changes_df = create_local_df(
        spark, [(1, 4, "old"), (1, 5, None), (3, 1, "new")] * 2, VERSIONED_SCHEMA
    )
    expected = [(1, 5, None), (2, None, "stored"), (3, 1, "new")]
    merged_df = merge_latest(current_df, changes_df, ["key"], ["version"])
    assert_rows(merged_df, expected)
    assert_rows(
        merge_latest(merged_df, changes_df.where("version < 5"), ["key"], ["version"]),
        expected,
    )


def test_merge_quarantines_is_idempotent_and_protects_inputs(
    spark, odd_registry, tmp_path
):
    tables = Tables(spark, odd_registry.folder)
    first_output = tmp_path / "first"
    (first_output / "merged" / "_temporary").mkdir(parents=True)
    (first_output / "merged" / "part-0.parquet").write_text(
        "made up: left by an interrupted write"
    )
    merged_df = merge_case_updates(
        tables.records(), tables.updates(), str(first_output)
    )
    invalid_sql = "SELECT update_id FROM case_updates WHERE id_registro IS NULL OR updated_at IS NULL"
    quarantine_df = spark.read.parquet(str(first_output / "quarantine"))
    odd_registry.assert_matches(quarantine_df.select("update_id"), invalid_sql)

    with pytest.raises(InputError, match="inside the output"):
        merge_case_updates(merged_df, tables.updates(), str(first_output))
    rerun_df = merge_case_updates(merged_df, tables.updates(), str(tmp_path / "second"))
    assert_rows(rerun_df, merged_df.collect())


def test_upsert_table_handles_replays_partial_writes_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"], compact_after=2)
    with pytest.raises(InputError, match="no table"):
        table.read()
    table.initialize(
        create_local_df(spark, [(1, None, "a"), (2, None, "b")], VERSIONED_SCHEMA)
    )
    table.initialize(create_local_df(spark, [], VERSIONED_SCHEMA))
    batches = [
        [(1, 5, "newest")],
        [(3, 1, "added")],
        [(1, 4, "late"), (2, 1, "edited")],
    ]
    for batch_id in [0, 0, 1, 1]:
        table.upsert(
            create_local_df(spark, batches[batch_id], VERSIONED_SCHEMA), batch_id
        )
    assert (tmp_path / "snapshots" / "1").is_dir()

    create_local_df(spark, [(9, 9, "half")], VERSIONED_SCHEMA).write.parquet(
        str(tmp_path / "changes" / "2")
    )
    assert_rows(table.read(), [(1, 5, "newest"), (2, None, "b"), (3, 1, "added")])
    table.upsert(create_local_df(spark, batches[2], VERSIONED_SCHEMA), 2)
    assert_rows(table.read(), [(1, 5, "newest"), (2, 1, "edited"), (3, 1, "added")])
