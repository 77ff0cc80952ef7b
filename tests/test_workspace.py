"""Tests for checkpoint directory selection, cache cleanup and recovery from executor data loss."""

from unittest.mock import Mock

import pytest

from cohortscope.errors import InputError
from cohortscope.operators import kmeans
from cohortscope.operators.numbering import add_sequential_id
from cohortscope.workspace import cached, run_concurrently, shared_folder


def mock_session(master: str, conf: dict) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(mock_session(master, {}))


def test_local_session_creates_default_checkpoint_dir():
    spark = mock_session("local[2]", {})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory


def test_kmeans_and_sequential_ids_recover_from_executor_data_loss(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "double(id * id % 1009) AS x")
    initial_model = kmeans.KMeansModel(["x"], [0, 1], [[0.0], [1.0]])
    expected = kmeans.kmeans_refine(df, initial_model)
    original_members_of = kmeans.members_of

    def members_of_with_data_loss(*args):
        drop_cached_blocks_and_shuffle_output(spark)
        return original_members_of(*args)

    monkeypatch.setattr(kmeans, "members_of", members_of_with_data_loss)
    assert kmeans.kmeans_refine(df, initial_model) == expected
    numbered_df = add_sequential_id(df, ["id"])
    drop_cached_blocks_and_shuffle_output(spark)
    assert numbered_df.where("rid = id + 1").count() == 3000


def drop_cached_blocks_and_shuffle_output(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        block_manager.removeRdd(rdd_id)
