"""Assign gap-free sequential row IDs without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import checkpoint, stage

# Each log-scale bucket spans 1/256 of its magnitude, so fewer than 23,000 cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 256


def add_sequential_id(
    df: DataFrame, order_by: Sequence[str], id_col: str = "rid"
) -> DataFrame:
    """Add a 1-based sequential ID ordered by ``order_by``, which should uniquely identify a row.

    ``df`` is read twice, once to sample the range bounds. The sorted partitions are materialized
    before counting, because resampling could change the partition bounds and corrupt the IDs.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    return add_sequential_id_from_blocks(
        stage(sorted_df.withColumns(position_cols)),
        "_range",
        "_index",
        "_range",
        id_col,
    )


def add_sequential_id_from_blocks(
    staged_df: DataFrame,
    block_col: str,
    index_col: str,
    leading_sort_key: str,
    id_col: str = "rid",
) -> DataFrame:
    """Convert an index that is consecutive within each block into a global 1-based ID.

    A block is the output of one task for one input split. Blocks are numbered in ascending order,
    and the integer ``leading_sort_key`` must be the first component of that order. Offsets are
    running totals of block sizes, computed within buckets of that key and then across the bounded
    number of buckets; nothing is collected. ``block_col`` and ``index_col`` are dropped.
    """
    bucket = expr(
        f"signum({leading_sort_key}) * floor(log1p(abs(double({leading_sort_key}))) * {_BUCKETS_PER_LOG_UNIT})"
    )
    block_sizes_df = staged_df.groupBy(block_col).agg(
        F.min(index_col).alias("first"), count("*").alias("size")
    )
    block_sizes_df = checkpoint(block_sizes_df.withColumn("band", bucket))
    bucket_sizes_df = block_sizes_df.groupBy("band").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(Window.orderBy("band")) - col("size")
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("band").orderBy(block_col)
    ) - col("size")
    blocks_df = block_sizes_df.join(
        broadcast(bucket_sizes_df.select("band", bucket_offset.alias("before"))), "band"
    )
    offsets_df = blocks_df.select(
        block_col, (col("before") + offset_in_bucket + 1 - col("first")).alias("_shift")
    )
    joined_df = lookup_join(staged_df, offsets_df, [block_col])
    return joined_df.withColumn(id_col, col(index_col) + col("_shift")).drop(
        block_col, index_col, "_shift"
    )
