"""Vectorised NumPy operations on an array column, applied to each task's Arrow batches.

Comparing rows with dozens of centres, or over dozens of dimensions, makes a SQL expression too
large for the JVM to compile well. Spark still partitions the rows and combines the results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cohortscope.functions.aggregates import WEIGHT
from cohortscope.functions.sql import array, quoted
from cohortscope.operators.condense import ensure_weights
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

POINT = "_point"

_MAX_COLLECTED_SUMS = 4
_PARTIAL_SUMS = StructType(
    [StructField("cell", LongType()), StructField("value", DoubleType())]
)


def assemble_points(
    df: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Assemble numeric ``columns`` into the array column ``POINT``, alongside the weight column."""
    point_expr = array(f"double({quoted(column)})" for column in columns)
    return ensure_weights(df).selectExpr(
        *map(quoted, passthrough_columns), f"{point_expr} AS {POINT}", WEIGHT
    )


def map_vectors(
    df: DataFrame,
    column: str,
    output_columns: Sequence[str],
    batch_fn: Callable[[np.ndarray, pa.RecordBatch], Sequence[np.ndarray]],
    keep: bool = False,
) -> DataFrame:
    """Add or replace the double ``output_columns`` with ``batch_fn(matrix of vectors, batch)``.

    The vector column is serialised back to the JVM only if ``keep`` is set.
    """
    dropped_columns = {*output_columns} if keep else {*output_columns, column}
    passthrough_fields = [
        field for field in df.schema.fields if field.name not in dropped_columns
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, DoubleType()) for name in output_columns),
        ]
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_arrays = [
                pa.array(values)
                for values in batch_fn(_to_matrix(batch[column]), batch)
            ]
            yield pa.record_batch(
                [batch[field.name] for field in passthrough_fields] + output_arrays,
                schema.names,
            )

    return df.mapInArrow(map_partition, schema)


def sum_over_vectors(
    df: DataFrame,
    column: str,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(matrix of vectors, weights)``, an array of ``shape``, over all batches.

    Each task emits one partial sum. With many partitions, a shuffle first reduces the partial sums
    element-wise, which bounds the amount of data collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += batch_fn(
                _to_matrix(batch[column]), batch[WEIGHT].to_numpy().astype(float)
            )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    projected_df = (
        df
        if df.columns == [column, WEIGHT]
        else ensure_weights(df).select(column, WEIGHT)
    )
    partial_sums_df = projected_df.mapInArrow(sum_partition, _PARTIAL_SUMS)
    if df.rdd.getNumPartitions() > _MAX_COLLECTED_SUMS:
        partial_sums_df = partial_sums_df.groupBy("cell").sum("value")
    total = np.zeros(shape)
    for flat_index, value in partial_sums_df.collect():
        total.flat[flat_index] += value
    return total


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_centres, n_rows)``.

    Terms are summed in the same order as in the SQL expression, so ties resolve identically.
    """
    distances = np.zeros((len(centres), len(matrix)))
    for values, coordinates in zip(
        np.ascontiguousarray(matrix.T), centres.T, strict=True
    ):
        distances += np.square(values - coordinates[:, None])
    return distances


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
