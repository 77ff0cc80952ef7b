"""K-means on high-dimensional vectors, which rarely repeat and so are not deduplicated first."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cohortscope.functions.sql import to_column_map
from cohortscope.operators.batches import map_vectors, squared_distances
from cohortscope.operators.kmeans import MAX_ITER, SEED, members_of
from cohortscope.operators.prototypes import CLUSTER


def vector_kmeans(
    vectors: DataFrame, column: str, k: int, seed: int = SEED, max_iter: int = MAX_ITER
) -> DataFrame:
    """Replace each vector with its ``cluster`` and its ``sq_dist`` to that cluster's mean."""
    if vectors.isEmpty():
        null_columns = {CLUSTER: "int(NULL)", "sq_dist": "double(NULL)"}
        return vectors.drop(column).withColumns(to_column_map(null_columns))
    # The block solver fails when there are fewer than k distinct vectors.
    estimator = KMeans(k=k, seed=seed, maxIter=max_iter, solver="row")
    model = estimator.fit(vectors.select(array_to_vector(column).alias("features")))
    centres, means = fill_empty_clusters(
        vectors, column, np.array(model.clusterCenters()), k
    )
    return _assign_clusters(vectors, column, centres, means)


def fill_empty_clusters(
    vectors: DataFrame, column: str, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres and means of ``k`` non-empty clusters, given enough distinct vectors.

    MLlib can return fewer clusters when a few vectors make up most of the rows. In that case,
    repeatedly add the vector farthest from its nearest centre as a new centre.
    """
    while True:
        (stats,) = members_of(vectors, column, [centres])
        if np.count_nonzero(stats.sizes) == k:
            return centres, stats.means
        centres = stats.means[stats.sizes > 0]
        assigned = _assign_clusters(vectors, column, centres, centres, keep=True)
        farthest = assigned.orderBy(desc("sq_dist")).first()
        if farthest.sq_dist == 0:
            return centres, centres
        centres = np.vstack([centres, farthest[column]])


def _assign_clusters(
    vectors: DataFrame,
    column: str,
    centres: np.ndarray,
    means: np.ndarray,
    keep: bool = False,
) -> DataFrame:
    """Assign rows to the nearest centre and add the squared distance to its entry in ``means``."""

    def assign_batch(matrix: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        nearest = squared_distances(matrix, centres).argmin(axis=0)
        return [nearest.astype(float), np.square(matrix - means[nearest]).sum(axis=1)]

    assigned = map_vectors(vectors, column, [CLUSTER, "sq_dist"], assign_batch, keep)
    return assigned.withColumn(CLUSTER, col(CLUSTER).cast("int"))
