"""Numeric analysis of high-dimensional embeddings. Malformed vectors are skipped."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators.silhouette import silhouette_by_label
from cohortscope.operators.vector_kmeans import vector_kmeans
from cohortscope.operators.vectors import (
    project_vectors,
    filter_valid_vectors,
    vector_correlation,
)
from cohortscope.sources.tables import Tables

VECTOR_COLUMN = "embedding"
DIMENSIONS = 64
NUM_SEGMENTS = 10


def embedding_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=10) and its squared distance to the centroid."""
    return vector_kmeans(
        _load_embeddings(spark, tables_dir).select("vec_id", VECTOR_COLUMN),
        VECTOR_COLUMN,
        NUM_SEGMENTS,
    )


def embedding_project_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each standardized vector onto the first two principal components."""
    return project_vectors(
        _load_embeddings(spark, tables_dir).select("vec_id", VECTOR_COLUMN),
        VECTOR_COLUMN,
        DIMENSIONS,
    )


def embedding_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute silhouette scores for the vectors, using the stored labels as clusters."""
    return silhouette_by_label(
        _load_embeddings(spark, tables_dir), VECTOR_COLUMN, "label"
    )


def embedding_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to identify redundant dimensions."""
    return vector_correlation(
        _load_embeddings(spark, tables_dir), VECTOR_COLUMN, DIMENSIONS
    )


def _load_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_valid_vectors(
        Tables(spark, tables_dir).read("embeddings"), VECTOR_COLUMN, DIMENSIONS
    )
