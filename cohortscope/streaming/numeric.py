"""Streaming numeric segmentation of case records."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators.batches import POINT, assemble_points
from cohortscope.operators.kmeans import KMeansModel, members_of
from cohortscope.operators.profiles import cluster_profile_numeric
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.plans.cases import clean_cases
from cohortscope.registry import CASE_ID, MEASURES, PROFILE_MEANS, UPDATE_ID
from cohortscope.sources.versions import VersionStore
from cohortscope.stored_model import StoredModel
from cohortscope.streaming.runner import StreamOptions, deduplicate_messages, start

_SCORED_SCHEMA = f"{UPDATE_ID} bigint, {CASE_ID} bigint, {CLUSTER} int, sq_dist double"


@dataclass(frozen=True)
class StreamingCentroids(StoredModel):
    """Streaming k-means state: centroids with their weights and cumulative record counts."""

    kmeans: KMeansModel
    weights: list[float]
    absorbed: list[int]

    def absorb(self, scaled: DataFrame, decay: float) -> Self:
        """Update each centroid to the weighted mean of itself and its members in ``scaled``.

        ``decay`` is the fraction of previous weight retained: 1 keeps all history, 0 discards it.
        """
        centroids = np.array(self.kmeans.prototypes)
        (members,) = members_of(
            assemble_points(scaled, self.kmeans.columns), POINT, [centroids]
        )
        if not members.sizes.any():
            return self
        weights = np.array(self.weights) * decay + members.sizes
        learning_rates = members.sizes / np.maximum(weights, 1)
        new_centroids = centroids + learning_rates[:, None] * (
            members.means - centroids
        )
        record_counts = self.absorbed + members.sizes.astype(int)
        kmeans = replace(self.kmeans, prototypes=new_centroids.tolist())
        return StreamingCentroids(kmeans, weights.tolist(), record_counts.tolist())

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        return cls(
            KMeansModel.from_dict(fields["kmeans"]),
            fields["weights"],
            fields["absorbed"],
        )


def start_scoring(
    updates: DataFrame,
    model: NumericSegmenter,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append cleaned, deduplicated updates to ``scored`` with cluster and squared distance."""
    scored = model.transform(clean_cases(updates)).select(
        UPDATE_ID, CASE_ID, CLUSTER, "sq_dist"
    )
    deduplicated = deduplicate_messages(scored, UPDATE_ID, options)
    return start(deduplicated, f"{output_dir}/scored", output_dir, options)


def scored_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all updates scored so far."""
    return spark.read.schema(_SCORED_SCHEMA).parquet(f"{output_dir}/scored")


def start_profile(
    updates: DataFrame,
    model: NumericSegmenter,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Publish segment sizes and means as a new version of ``profile`` after each micro-batch."""
    labelled = model.transform(clean_cases(updates)).select(
        UPDATE_ID, CLUSTER, *MEASURES
    )
    profile = cluster_profile_numeric(
        deduplicate_messages(labelled, UPDATE_ID, options), PROFILE_MEANS
    )
    versions = VersionStore(updates.sparkSession, f"{output_dir}/profile")

    def publish_profile(batch_df: DataFrame, batch_id: int) -> None:
        versions.publish_batch(batch_df.repartition(1), batch_id)

    return start(profile, publish_profile, output_dir, options, "complete")


def current_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest published profile."""
    versions = VersionStore(spark, f"{output_dir}/profile")
    return spark.read.parquet(versions.path(versions.latest()))


def start_refresh(
    updates: DataFrame,
    model: NumericSegmenter,
    output_dir: str,
    decay: float = 0.9,
    prior_weight: float = 1.0,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Update the centroids from cleaned records using mini-batch k-means (Sculley, 2010).

    Feature scaling and cluster IDs stay fixed, and each initial centroid is weighted as
    ``prior_weight`` records. Batch n reads version n and writes version n + 1, so replays are
    idempotent and the saved versions track centroid drift.
    """
    spark = updates.sparkSession
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must lie within 0..1, not {decay}")
    versions = VersionStore(spark, f"{output_dir}/centres")
    k = len(model.kmeans.clusters)
    initial = StreamingCentroids(model.kmeans, [prior_weight] * k, [0] * k)
    versions.publish(0, partial(initial.save, spark))

    def update_centroids(batch_df: DataFrame, batch_id: int) -> None:
        updated = StreamingCentroids.load(spark, versions.path(batch_id)).absorb(
            batch_df, decay
        )
        versions.publish(batch_id + 1, partial(updated.save, spark))

    scaled = model.standardizer.transform(clean_cases(updates))
    scaled = scaled.select(UPDATE_ID, *model.kmeans.columns)
    return start(
        deduplicate_messages(scaled, UPDATE_ID, options),
        update_centroids,
        output_dir,
        options,
    )


def current_centroids(spark: SparkSession, output_dir: str) -> StreamingCentroids:
    """Load the latest committed centroids."""
    versions = VersionStore(spark, f"{output_dir}/centres")
    return StreamingCentroids.load(spark, versions.path(versions.latest()))
