"""Shared base for k-means and k-modes, which assign each row to the nearest of k prototypes.

Prototypes are inlined in the SQL expressions, so cluster assignment needs no join or shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cohortscope.functions.aggregates import count_where, weighted_sum
from cohortscope.functions.sql import (
    array,
    to_column_map,
    literal,
    to_aliased_columns,
    quoted,
    struct,
)
from cohortscope.operators.condense import ensure_weights
from cohortscope.small_tables import create_local_df
from cohortscope.stored_model import StoredModel

CLUSTER = "cluster"

_COMPARISONS_PER_STEP = 24


@dataclass(frozen=True)
class PrototypeModel(StoredModel, ABC):
    """Base model with one prototype over ``columns`` per ID in ``clusters`` (sorted ascending)."""

    columns: list[str]
    clusters: list[int]
    prototypes: list[list]
    iterations: int = 0

    VALUE_TYPE: ClassVar[str]
    DISTANCE: ClassVar[str]

    @staticmethod
    @abstractmethod
    def distance(row: Iterable[str], prototype: Iterable[str]) -> str:
        """Return the SQL expression for the distance between a row and a prototype."""

    @classmethod
    def label(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        prototypes: Sequence[Iterable[str]],
        cluster_ids: str,
        cluster_col: str = CLUSTER,
        distance_fn: Callable[[Iterable[str], Iterable[str]], str] | None = None,
    ) -> DataFrame:
        """Assign clusters like ``transform``, given SQL expressions for the prototypes and ID array.

        The expressions may vary by row; a prototype with a null distance is skipped. Distances are
        computed in small batches, each in a single-row generator. This keeps the generated methods
        small enough for the JIT compiler, and prevents Spark from inlining all the distance
        expressions into a downstream filter.
        """
        row, distance_fn = [
            quoted(column) for column in columns
        ], distance_fn or cls.distance
        distances = {
            f"_distance_{i}": distance_fn(row, prototype)
            for i, prototype in enumerate(prototypes)
        }
        for batch in batched(
            distances.items(), max(1, _COMPARISONS_PER_STEP // len(columns))
        ):
            df = df.selectExpr("*", f"inline(array({struct(**dict(batch))}))")
        min_distance = f"array_min({array(distances)})"
        cluster_id = f"get({cluster_ids}, int(array_position({array(distances)}, {min_distance})) - 1)"
        clustered_df = df.withColumns(
            to_column_map({cluster_col: cluster_id, cls.DISTANCE: min_distance})
        )
        return clustered_df.drop(*distances)

    def value_types(self) -> list[str]:
        """Return the SQL type of each column."""
        return [self.VALUE_TYPE] * len(self.columns)

    def numbered(self) -> list[tuple[int, list]]:
        """Return ``(cluster_id, prototype)`` pairs."""
        return list(zip(self.clusters, self.prototypes, strict=True))

    def transform(self, df: DataFrame, cluster_col: str = CLUSTER) -> DataFrame:
        """Add the nearest cluster and the distance to it, breaking ties by lowest cluster ID."""
        prototype_literals = [map(literal, prototype) for prototype in self.prototypes]
        cluster_ids = literal(self.clusters)
        return self.label(
            df,
            self.columns,
            prototype_literals,
            cluster_ids,
            cluster_col,
            self.distance,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the prototypes as a DataFrame with one row per cluster."""
        rows = [(cluster_id, *values) for cluster_id, values in self.numbered()]
        fields = ", ".join(
            map("{} {}".format, map(quoted, self.columns), self.value_types())
        )
        return create_local_df(spark, rows, f"{CLUSTER} int, {fields}")

    def summary(
        self, df: DataFrame, extra_aggs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each prototype with its size ``n``, total distance ``cost`` and ``extra_aggs``.

        Empty clusters are included with ``n`` and ``cost`` set to 0.
        """
        metrics = {
            "n": count_where(),
            "cost": weighted_sum(self.DISTANCE),
            **(extra_aggs or {}),
        }
        cluster_stats_df = (
            self.transform(ensure_weights(df))
            .groupBy(CLUSTER)
            .agg(*to_aliased_columns(metrics))
        )
        joined_df = self.table(df.sparkSession).join(
            broadcast(cluster_stats_df), CLUSTER, "left"
        )
        return joined_df.fillna(0, ["n", "cost"])


Model = TypeVar("Model", bound=PrototypeModel)


def iterate_until_converged(
    initial_models: Mapping[int, Model],
    update_fn: Callable[[Mapping[int, Model]], Mapping[int, list[list]]],
    has_converged: Callable[[list, list], bool],
    max_iter: int,
) -> dict[int, Model]:
    """Update several models until all their prototypes converge or ``max_iter`` is reached.

    ``update_fn`` computes the next prototypes for all given models in one pass over the data.
    Converged models are excluded from later passes.
    """
    models = dict(initial_models)
    active_keys = set(initial_models)
    for iteration in range(1, max_iter + 1):
        if not active_keys:
            break
        for key, prototypes in update_fn(
            {key: models[key] for key in sorted(active_keys)}
        ).items():
            if all(map(has_converged, models[key].prototypes, prototypes)):
                active_keys.remove(key)
            models[key] = replace(
                models[key], prototypes=prototypes, iterations=iteration
            )
    return models
