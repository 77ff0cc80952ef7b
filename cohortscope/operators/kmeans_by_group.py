"""Fit a separate k-means model per group, sharing passes over the data.

Each iteration is an aggregation over all points, and the centres stay in one DataFrame, so neither
group size nor group count is limited. Initialisation loads only a group's few candidate centres
into a task; see ``seeding``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    flatten,
    lit,
    pi,
    row_number,
    sort_array,
)

from cohortscope.functions.aggregates import (
    WEIGHT,
    count_where,
    weighted_mean,
    weighted_sum,
)
from cohortscope.functions.distances import squared_euclidean, unpack_prototypes
from cohortscope.functions.sql import array, literal, to_aliased_columns, quoted
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.joins import lookup_join, estimate_broadcast_bytes
from cohortscope.operators.kmeans import MAX_ITER, SEED, TOLERANCE, KMeansModel
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.seeding import (
    choose_centres,
    draws_per_pass,
    weighted_sample_key_expr,
)
from cohortscope.workspace import cached, checkpoint


def kmeans_by_group(
    df: DataFrame,
    group_column: str,
    columns: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Fit k-means per group and return ``n``, ``cost`` and the centre of each non-empty cluster.

    Null is treated as its own group. Converged groups are excluded from later iterations.
    """
    with cached(collapse_to_weighted(df, [group_column, *columns])) as points_df:
        worst_case_centres = array_repeat(pi(), sum(draws_per_pass(k)) * len(columns))
        centre_bytes = estimate_broadcast_bytes(
            points_df.select(quoted(group_column))
            .distinct()
            .select("*", worst_case_centres)
        )
        grouped_points = _GroupedPoints(points_df, group_column, columns, centre_bytes)
        centres_df = checkpoint(
            grouped_points.starting_centres(k, seed).withColumn("_settled", lit(False))
        )
        for _ in range(max_iter):
            unconverged_df = centres_df.where("NOT _settled")
            if unconverged_df.isEmpty():
                break
            updated_df = grouped_points.lloyd_step(unconverged_df, k).unionByName(
                centres_df.where("_settled")
            )
            centres_df = checkpoint(
                updated_df.coalesce(points_df.rdd.getNumPartitions())
            )
        clusters_df = checkpoint(grouped_points.clusters(centres_df, k).drop("_mean"))
    centre_columns = to_aliased_columns(
        {column: f"_centre[{i}]" for i, column in enumerate(columns)}
    )
    return clusters_df.select(group_column, CLUSTER, "n", "cost", *centre_columns)


@dataclass(frozen=True)
class _GroupedPoints:
    """Weighted ``points`` grouped by the ``group`` column.

    A centres DataFrame stores each group's centres as a flattened array in ``_centres``.
    ``centre_bytes`` is an upper bound on the size of any such DataFrame.
    """

    points: DataFrame
    group: str
    columns: Sequence[str]
    centre_bytes: int

    def starting_centres(self, k: int, seed: int) -> DataFrame:
        """Sample candidates from each group's points, weight them and select ``k`` centres."""
        group_column = self.group
        candidates_df = None
        n_drawn = 0
        for pass_index, n_draws in enumerate(draws_per_pass(k)):
            if candidates_df is None:
                sampled_df = self._winners(
                    self.points, WEIGHT, n_draws, seed, pass_index
                )
            else:
                non_centre_df = self._assigned(candidates_df, n_drawn).where(
                    "sq_dist > 0"
                )
                sampled_df = self._winners(
                    non_centre_df, f"{WEIGHT} * sq_dist", n_draws, seed, pass_index
                )
                sampled_df = sampled_df.unionByName(candidates_df)
            sorted_centres = flatten(sort_array(collect_list("_centres"))).alias(
                "_centres"
            )
            candidates_df = checkpoint(
                sampled_df.groupBy(group_column).agg(sorted_centres)
            )
            n_drawn = n_drawn + n_draws

        def choose_group_centres(table: pa.Table) -> pa.Table:
            candidates = np.array(table["_centre"].to_pylist())
            weights = table["n"].to_numpy()
            centres = choose_centres(candidates, weights, k, seed)
            return pa.table(
                {group_column: table[group_column][:1], "_centres": [centres.ravel()]}
            )

        schema = f"{quoted(group_column)} {dict(self.points.dtypes)[group_column]}, _centres array<double>"
        weighted_candidates_df = self.clusters(candidates_df, n_drawn).select(
            group_column, "n", "_centre"
        )
        return weighted_candidates_df.groupBy(group_column).applyInArrow(
            choose_group_centres, schema
        )

    def clusters(self, centres_df: DataFrame, k: int) -> DataFrame:
        """Compute ``n``, ``cost``, ``_centre`` and ``_mean`` per group and non-empty cluster."""
        n_features = len(self.columns)
        agg_exprs = {
            "n": count_where(),
            "cost": weighted_sum(KMeansModel.DISTANCE),
            "_centre": array(
                f"first(_centres[{CLUSTER} * {n_features} + {i}])"
                for i in range(n_features)
            ),
            "_mean": array(weighted_mean(quoted(column)) for column in self.columns),
        }
        return (
            self._assigned(centres_df, k)
            .groupBy(self.group, CLUSTER)
            .agg(*to_aliased_columns(agg_exprs))
        )

    def lloyd_step(self, centres_df: DataFrame, k: int) -> DataFrame:
        """Update the centres to their cluster means and flag converged groups in ``_settled``."""
        n_features = len(self.columns)
        squared_shift = squared_euclidean(
            *unpack_prototypes("_centre", 1, n_features),
            *unpack_prototypes("_mean", 1, n_features),
        )
        agg_exprs = {
            "_centres": f"flatten(sort_array(collect_list(struct({CLUSTER}, _mean)))._mean)",
            "_settled": f"max(sqrt({squared_shift})) <= {literal(TOLERANCE)}",
        }
        return (
            self.clusters(centres_df, k)
            .groupBy(self.group)
            .agg(*to_aliased_columns(agg_exprs))
        )

    def _assigned(self, centres_df: DataFrame, k: int) -> DataFrame:
        joined_df = lookup_join(
            self.points, centres_df, [self.group], lookup_bytes=self.centre_bytes
        )
        prototypes = unpack_prototypes("_centres", k, len(self.columns))
        return KMeansModel.label(joined_df, self.columns, prototypes, literal(range(k)))

    def _winners(
        self, points_df: DataFrame, weight_expr: str, n: int, seed: int, pass_index: int
    ) -> DataFrame:
        """Draw a weighted sample of up to ``n`` points per group.

        Spark limits each task's rows to ``n`` per group before the shuffle.
        """
        feature_exprs = [f"double({quoted(column)})" for column in self.columns]
        select_exprs = {
            "_centres": array(feature_exprs),
            "_time": weighted_sample_key_expr(
                feature_exprs, weight_expr, seed, pass_index
            ),
        }
        keyed_df = points_df.select(self.group, *to_aliased_columns(select_exprs))
        rank = row_number().over(
            Window.partitionBy(self.group).orderBy("_time", "_centres")
        )
        return (
            keyed_df.withColumn("_place", rank)
            .where(f"_place <= {n}")
            .drop("_time", "_place")
        )
