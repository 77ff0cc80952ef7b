"""Cluster profiling. Rows are aggregated first, so windows and joins run only on the counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    row_number,
    try_divide,
)

from cohortscope.functions.aggregates import WEIGHT, count_where, weighted_mean
from cohortscope.functions.sql import array, literal, to_aliased_columns, quoted, struct
from cohortscope.operators.condense import count_combinations, ensure_weights
from cohortscope.operators.joins import lookup_join
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.workspace import checkpoint


def mean_agg_exprs(mean_cols: Mapping[str, str]) -> dict[str, str]:
    """Build a weighted mean expression for each ``output name: column`` pair."""
    return {name: weighted_mean(quoted(column)) for name, column in mean_cols.items()}


def cluster_profile_numeric(
    clustered_df: DataFrame, mean_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each cluster's size ``n`` and the mean for each ``output name: column`` pair.

    Nulls are ignored. The mean of an all-null or missing column is null.
    """
    missing_cols = set(mean_cols.values()).difference(clustered_df.columns)
    weighted_df = ensure_weights(clustered_df).withColumns(
        {column: lit(None) for column in missing_cols}
    )
    return weighted_df.groupBy(CLUSTER).agg(
        *to_aliased_columns({"n": count_where(), **mean_agg_exprs(mean_cols)})
    )


def rank_clusters_by_size(profile_df: DataFrame) -> DataFrame:
    """Sort a profile with one row per cluster by descending size and add a 1-based ``size_rank``."""
    other_cols = [
        f"entry.{quoted(column)}" for column in profile_df.columns if column != CLUSTER
    ]
    sorted_entries = (
        f"sort_array(collect_list(struct(-n, {CLUSTER}, struct(*) AS entry))).entry"
    )
    ranked_df = profile_df.selectExpr(f"posexplode({sorted_entries}) AS (place, entry)")
    return ranked_df.selectExpr(
        f"entry.{CLUSTER}", "place + 1 AS size_rank", *other_cols
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``(variable, level)`` per group, including null levels."""
    level_structs = array(
        struct(variable=literal(column), level=f"string({quoted(column)})")
        for column in columns
    )
    unpivoted_df = ensure_weights(df).selectExpr(
        *map(quoted, group_cols), WEIGHT, f"inline({level_structs})"
    )
    return count_combinations(unpivoted_df, ["variable", *group_cols, "level"], "n")


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each variable's non-null levels with their count ``n`` and ``share``."""
    counts_df = checkpoint(level_counts(df, columns).where("level IS NOT NULL"))
    totals_df = counts_df.groupBy("variable").agg(F.sum("n").alias("total"))
    joined_df = counts_df.join(broadcast(totals_df), "variable")
    return joined_df.selectExpr("variable", "level", "n", "n / total AS share")


def cluster_level_proportions(
    clustered_df: DataFrame, columns: Sequence[str], cluster_col: str = CLUSTER
) -> DataFrame:
    """Compute the count ``n`` and proportion ``prop`` of each variable's levels per cluster.

    Nulls are excluded. Levels that do not occur in a cluster are reported as 0.
    """
    counts_df = checkpoint(
        level_counts(clustered_df, columns, [cluster_col]).where("level IS NOT NULL")
    )
    sizes_df = counts_df.groupBy("variable", cluster_col).agg(F.sum("n").alias("size"))
    counts_by_cluster = map_from_entries(collect_list(F.struct(cluster_col, "n")))
    levels_df = counts_df.groupBy("variable", "level").agg(
        counts_by_cluster.alias("by_cluster")
    )
    count_expr = f"coalesce(try_element_at(by_cluster, {quoted(cluster_col)}), 0L)"
    cluster_levels_df = lookup_join(levels_df, sizes_df, ["variable"])
    return cluster_levels_df.select(
        "variable",
        cluster_col,
        "level",
        *to_aliased_columns({"n": count_expr, "prop": f"{count_expr} / size"}),
    )


def level_shares(
    clustered_df: DataFrame, columns: Sequence[str], cluster_sizes: Mapping[int, int]
) -> DataFrame:
    """Compute level counts and proportions per cluster from known ``cluster_sizes``.

    Unlike ``cluster_level_proportions``, null is treated as a level. Empty clusters are included
    with null proportions.
    """
    counts_by_cluster = map_from_entries(collect_list(F.struct(CLUSTER, "n"))).alias(
        "by_cluster"
    )
    levels_df = (
        level_counts(clustered_df, columns, [CLUSTER])
        .groupBy("variable", "level")
        .agg(counts_by_cluster)
    )
    cluster_levels_df = levels_df.selectExpr(
        "*", f"explode({literal(cluster_sizes)}) AS ({CLUSTER}, size)"
    )
    count_expr = f"coalesce(try_element_at(by_cluster, {CLUSTER}), 0L)"
    metrics = {"n": count_expr, "prop": f"try_divide({count_expr}, size)"}
    return cluster_levels_df.select(
        "variable", CLUSTER, "level", *to_aliased_columns(metrics)
    )


def top_levels(proportions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each variable's top levels by maximum proportion in any cluster, with ``level_rank``."""
    max_proportions_df = proportions_df.groupBy("variable", "level").agg(
        F.max("prop").alias("peak")
    )
    rank = row_number().over(
        Window.partitionBy("variable").orderBy(desc("peak"), "level")
    )
    return max_proportions_df.withColumn("level_rank", rank).where(
        f"level_rank <= {top_n}"
    )


def filter_top_levels(proportions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Filter ``proportions_df`` to each variable's ``top_n`` levels, for use in bar charts."""
    top_levels_df = top_levels(proportions_df, top_n).drop("peak")
    lookup_df = broadcast(top_levels_df.toDF("_variable", "_level", "level_rank"))
    join_condition = expr("variable = _variable AND level <=> _level")
    return proportions_df.join(lookup_df, join_condition).drop("_variable", "_level")


def prevalence_by_group(
    df: DataFrame, group_col: str, flags: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``n_known``, ``n_yes`` and ``prevalence`` per group and binarized flag.

    Prevalence is the share of non-null values that equal 1.
    """
    metrics = array(
        struct(
            flag=literal(flag),
            n=count_where(),
            n_known=count_where(f"{quoted(flag)} IS NOT NULL"),
            n_yes=count_where(f"{quoted(flag)} = 1"),
        )
        for flag in flags
    )
    totals_df = (
        ensure_weights(df)
        .groupBy(group_col)
        .agg(*to_aliased_columns({"figures": metrics}))
    )
    unpivoted_df = totals_df.selectExpr(quoted(group_col), "inline(figures)")
    return unpivoted_df.withColumn("prevalence", expr("try_divide(n_yes, n_known)"))


def cluster_flag_prevalence(clustered_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute prevalence per cluster and flag, and its ``lift`` over the overall prevalence."""
    flag_window = Window.partitionBy("flag")
    overall_prevalence = try_divide(
        F.sum("n_yes").over(flag_window), F.sum("n_known").over(flag_window)
    )
    prevalence_df = prevalence_by_group(clustered_df, CLUSTER, flags).drop("n")
    return prevalence_df.withColumn(
        "lift", try_divide("prevalence", overall_prevalence)
    )


def cluster_distribution_by_group(clustered_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each cluster's ``n`` and ``share`` per group, and ``lift`` over its overall share."""
    counts_df = checkpoint(count_combinations(clustered_df, [group_col, CLUSTER], "n"))
    n_rows = counts_df.agg(F.sum("n")).first()[0]
    overall_shares_df = counts_df.groupBy(CLUSTER).agg(
        (F.sum("n") / n_rows).alias("overall")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(group_col))
    shares_df = counts_df.join(broadcast(overall_shares_df), CLUSTER).withColumn(
        "share", share
    )
    return shares_df.selectExpr(
        quoted(group_col), CLUSTER, "n", "share", "share / overall AS lift"
    )
