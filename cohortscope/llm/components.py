"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.workspace import checkpoint


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest ID, ``root``.

    Root nodes are omitted. The number of iterations is logarithmic in the component size, and each
    is checkpointed. Salting spreads the neighbours of a high-degree node across tasks.
    """
    pairs_df = links_df.toDF("a", "b").where("a <> b")
    edges_df = checkpoint(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_large_star(checkpoint(_small_star(edges_df))).distinct())
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    status_df = endpoints_df.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1").alias("unsettled")
    )
    return not status_df.where("unsettled").count()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    salted_df = add_salt(edges_df, "root")
    min_roots_df = aggregate_salted(salted_df, ["node"], F.min("root").alias("lowest"))
    joined_df = join_salted_aggregates(salted_df, min_roots_df, ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each root with its smallest parent, if it has one."""
    salted_df = add_salt(edges_df, "node")
    root_salts_df = salted_df.selectExpr("root", "NULL AS above", "salt")
    parents_df = edges_df.selectExpr("node AS root", "root AS above", "NULL AS salt")
    min_parents_df = aggregate_salted(
        root_salts_df.union(parents_df), ["root"], F.min("above").alias("above")
    )
    joined_df = join_salted_aggregates(
        salted_df, min_parents_df.dropna(), ["root"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(above, root) AS root")
