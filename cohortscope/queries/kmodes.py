"""Queries that fit k-modes models and select the number of clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cohortscope import registry
from cohortscope.functions.sql import to_column_map
from cohortscope.operators import choose_k, kmodes
from cohortscope.operators.cleaning import cast_columns, recode_categories
from cohortscope.operators.condense import collapse_to_weighted, count_combinations
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.plans.categorical import write_k_summary
from cohortscope.queries.inputs import load_label_patterns
from cohortscope.registry import CASE_ID, CATEGORIES, CODED_COLUMNS, UPDATE_ID
from cohortscope.small_tables import create_local_df
from cohortscope.sources.sinks import write_report
from cohortscope.sources.tables import CATEGORICAL_SEGMENTS, Tables
from cohortscope.workspace import new_folder

WIDE_VARIABLES = (*CODED_COLUMNS, registry.SECTOR, registry.MUNICIPALITY)
ORDER_VARIABLES = ("o_orderstatus", "o_orderpriority", "c_mktsegment", "n_regionkey")


def kmodes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all records into six segments by sex and three conditions."""
    patterns = load_label_patterns(Tables(spark, tables_dir))
    return kmodes.kmodes_fit(patterns, CATEGORIES, CATEGORICAL_SEGMENTS).summary(
        patterns
    )


def kmodes_fit_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit six clusters on fifteen features, whose combinations do not fit on a single machine."""
    tables = Tables(spark, tables_dir)
    recoded = recode_categories(tables.records(), CODED_COLUMNS, tables.catalog())
    patterns = collapse_to_weighted(recoded, WIDE_VARIABLES)
    return kmodes.kmodes_fit(patterns, WIDE_VARIABLES, CATEGORICAL_SEGMENTS).summary(
        patterns
    )


def kmodes_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run k-modes initialized from the six preset modes, preserving cluster IDs."""
    tables = Tables(spark, tables_dir)
    patterns = load_label_patterns(tables)
    model = kmodes.kmodes_refine(patterns, tables.modes())
    return model.summary(patterns).withColumn("rounds", lit(model.iterations))


def kmodes_k_sweep(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k = 2 to 12 on all records, write the cost curve and return the modes for each k."""
    sweep = choose_k.kmodes_k_sweep(
        load_label_patterns(Tables(spark, tables_dir)), CATEGORIES
    )
    write_report(
        sweep.curve(spark), f"{output_dir or new_folder(spark, 'sweep')}/costs", "k"
    )
    rows = [
        (
            k,
            cluster,
            *mode,
            sweep.sizes[k][cluster],
            sweep.costs[k],
            sweep.mean_mismatch(k),
        )
        for k, model in sweep.models.items()
        for cluster, mode in model.numbered()
    ]
    mode_schema = ", ".join(f"{column} string" for column in CATEGORIES)
    metrics_schema = "n bigint, cost bigint, avg_dissim_per_feature double"
    return create_local_df(
        spark, rows, f"k int, {CLUSTER} int, {mode_schema}, {metrics_schema}"
    )


def best_k_cost(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each preset mode set on all records and flag the minimum cost and the elbow."""
    tables = Tables(spark, tables_dir)
    sweep = choose_k.evaluate_kmodes_models(
        load_label_patterns(tables), tables.mode_sets()
    )
    min_cost_k, elbow_k = (
        choose_k.best_k_cost(sweep.costs, rule) for rule in ("min", "elbow")
    )
    write_k_summary(
        spark, sweep, min_cost_k, f"{output_dir or new_folder(spark, 'costs')}/summary"
    )
    flag_exprs = {"is_min": f"k = {min_cost_k}", "is_elbow": f"k = {elbow_k}"}
    return sweep.curve(spark).withColumns(to_column_map(flag_exprs))


def kmodes_model_save_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the refined k-modes model, reload it and score each message in the update feed."""
    tables = Tables(spark, tables_dir)
    model_dir = f"{output_dir or new_folder(spark, 'kmodes')}/model"
    kmodes.kmodes_refine(load_label_patterns(tables), tables.modes()).save(
        spark, model_dir
    )

    recoded = recode_categories(tables.updates(), CATEGORIES, tables.catalog())
    predictions = kmodes.KModesModel.load(spark, model_dir).transform(recoded)
    return predictions.select(UPDATE_ID, CASE_ID, CLUSTER, "mismatches").distinct()


def order_kmodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit six clusters on sales orders by status, priority, market segment and region.

    Orders are pre-aggregated per customer so that high-volume customers do not skew the join.
    """
    tables = Tables(spark, tables_dir)
    orders = count_combinations(
        tables.read("orders"), ["o_custkey", "o_orderstatus", "o_orderpriority"]
    )
    orders = orders.join(tables.read("customer"), expr("o_custkey = c_custkey"), "left")
    orders = count_combinations(
        orders, ["o_orderstatus", "o_orderpriority", "c_mktsegment", "c_nationkey"]
    )
    orders = orders.join(
        tables.read("nation"), expr("c_nationkey = n_nationkey"), "left"
    )
    patterns = collapse_to_weighted(orders, ORDER_VARIABLES)
    model = kmodes.kmodes_fit(patterns, ORDER_VARIABLES, CATEGORICAL_SEGMENTS)
    return cast_columns(model.summary(patterns), ["n_regionkey"], "int")
