"""Upsert new and corrected records from the update feed into the registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortscope import registry
from cohortscope.functions.aggregates import count_where
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmeans import KMeansModel
from cohortscope.operators.merge import get_latest_records, merge_latest
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.scaling import fit_standardizer
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.plans.cases import PASSES_CHECKS, parse_cases
from cohortscope.registry import CASE_ID, UPDATE_ORDER
from cohortscope.sources.sinks import require_stored_outside, write_table
from cohortscope.workspace import run_concurrently

IS_VALID = f"{CASE_ID} IS NOT NULL AND {registry.UPDATED_AT} IS NOT NULL"


def merge_case_updates(
    records: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the latest update for each case, then write and return the merged registry.

    Updates with a null case ID or update timestamp go to a quarantine table. The inputs are never
    modified, so an interrupted merge is safe to rerun. The result tracks which update each row
    came from and can be used as the input to later merges.
    """
    require_stored_outside(records, output_dir)
    require_stored_outside(updates, output_dir)
    valid_updates = updates.where(IS_VALID).drop(registry.RECEIVED_AT)
    merged, _ = run_concurrently(
        records.sparkSession,
        lambda: write_table(
            merge_latest(records, valid_updates, [CASE_ID], UPDATE_ORDER),
            f"{output_dir}/merged",
        ),
        lambda: write_table(
            updates.where(f"NOT ({IS_VALID})"), f"{output_dir}/quarantine"
        ),
    )
    return merged


def segment_migration(
    records: DataFrame, updates: DataFrame, kmeans: KMeansModel
) -> DataFrame:
    """Count cases by their cluster before and after the updates, using the pre-update scaling.

    The cluster is null if the case is absent or fails validation. Before the join, both sides are
    projected to their features and have one row per case.
    """
    features_expr = (
        f"IF({PASSES_CHECKS}, struct({', '.join(registry.FEATURE_COLUMNS)}), NULL)"
    )
    existing = parse_cases(records).selectExpr(CASE_ID, f"{features_expr} AS stored")
    incoming = parse_cases(updates.where(IS_VALID)).selectExpr(
        CASE_ID, *UPDATE_ORDER, f"{features_expr} AS edited", "true AS updated"
    )
    joined = existing.join(
        get_latest_records(incoming, [CASE_ID], UPDATE_ORDER), CASE_ID, "full"
    )
    transitions = collapse_to_weighted(joined, ["stored", "edited", "updated"])

    baseline = transitions.where("stored IS NOT NULL").select("*", "stored.*")
    model = NumericSegmenter(fit_standardizer(baseline, registry.FEATURES, 0), kmeans)
    transitions = _with_cluster(transitions, model, "stored", "from_cluster")
    transitions = _with_cluster(
        transitions, model, "IF(updated, edited, stored)", "to_cluster"
    )
    agg_exprs = {"n": count_where(), "n_updated": count_where("updated")}
    return transitions.groupBy("from_cluster", "to_cluster").agg(
        *to_aliased_columns(agg_exprs)
    )


def _with_cluster(
    df: DataFrame, model: NumericSegmenter, features_expr: str, alias: str
) -> DataFrame:
    """Add the predicted cluster for the struct ``features_expr``, or null if the struct is null."""
    flattened = df.selectExpr("*", f"{features_expr} AS features").select(
        "*", "features.*"
    )
    cluster = expr(f"nvl2(features, {CLUSTER}, NULL)")
    return model.transform(flattened).select(*df.columns, cluster.alias(alias))
