"""Categorical segmentation: sweep k, fit k-modes on the chosen variables and profile clusters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators.choose_k import (
    KMODES_KS,
    CostRule,
    KModesSweep,
    best_k_cost,
    kmodes_k_sweep,
)
from cohortscope.operators.cleaning import Catalog, recode_listed
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmodes import KModesModel, kmodes_fit
from cohortscope.operators.profiles import filter_top_levels, level_shares
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.sampling import TARGET_SIZE, sample_weighted_rows
from cohortscope.operators.selection import select_columns
from cohortscope.plans.associations import write_associations
from cohortscope.plans.ingest import select_files_with_columns, scan_case_files
from cohortscope.registry import CASE_ID, CATEGORIES, FLAGS, SEX
from cohortscope.small_tables import create_local_df
from cohortscope.sources.headers import csv_dialect_detect
from cohortscope.sources.sinks import (
    require_disjoint_dirs,
    write_csv,
    write_report,
    write_partitioned_report,
)
from cohortscope.sources.text_files import DEFAULT_ENCODING
from cohortscope.workspace import checkpoint, run_concurrently, stage


@dataclass(frozen=True)
class CategoricalResult:
    """Segmentation results. ``segments`` holds each mode with its size and cost over all cases.

    ``shares`` holds the count and proportion of every level, including null, in every cluster.
    """

    k: int
    sweep: KModesSweep
    model: KModesModel
    segments: DataFrame
    shares: DataFrame


def segment_categorical_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int | None = None,
    encoding: str = DEFAULT_ENCODING,
    sample_size: int | None = TARGET_SIZE,
    variables: Sequence[str] = CATEGORIES,
    ks: Sequence[int] = KMODES_KS,
    any_delimiter: bool = False,
) -> CategoricalResult:
    """Segment cases by their raw codes, using the files that contain all ``variables``.

    Only comma-separated files are loaded unless ``any_delimiter`` is set. The model is fitted on
    about ``sample_size`` cases, or on all if that is None, and then labels every case. ``k``
    defaults to the value in ``ks`` with the lowest cost.
    """
    require_disjoint_dirs(spark, input_dir, output_dir)
    files = csv_dialect_detect(spark, input_dir, encoding)
    if not any_delimiter:
        files = files.where("delimiter = 'comma'")
    files = select_files_with_columns(
        files, variables, "file" if any_delimiter else "comma-separated file"
    )
    cases = stage(scan_case_files(files, (CASE_ID, *variables)))
    patterns = collapse_to_weighted(cases, variables)
    train_df = sample_weighted_rows(patterns, sample_size) if sample_size else patterns

    result = _fit(train_df, patterns, variables, ks, "min", k)
    labelled = result.model.transform(cases).select(*cases.columns, CLUSTER)
    run_concurrently(spark, *_build_export_tasks(result, labelled, output_dir))
    return result


def segment_categorical_records(
    records: DataFrame,
    catalog: Catalog,
    output_dir: str,
    k: int | None = None,
    variables: Sequence[str] = CATEGORIES,
    ks: Sequence[int] = KMODES_KS,
) -> CategoricalResult:
    """Map codes to catalog labels and segment all records without sampling.

    Variables missing from the catalog keep their raw codes. ``k`` defaults to the value in ``ks``
    at the elbow of the cost curve. Association reports are also written if the variables include
    sex and at least one flag.
    """
    cases = select_columns(records, [CASE_ID, *variables])
    raw_patterns = collapse_to_weighted(cases, variables)
    patterns = collapse_to_weighted(
        recode_listed(raw_patterns, variables, catalog), variables
    )

    result = _fit(patterns, patterns, variables, ks, "elbow", k)
    labelled = result.model.transform(recode_listed(cases, variables, catalog))
    export_tasks = _build_export_tasks(
        result, labelled.select(CASE_ID, CLUSTER), output_dir
    )
    if SEX in variables and set(variables) & set(FLAGS):
        export_tasks.append(
            lambda: write_associations(raw_patterns, catalog, variables, output_dir)
        )
    run_concurrently(records.sparkSession, *export_tasks)
    return result


def write_k_summary(spark: SparkSession, sweep: KModesSweep, k: int, path: str) -> None:
    """Write the selected k, the lowest cost in the sweep and the k at the cost curve's elbow."""
    row = (k, sweep.costs[best_k_cost(sweep.costs)], best_k_cost(sweep.costs, "elbow"))
    write_report(
        create_local_df(spark, [row], "k int, lowest_cost bigint, elbow_k int"),
        path,
        "k",
    )


def write_level_shares(proportions: DataFrame, path: str) -> None:
    """Write one CSV per variable. Null levels are empty fields, and empty strings are quoted."""
    write_partitioned_report(proportions, path, "variable", CLUSTER, "level")


def _fit(
    train_df: DataFrame,
    patterns: DataFrame,
    variables: Sequence[str],
    ks: Sequence[int],
    rule: CostRule,
    k: int | None,
) -> CategoricalResult:
    sweep = kmodes_k_sweep(train_df, variables, ks)
    k = k or best_k_cost(sweep.costs, rule)
    model = kmodes_fit(train_df, variables, k)
    segments = checkpoint(model.summary(patterns))
    sizes = dict(segments.select(CLUSTER, "n").collect())
    shares = checkpoint(level_shares(model.transform(patterns), variables, sizes))
    return CategoricalResult(k, sweep, model, segments, shares)


def _build_export_tasks(
    result: CategoricalResult, labelled: DataFrame, output_dir: str
) -> list[Callable[[], object]]:
    spark = labelled.sparkSession
    top_levels = filter_top_levels(result.shares)
    return [
        lambda: write_csv(labelled, f"{output_dir}/assignments"),
        lambda: write_level_shares(result.shares, f"{output_dir}/level_shares"),
        lambda: write_report(
            top_levels, f"{output_dir}/top_levels", "variable", "level_rank", CLUSTER
        ),
        lambda: write_report(result.sweep.curve(spark), f"{output_dir}/costs", "k"),
        lambda: write_report(result.segments, f"{output_dir}/modes", CLUSTER),
        lambda: write_k_summary(spark, result.sweep, result.k, f"{output_dir}/summary"),
        lambda: result.model.save(spark, f"{output_dir}/model"),
    ]
