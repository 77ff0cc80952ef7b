"""Batch scoring of new input files with previously saved models."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import InputError
from cohortscope.functions.sql import array, to_aliased_columns
from cohortscope.operators.cleaning import Catalog, recode_categories
from cohortscope.operators.condense import collapse_to_weighted, count_combinations
from cohortscope.operators.kmeans import kmeans_refine
from cohortscope.operators.kmodes import KModesModel, kmodes_refine
from cohortscope.operators.prototypes import CLUSTER, PrototypeModel
from cohortscope.operators.scaling import fit_standardizer
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.plans.cases import clean_cases, rejected_cases
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.plans.ingest import (
    RAW_COLUMNS,
    EXPECTED_HEADERS,
    build_file_status_report,
    scan_case_files,
)
from cohortscope.plans.mixed import labelled_cases
from cohortscope.registry import (
    CASE_ID,
    CATEGORIES,
    FEATURE_COLUMNS,
    FEATURES,
    MEASURES,
)
from cohortscope.sources.headers import csv_dialect_detect, usable_files
from cohortscope.sources.sinks import require_disjoint_dirs, write_csv, write_table
from cohortscope.sources.tables import Tables
from cohortscope.sources.text_files import DEFAULT_ENCODING
from cohortscope.stored_model import StoredModel
from cohortscope.workspace import run_concurrently, stage


@dataclass(frozen=True)
class SegmentModels(StoredModel):
    """Scoring artifacts: the scaler and centroids, the k-modes model and its label catalog."""

    numeric: NumericSegmenter
    categorical: KModesModel
    catalog: Catalog

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        numeric = NumericSegmenter.from_dict(fields["numeric"])
        return cls(
            numeric, KModesModel.from_dict(fields["categorical"]), fields["catalog"]
        )


def refine_preset_models(tables: Tables) -> SegmentModels:
    """Fit both models on the full registry, initialized from the preset centroids and modes."""
    records = tables.records()
    catalog = tables.catalog()

    def fit_numeric() -> NumericSegmenter:
        points = collapse_to_weighted(clean_cases(records), FEATURE_COLUMNS)
        scaler = fit_standardizer(points, FEATURES)
        return NumericSegmenter(
            scaler, kmeans_refine(scaler.transform(points), tables.centres())
        )

    def fit_categorical() -> KModesModel:
        recoded = recode_categories(
            count_combinations(records, CATEGORIES), CATEGORIES, catalog
        )
        return kmodes_refine(collapse_to_weighted(recoded, CATEGORIES), tables.modes())

    return SegmentModels(
        *run_concurrently(tables.spark, fit_numeric, fit_categorical), catalog
    )


def score_extracts(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Score the input cases with saved ``SegmentModels`` and return fit metrics per usable file.

    Clean cases are written to ``scored`` with both clusters and distances, and invalid cases to
    ``quarantine`` with their failed checks. ``files`` lists every file and marks unusable ones as
    rejected.
    """
    require_disjoint_dirs(spark, input_dir, output_dir)
    models = SegmentModels.load(spark, model_dir)
    files = csv_dialect_detect(spark, input_dir, encoding)
    valid_files = usable_files(files, EXPECTED_HEADERS)
    variables = models.categorical.columns
    records = stage(
        scan_case_files(valid_files, list(dict.fromkeys([*RAW_COLUMNS, *variables])))
    )
    cases = labelled_cases(records, models.catalog, FeatureSpec(), variables)
    cases = models.numeric.transform(cases, "numeric_cluster")
    cases = models.categorical.transform(cases, "categorical_cluster")
    prediction_columns = [
        "numeric_cluster",
        "sq_dist",
        "categorical_cluster",
        "mismatches",
    ]
    cases = cases.select("file_id", CASE_ID, *MEASURES, *variables, *prediction_columns)
    scored, rejected, _ = run_concurrently(
        spark,
        lambda: write_table(cases, f"{output_dir}/scored"),
        lambda: write_table(
            rejected_cases(records, "file_id"), f"{output_dir}/quarantine"
        ),
        lambda: write_csv(build_file_status_report(files), f"{output_dir}/files"),
    )

    def cluster_sizes_expr(column: str, model: PrototypeModel) -> str:
        return array(
            f"count_if({column} = {cluster_id})" for cluster_id in model.clusters
        )

    agg_exprs = {
        "n_scored": "count(sq_dist)",
        "n_rejected": "count(bad_age)",
        "numeric_sizes": cluster_sizes_expr("numeric_cluster", models.numeric.kmeans),
        "categorical_sizes": cluster_sizes_expr(
            "categorical_cluster", models.categorical
        ),
        "mean_sq_dist": "avg(sq_dist)",
        "mean_mismatches": "avg(mismatches)",
    }
    combined = scored.select("file_id", *prediction_columns)
    for df in (
        rejected.select("file_id", "bad_age"),
        valid_files.extracts.select("file_id"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("file_id").agg(*to_aliased_columns(agg_exprs))


def score_case_files(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    encoding: str = DEFAULT_ENCODING,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Write and return the clean input cases with their numeric segments, in a single pass.

    The saved medians, scaling and centroids are applied without refitting, so cluster IDs match
    those of the training run. ``spec`` must be the one used for training.
    """
    require_disjoint_dirs(spark, input_dir, output_dir)
    model = NumericSegmenter.load(spark, model_dir)
    files = usable_files(
        csv_dialect_detect(spark, input_dir, encoding), EXPECTED_HEADERS
    )
    if spec.features != model.standardizer.features:
        fitted_features = ", ".join(
            feature.column for feature in model.standardizer.features
        )
        raise InputError(f"the model was fitted on other features: {fitted_features}")
    predictions = model.transform(
        spec.clean(scan_case_files(files, [CASE_ID, *spec.inputs]))
    )
    scored = predictions.select(
        "file_id", CASE_ID, *spec.means.values(), CLUSTER, "sq_dist"
    )
    return write_table(scored, f"{output_dir}/scored")
