"""End-to-end segmentation jobs, from raw input to persisted results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortscope import registry
from cohortscope.functions.sql import literal
from cohortscope.operators.projection import AXES
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.plans.associations import report_file_associations
from cohortscope.plans.categorical import (
    CategoricalResult,
    segment_categorical_files,
    segment_categorical_records,
)
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.plans.mixed import segment_mixed
from cohortscope.plans.numeric import NumericSegmentation, segment_numeric_files
from cohortscope.plans.scoring import refine_preset_models, score_extracts
from cohortscope.queries.inputs import restore_extracts
from cohortscope.registry import CASE_ID, SEX
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder

# Alternatives to the default numeric features and categorical variables.
_GROUPS = {
    "score_metabolico": ("diabetes", "hipertension", "obesidad"),
    "score_respiratorio": ("epoc", "asma", "tabaquismo"),
}
CONDITION_GROUPS = FeatureSpec(
    (registry.AGE, registry.ADMISSION_DELAY, "score_gravedad", *_GROUPS), _GROUPS
)
CARE_VARIABLES = (*registry.CATEGORIES, "asma", "tipo_paciente", registry.SECTOR)


def numeric_segmentation_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment all cases in the input files by age, admission delay and scores."""
    return _run_numeric_job(spark, tables_dir, output_dir, registry.ALL_CASES)


def deceased_segmentation_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the deceased cases in the input files, computing all statistics on that cohort."""
    return _run_numeric_job(spark, tables_dir, output_dir, registry.DECEASED)


def numeric_segmentation_resume(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the registry in two runs: the first selects k and the second resumes from there."""
    records_df = Tables(spark, tables_dir).records()
    output_dir = output_dir or new_folder(spark, "numeric")
    NumericSegmentation(records_df, CASE_ID, output_dir, resume=True).choose_k()
    result = NumericSegmentation(records_df, CASE_ID, output_dir, resume=True).run()
    return result.predictions.select(CASE_ID, CLUSTER, *AXES)


def categorical_segmentation_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the comma-separated files on their raw codes, taking the k of lowest cost."""
    input_dir = restore_extracts(Tables(spark, tables_dir))
    output_dir = output_dir or new_folder(spark, "categorical")
    return _modes_with_cost_curve(
        segment_categorical_files(spark, input_dir, output_dir)
    )


def categorical_segmentation_all_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the full registry on catalog labels, selecting k by the elbow method."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "categorical")
    result = segment_categorical_records(tables.records(), tables.catalog(), output_dir)
    return _modes_with_cost_curve(result)


def numeric_segmentation_by_spec(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the input files with separate scores for metabolic and respiratory conditions.

    Selects k from 3 to 6 without sampling. Returns each exported case with k and silhouette scores.
    """
    input_dir = restore_extracts(Tables(spark, tables_dir))
    output_dir = output_dir or new_folder(spark, "numeric")
    result = segment_numeric_files(
        spark,
        input_dir,
        output_dir,
        spec=CONDITION_GROUPS,
        ks=range(3, 7),
        k_fraction=1.0,
    )
    curve_expr = _score_curve_expr("silhouettes", result.silhouettes, "double")
    return result.assignments.selectExpr(
        "file_id",
        CASE_ID,
        *CONDITION_GROUPS.columns,
        CLUSTER,
        f"{result.k} AS k",
        curve_expr,
    )


def categorical_segmentation_by_spec(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment all cases in the input files on conditions and care type, with k from 3 to 8.

    Returns each level's proportion within each segment, and whether it is the segment's mode.
    """
    result = segment_categorical_files(
        spark,
        restore_extracts(Tables(spark, tables_dir)),
        output_dir or new_folder(spark, "categorical"),
        sample_size=None,
        variables=CARE_VARIABLES,
        ks=range(3, 9),
        any_delimiter=True,
    )
    modes = [
        dict(zip(CARE_VARIABLES, mode, strict=True)) for mode in result.model.prototypes
    ]
    return result.shares.selectExpr(
        CLUSTER,
        "variable",
        "level",
        f"level <=> {literal(modes)}[{CLUSTER}][variable] AS is_mode",
        "n",
        "prop",
        f"{result.k} AS k",
        _score_curve_expr("costs", result.sweep.costs, "bigint"),
    )


def mixed_segmentation_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the registry on four numeric and four categorical features, with k at the elbow."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "mixed")
    result = segment_mixed(tables.records(), tables.catalog(), output_dir)
    prototype_columns = result.model.prototypes.columns
    curve_expr = _score_curve_expr("costs", result.costs, "double")
    return result.segments.selectExpr(
        CLUSTER, f"{result.k} AS k", "n", "cost", *prototype_columns, curve_expr
    )


def extract_association_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the Cramer's V and prevalence-by-sex reports for the input files as one table."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "associations")
    result = report_file_associations(
        spark, restore_extracts(tables), output_dir, tables.catalog()
    )
    cramers_v_df = result.cramers_v.selectExpr(
        "'cramers_v'", "variable_a", "variable_b", "n", "cramers_v"
    )
    prevalence_df = result.prevalence.selectExpr(
        "'prevalence'", SEX, "flag", "n_known", "prevalence"
    )
    return cramers_v_df.union(prevalence_df).toDF(
        "report", "item_a", "item_b", "n", "value"
    )


def extract_scoring_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refine both preset models on the registry, save them and evaluate them on each input file."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_folder(spark, "scoring")
    refine_preset_models(tables).save(spark, f"{output_dir}/models")
    return score_extracts(
        spark, f"{output_dir}/models", restore_extracts(tables), output_dir
    )


def _score_curve_expr(
    alias: str, scores: Mapping[int, float | None], element_type: str
) -> str:
    return f"cast({literal(scores.values())} AS array<{element_type}>) AS {alias}"


def _run_numeric_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None, cohort: str
) -> DataFrame:
    input_dir = restore_extracts(Tables(spark, tables_dir))
    output_dir = output_dir or new_folder(spark, "numeric")
    result = segment_numeric_files(spark, input_dir, output_dir, cohort)
    return result.profile.selectExpr(
        CLUSTER,
        f"{result.k} AS k",
        "n",
        *registry.PROFILE_MEANS,
        *registry.SCALED_COLUMNS,
        _score_curve_expr("silhouettes", result.silhouettes, "double"),
    )


def _modes_with_cost_curve(result: CategoricalResult) -> DataFrame:
    return result.segments.selectExpr(
        CLUSTER,
        f"{result.k} AS k",
        *registry.CATEGORIES,
        "n",
        "cost",
        _score_curve_expr("costs", result.sweep.costs, "bigint"),
    )
