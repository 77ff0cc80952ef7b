"""Reports on the categorical variables and the segments defined by the six preset modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortscope import registry
from cohortscope.functions.aggregates import count_where
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators import association, kmodes, profiles, validation
from cohortscope.operators.cleaning import recode_categories
from cohortscope.operators.condense import (
    collapse_to_weighted,
    count_combinations,
    ensure_weights,
)
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.plans import associations, categorical
from cohortscope.plans.cases import clean_cases
from cohortscope.queries.inputs import load_label_patterns, build_preset_segmenter
from cohortscope.registry import CASE_ID, CATEGORIES, CODED_COLUMNS, COMORBIDITY_FLAGS
from cohortscope.sources.sinks import write_csv, write_report
from cohortscope.sources.tables import Tables
from cohortscope.workspace import checkpoint, new_folder

CHART_VARIABLES = (*CATEGORIES, registry.SECTOR, registry.STATE, registry.MUNICIPALITY)


def kmodes_assign(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each record's labels with its nearest mode and mismatch count."""
    tables = Tables(spark, tables_dir)
    assignments = _with_segments(tables, tables.records().select(CASE_ID, *CATEGORIES))
    write_csv(assignments, f"{output_dir or new_folder(spark, 'export')}/assignments")
    return assignments


def kmodes_modes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each segment's observed mode: the most frequent label per variable."""
    tables = Tables(spark, tables_dir)
    assignments = tables.modes().transform(load_label_patterns(tables))
    modes = checkpoint(kmodes.kmodes_modes(assignments, CATEGORIES))
    write_report(modes, f"{output_dir or new_folder(spark, 'modes')}/modes", CLUSTER)
    return modes


def kmodes_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the record count and dissimilarity cost of each cluster."""
    tables = Tables(spark, tables_dir)
    return kmodes.kmodes_cost(load_label_patterns(tables), tables.modes())


def kmodes_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each segment's silhouette score, which, unlike cost, measures cluster separation."""
    tables = Tables(spark, tables_dir)
    assignments = tables.modes().transform(load_label_patterns(tables))
    return validation.matching_silhouette(assignments, CATEGORIES)


def cluster_level_proportions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute label proportions within each segment and write one report per variable."""
    tables = Tables(spark, tables_dir)
    assignments = tables.modes().transform(load_label_patterns(tables))
    shares = profiles.cluster_level_proportions(assignments, CATEGORIES)
    output_dir = output_dir or new_folder(spark, "shares")
    categorical.write_level_shares(shares, f"{output_dir}/level_shares")
    return shares


def top_level_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-segment proportions of each raw variable's top ten levels, for bar charts."""
    tables = Tables(spark, tables_dir)
    assignments = _raw_with_segments(tables, tables.records())
    top_levels = profiles.filter_top_levels(
        profiles.cluster_level_proportions(assignments, CHART_VARIABLES)
    )
    return top_levels.select("variable", "level", "level_rank", CLUSTER, "prop")


def categorical_segment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mortality and the mean age, intervals and scores of each segment's clean cases."""
    tables = Tables(spark, tables_dir)
    cases = clean_cases(_raw_with_segments(tables, tables.records()))
    deceased_count_expr = count_where(f"{registry.DEATH} IS NOT NULL")
    agg_exprs = {
        "n": count_where(),
        "n_deceased": deceased_count_expr,
        "deceased_share": f"{deceased_count_expr} / {count_where()}",
        **profiles.mean_agg_exprs(registry.PROFILE_MEANS),
    }
    return ensure_weights(cases).groupBy(CLUSTER).agg(*to_aliased_columns(agg_exprs))


def segment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate numeric and categorical segments and measure association with Cramér's V."""
    tables = Tables(spark, tables_dir)
    columns = numeric_column, categorical_column = (
        "numeric_cluster",
        "categorical_cluster",
    )
    cases = clean_cases(_raw_with_segments(tables, tables.records()))
    cases = cases.withColumnRenamed(CLUSTER, categorical_column)
    points = collapse_to_weighted(
        cases, [*registry.FEATURE_COLUMNS, categorical_column]
    )
    crosstab = collapse_to_weighted(
        build_preset_segmenter(tables, points).transform(points, numeric_column),
        columns,
    )
    stats = association.cramers_v_matrix(crosstab, columns).first()
    return profiles.cluster_level_proportions(
        crosstab, [categorical_column], numeric_column
    ).select(
        numeric_column,
        col("level").cast("int").alias(categorical_column),
        "n",
        "prop",
        lit(stats and stats.cramers_v).cast("double").alias("cramers_v"),
    )


def cramers_v_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairwise Cramér's V for sex and the twelve flags."""
    patterns = load_label_patterns(Tables(spark, tables_dir), CODED_COLUMNS)
    return association.cramers_v_matrix(patterns, CODED_COLUMNS)


def prevalence_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the prevalence of each comorbidity by sex, excluding unknown flag values."""
    tables = Tables(spark, tables_dir)
    raw_counts = count_combinations(
        tables.records(), [registry.SEX, *COMORBIDITY_FLAGS]
    )
    return associations.prevalence_by_sex(
        raw_counts, tables.catalog(), COMORBIDITY_FLAGS
    )


def _with_segments(tables: Tables, records: DataFrame) -> DataFrame:
    return tables.modes().transform(
        recode_categories(records, CATEGORIES, tables.catalog())
    )


def _raw_with_segments(tables: Tables, records: DataFrame) -> DataFrame:
    """Assign segments using the recoded labels, but keep the raw category values in the output."""
    with_raw = records.selectExpr("*", f"struct({', '.join(CATEGORIES)}) AS as_written")
    other_columns = records.drop(*CATEGORIES).columns
    return _with_segments(tables, with_raw).select(
        *other_columns, "as_written.*", CLUSTER
    )
