"""Reports on the numeric segments defined by the four preset centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, trunc

from cohortscope import registry
from cohortscope.operators import kmeans, profiles, silhouette
from cohortscope.operators.condense import collapse_to_weighted, count_combinations
from cohortscope.operators.projection import AXES, fit_projection
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.sampling import sample_fraction
from cohortscope.operators.selection import cohort_select
from cohortscope.plans import updates
from cohortscope.plans.cases import clean_cases
from cohortscope.plans.numeric import SCATTER_SAMPLE, export_predictions
from cohortscope.queries.inputs import (
    load_case_points,
    load_cases_and_points,
    assign_preset_segments,
    build_preset_segmenter,
)
from cohortscope.registry import (
    CASE_ID,
    FEATURE_COLUMNS,
    MEASURES,
    MUNICIPALITY,
    SCALED_COLUMNS,
)
from cohortscope.sources.sinks import write_report
from cohortscope.sources.tables import Tables
from cohortscope.workspace import checkpoint, new_folder

GRID_CELL_SIZE = 0.25


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each clean case to its nearest centroid and include the squared distance."""
    tables = Tables(spark, tables_dir)
    cases, points = load_cases_and_points(tables)
    return (
        build_preset_segmenter(tables, points)
        .transform(cases)
        .select(CASE_ID, CLUSTER, "sq_dist")
    )


def numeric_prediction_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each clean case with its segment and unimputed values, then read the export back."""
    tables = Tables(spark, tables_dir)
    cases, points = load_cases_and_points(tables, MEASURES)
    path = f"{output_dir or new_folder(spark, 'export')}/predictions"
    return export_predictions(
        build_preset_segmenter(tables, points).transform(cases), CASE_ID, path
    )


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each segment's centroid from its assigned cases, in standardized units."""
    tables = Tables(spark, tables_dir)
    return kmeans.kmeans_centroids(
        assign_preset_segments(tables, load_case_points(tables)), SCALED_COLUMNS
    )


def silhouette_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each segment over all cases."""
    tables = Tables(spark, tables_dir)
    assigned = assign_preset_segments(tables, load_case_points(tables))
    return silhouette.silhouette_by_cluster(assigned, SCALED_COLUMNS)


def cluster_profile_numeric(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each segment's size and mean age, intervals and scores, largest segment first."""
    return _cohort_profile(Tables(spark, tables_dir), registry.ALL_CASES, output_dir)


def deceased_cluster_profile(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deceased cohort's segment profile, imputing and scaling with its own statistics."""
    return _cohort_profile(Tables(spark, tables_dir), registry.DECEASED, output_dir)


def cluster_flag_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each flag's prevalence per segment and its lift relative to all cases."""
    tables = Tables(spark, tables_dir)
    points = load_case_points(tables, [*FEATURE_COLUMNS, *registry.FLAGS])
    return profiles.cluster_flag_prevalence(
        assign_preset_segments(tables, points), registry.FLAGS
    )


def segment_mix_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the segment distribution per municipality and its lift relative to the registry."""
    tables = Tables(spark, tables_dir)
    cases, points = load_cases_and_points(tables, [MUNICIPALITY, *FEATURE_COLUMNS])
    return profiles.cluster_distribution_by_group(
        build_preset_segmenter(tables, points).transform(cases), MUNICIPALITY
    )


def segment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the segment distribution per admission month to track case mix drift."""
    tables = Tables(spark, tables_dir)
    cases = clean_cases(tables.records()).withColumn(
        "month", trunc(registry.ADMISSION, "month")
    )
    points = collapse_to_weighted(cases, ["month", *FEATURE_COLUMNS])
    return profiles.cluster_distribution_by_group(
        assign_preset_segments(tables, points), "month"
    )


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count segment transitions caused by corrections and new records in the update feed."""
    tables = Tables(spark, tables_dir)
    return updates.segment_migration(
        tables.records(), tables.updates(), tables.centres()
    )


def cluster_scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 20% sample of cases with their PCA coordinates and segments."""
    tables = Tables(spark, tables_dir)
    sample = clean_cases(sample_fraction(tables.records(), CASE_ID, *SCATTER_SAMPLE))
    return _assign_and_project(tables, load_case_points(tables), sample).select(
        CASE_ID, *AXES, CLUSTER
    )


def cluster_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cases per segment and PCA grid cell, for when even a sample is too large to plot."""
    tables = Tables(spark, tables_dir)
    points = load_case_points(tables)
    cells = {
        "cell_x": floor(col("pc1") / GRID_CELL_SIZE),
        "cell_y": floor(col("pc2") / GRID_CELL_SIZE),
    }
    return count_combinations(
        _assign_and_project(tables, points, points).withColumns(cells),
        [CLUSTER, *cells],
        "n",
    )


def _assign_and_project(
    tables: Tables, points: DataFrame, cases: DataFrame
) -> DataFrame:
    """Add segments and PCA coordinates to ``cases``, fitting scaling and PCA on all ``points``."""
    model = build_preset_segmenter(tables, points)
    projection = fit_projection(model.standardizer.transform(points), SCALED_COLUMNS)
    return projection.transform(model.transform(cases))


def _cohort_profile(tables: Tables, mode: str, output_dir: str | None) -> DataFrame:
    cohort = cohort_select(
        clean_cases(tables.records()), registry.COHORT_FILTER_COLUMNS[mode]
    )
    assigned = assign_preset_segments(tables, collapse_to_weighted(cohort, MEASURES))
    profile = profiles.cluster_profile_numeric(assigned, registry.PROFILE_MEANS)
    profile = checkpoint(profiles.rank_clusters_by_size(profile))
    output_dir = output_dir or new_folder(tables.spark, "profile")
    write_report(profile, f"{output_dir}/profile_{mode}", "size_rank")
    return profile
