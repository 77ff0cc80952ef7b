"""Queries that fit k-means models on the registry and select the number of clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cohortscope.operators import choose_k, kmeans, validation
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmeans_by_group import kmeans_by_group
from cohortscope.operators.profiles import mean_agg_exprs
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.sampling import SampleSpec, is_sampled
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.operators.silhouette import score_models
from cohortscope.plans.cases import clean_cases
from cohortscope.plans.numeric import K_SAMPLE
from cohortscope.queries.inputs import (
    load_case_points,
    distinct_clean_updates,
    standardize_points,
    fit_case_standardizer,
)
from cohortscope.registry import (
    CASE_ID,
    FEATURE_COLUMNS,
    MEASURES,
    PROFILE_MEANS,
    SCALED_COLUMNS,
    STATE,
)
from cohortscope.small_tables import create_local_df
from cohortscope.sources.sinks import write_report
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder

NUM_SEGMENTS = 2
FIRST_HALF = SampleSpec(0.5, seed=1)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit two clusters on all clean cases and return their sizes, centroids and profiles."""
    points = standardize_points(load_case_points(Tables(spark, tables_dir), MEASURES))
    model = kmeans.kmeans_fit(points, SCALED_COLUMNS, NUM_SEGMENTS)
    summary = model.summary(points, mean_agg_exprs(PROFILE_MEANS))
    return summary.select(CLUSTER, "n", "cost", *SCALED_COLUMNS, *PROFILE_MEANS)


def kmeans_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run k-means initialized from the four preset centroids, preserving cluster IDs."""
    tables = Tables(spark, tables_dir)
    points = standardize_points(load_case_points(tables))
    model = kmeans.kmeans_refine(points, tables.centres())
    return model.summary(points).withColumn("rounds", lit(model.iterations))


def kmeans_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit two clusters per state, using registry-wide scaling so centroids are comparable."""
    points = standardize_points(
        load_case_points(Tables(spark, tables_dir), [STATE, *FEATURE_COLUMNS])
    )
    return kmeans_by_group(points, STATE, SCALED_COLUMNS, NUM_SEGMENTS)


def best_k_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each preset centroid set on all cases and flag the highest silhouette score."""
    tables = Tables(spark, tables_dir)
    scores = score_models(
        standardize_points(load_case_points(tables)), tables.centre_sets()
    )
    best_k = choose_k.best_k_silhouette(
        {k: score.silhouette for k, score in scores.items()}
    )
    rows = [
        (k, len(score.used.clusters), score.cost, score.silhouette, k == best_k)
        for k, score in scores.items()
    ]
    schema = "k int, n_used int, cost double, silhouette double, chosen boolean"
    return create_local_df(spark, rows, schema)


def kmeans_k_sweep(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k = 2 to 10 on the 8% sample, write the silhouette curve and flag the best k.

    A k that fails to fit yields a single row with a null centroid.
    """
    points = _points_with_sample_flag(Tables(spark, tables_dir), K_SAMPLE)
    sweep = choose_k.kmeans_k_sweep(points.where("sampled"), SCALED_COLUMNS)
    best_k = choose_k.best_k_silhouette(sweep.silhouettes)
    output_dir = output_dir or new_folder(spark, "sweep")
    write_report(sweep.curve(spark), f"{output_dir}/silhouette_curve", "k")

    null_centroids = [(None, [None] * len(SCALED_COLUMNS))]
    rows = [
        (k, cluster, *centroid, silhouette, k == best_k)
        for k, silhouette in sweep.silhouettes.items()
        for cluster, centroid in (
            sweep.models[k].numbered() if k in sweep.models else null_centroids
        )
    ]
    centroid_schema = ", ".join(f"{column} double" for column in SCALED_COLUMNS)
    schema = (
        f"k int, {CLUSTER} int, {centroid_schema}, silhouette double, chosen boolean"
    )
    return create_local_df(spark, rows, schema)


def kmeans_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure split-half cluster stability (adjusted Rand index) for k = 2 to 10."""
    points = _points_with_sample_flag(Tables(spark, tables_dir), FIRST_HALF)
    ari_by_k = validation.kmeans_stability(points, SCALED_COLUMNS, "sampled")
    return create_local_df(spark, ari_by_k.items(), "k int, adjusted_rand_index double")


def kmeans_model_save_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the standardizer and centroids as one model, reload it and score the update feed."""
    tables = Tables(spark, tables_dir)
    points = load_case_points(tables)
    standardizer = fit_case_standardizer(points)
    kmeans_model = kmeans.kmeans_fit(
        standardizer.transform(points), SCALED_COLUMNS, NUM_SEGMENTS
    )
    model_dir = f"{output_dir or new_folder(spark, 'kmeans')}/model"
    NumericSegmenter(standardizer, kmeans_model).save(spark, model_dir)

    model = NumericSegmenter.load(spark, model_dir)
    train_summary, update_summary = (
        model.kmeans.summary(model.standardizer.transform(df))
        for df in (points, distinct_clean_updates(tables))
    )
    return train_summary.selectExpr(CLUSTER, *SCALED_COLUMNS, "n AS n_fitted").join(
        update_summary.selectExpr(CLUSTER, "n AS n_scored", "cost AS cost_scored"),
        CLUSTER,
    )


def _points_with_sample_flag(tables: Tables, sample: SampleSpec) -> DataFrame:
    """Return all clean cases as weighted, scaled points; ``sampled`` flags those in ``sample``."""
    in_sample = expr(is_sampled(CASE_ID, *sample))
    cases = clean_cases(tables.records()).withColumn("sampled", in_sample)
    return standardize_points(
        collapse_to_weighted(cases, [*FEATURE_COLUMNS, "sampled"])
    )
