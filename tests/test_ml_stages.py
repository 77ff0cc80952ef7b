"""Tests for the custom MLlib pipeline stages."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans

from cohortscope.ml import KModes, MedianScaler
from cohortscope.small_tables import create_local_df
from tests.support import column


def test_custom_stages_fit_save_and_load_in_mllib_pipeline(spark, tmp_path):
    rows = [
        (1.0, 1, "a"),
        (None, 2, "a"),
        (2.0, None, "a"),
        (50.0, 60, None),
        (51.0, 61, None),
    ]
    df = create_local_df(spark, rows, "x double, y int, kind string")
    stages = [
        MedianScaler(inputCols=["x", "y"], outputCol="features"),
        KMeans(k=2, seed=1, predictionCol="numeric"),
        KModes(inputCols=["kind", "numeric"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert scored_df.columns == [
        *df.columns,
        "features",
        "numeric",
        "prediction",
        "mismatches",
    ]
    assert column(scored_df, "prediction") == [0, 0, 0, 1, 1]
    assert scored_df.collect() == model.transform(df).collect()


def test_fit_accepts_param_overrides(spark):
    df = create_local_df(spark, [("a",), ("b",), ("c",)], "kind string")
    estimator = KModes(inputCols=["kind"], outputCol="segment")
    scored_df = estimator.fit(df, {estimator.k: 3}).transform(df)
    assert sorted(column(scored_df, "segment")) == [0, 1, 2]
