"""Numeric segmentation: clean, scale, select k by silhouette, fit k-means and profile clusters."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from cohortscope import registry
from cohortscope.errors import FitError, InputError
from cohortscope.operators.association import correlation_matrix
from cohortscope.operators.choose_k import (
    KMEANS_KS,
    SILHOUETTE_CURVE_SCHEMA,
    best_k_silhouette,
    kmeans_k_sweep,
)
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmeans import kmeans_fit
from cohortscope.operators.profiles import mean_agg_exprs
from cohortscope.operators.projection import AXES, fit_projection
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.sampling import (
    SampleSpec,
    is_sampled,
    fraction_for_target_size,
    sample_fraction,
)
from cohortscope.operators.scaling import (
    Feature,
    Standardizer,
    fit_standardizer,
    require_min_features,
)
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.operators.selection import (
    cohort_select,
    require_columns,
    select_columns,
)
from cohortscope.operators.statistics import column_diagnostics
from cohortscope.plans.cases import nullify_interval_outliers
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.plans.ingest import (
    build_file_status_report,
    to_header_names,
    load_raw_table,
)
from cohortscope.plans.stages import StageRunner, content_digest
from cohortscope.sources.delimited import ROW_ID, number_records
from cohortscope.sources.headers import csv_dialect_detect, has_any_column_expr
from cohortscope.sources.sinks import (
    read_csv,
    require_disjoint_dirs,
    write_csv,
    write_report,
    write_table,
)
from cohortscope.sources.text_files import DEFAULT_ENCODING
from cohortscope.workspace import checkpoint, run_concurrently

# Default samples for selecting k and for the scatter plot.
K_SAMPLE = SampleSpec(0.08, seed=777)
SCATTER_SAMPLE = SampleSpec(0.2, seed=7)


@dataclass(frozen=True)
class NumericSettings:
    """Configuration for a numeric segmentation run.

    ``mode`` is A1 for all cases or A2 for deceased cases, and ``spec`` defines the features. If
    set, ``k`` overrides the value selected from ``ks``. Selection runs on a sample, enlarged to
    about ``min_sample`` cases on small inputs. ``unreported`` lists features whose source columns
    are missing from the input.
    """

    mode: str = registry.ALL_CASES
    k: int | None = None
    spec: FeatureSpec = FeatureSpec()
    ks: Sequence[int] = KMEANS_KS
    k_sample: SampleSpec = K_SAMPLE
    min_sample: int = 1000
    scatter_sample: SampleSpec = SCATTER_SAMPLE
    unreported: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.mode not in registry.COHORT_FILTER_COLUMNS:
            raise InputError(
                f"mode must be one of {list(registry.COHORT_FILTER_COLUMNS)}: {self.mode}"
            )


@dataclass(frozen=True)
class NumericResult:
    """Result of a run. ``profile`` has one row per cluster and ``predictions`` one row per case.

    ``assignments`` is read back from the CSV export of the predictions.
    """

    k: int
    silhouettes: dict[int, float | None]
    model: NumericSegmenter
    profile: DataFrame
    predictions: DataFrame
    assignments: DataFrame


@dataclass(frozen=True)
class _PreparedData:
    """Inputs to the final fit. ``points`` holds ``cases`` collapsed to weighted rows and scaled."""

    cases: DataFrame
    points: DataFrame
    standardizer: Standardizer
    silhouettes: dict[int, float | None]


class NumericSegmentation:
    """Segments raw ``records``, identified by ``key``, persisting each stage to ``output_dir``.

    The records are parsed once. Output names are suffixed with the mode, so both modes can share
    a directory. With ``resume``, stages completed by an earlier run with the same records and
    settings are reused. ``k`` is excluded from that comparison, so you can call ``choose_k``,
    inspect the silhouette curve and resume with a different ``k``.

    Input changes are detected with a content hash, which catches both replaced files and changed
    filters. Pass a ``version``, such as a snapshot ID, to skip the scan that computes the hash.
    """

    def __init__(
        self,
        records: DataFrame,
        key: str,
        output_dir: str,
        settings: NumericSettings = NumericSettings(),
        resume: bool = False,
        version: str | None = None,
    ) -> None:
        require_columns(records, [key], "the records")
        self._spark = records.sparkSession
        self._records = records
        self._key = key
        self._settings = settings
        self._output_dir = output_dir
        self._identifiers = list(dict.fromkeys([key, "file_id", registry.CASE_ID]))
        self._measures = list(settings.spec.means.values())
        self._scaled = [feature.scaled for feature in settings.spec.features]
        input_df = select_columns(
            records, [*self._identifiers, *settings.spec.inputs], strict=False
        )
        payload = repr(
            [key, replace(settings, k=None), version or content_digest(input_df)]
        )
        fingerprint = hashlib.sha256(payload.encode()).hexdigest()
        self._stages = StageRunner(self._spark, output_dir, fingerprint, resume)

    def choose_k(self) -> int:
        """Run the stages through the silhouette sweep and return the k for the final fit."""
        best_k = best_k_silhouette(self._prepared.silhouettes)
        return self._settings.k or best_k

    def run(self) -> NumericResult:
        """Run all remaining stages and write the reports."""
        k, prepared = self.choose_k(), self._prepared
        model = self._fit(prepared, k)
        predictions = self._predict(prepared, model)
        summary = model.kmeans.summary(
            prepared.points, mean_agg_exprs(self._settings.spec.means)
        )
        profile = checkpoint(summary.where("n > 0"))
        assignments = self._report(prepared.points, profile, predictions)
        return NumericResult(
            k, prepared.silhouettes, model, profile, predictions, assignments
        )

    @cached_property
    def _prepared(self) -> _PreparedData:
        cases = self._clean()
        points = self._condense(cases)
        standardizer = self._fit_scaling(points)
        points = standardizer.transform(points)
        return _PreparedData(
            cases, points, standardizer, self._sweep(points.where("sampled"))
        )

    def _clean(self) -> DataFrame:
        filter_column = registry.COHORT_FILTER_COLUMNS[self._settings.mode]
        cohort = cohort_select(self._settings.spec.clean(self._records), filter_column)
        cohort = select_columns(
            cohort, [*self._identifiers, *self._measures], strict=False
        )
        path = self._stages.run(self._name("cases"), partial(write_table, cohort))
        return self._spark.read.schema(cohort.schema).parquet(path)

    def _condense(self, cases: DataFrame) -> DataFrame:
        """Collapse cases to weighted rows, grouping those sampled for k selection separately."""
        settings, n_cases = self._settings, cases.count()
        if not n_cases:
            raise FitError(f"cohort {settings.mode} has no cases")
        fraction = max(
            settings.k_sample.fraction,
            fraction_for_target_size(settings.min_sample, n_cases),
        )
        sampled = expr(is_sampled(self._key, fraction, settings.k_sample.seed))
        return collapse_to_weighted(
            cases.withColumn("sampled", sampled), [*self._measures, "sampled"]
        )

    def _fit_scaling(self, points: DataFrame) -> Standardizer:
        def write(path: str) -> None:
            standardizer = fit_standardizer(points, self._settings.spec.features)
            require_min_features(self._reported(standardizer))
            standardizer.save(self._spark, path)

        return Standardizer.load(
            self._spark, self._stages.run(self._name("preparation"), write)
        )

    def _sweep(self, sample: DataFrame) -> dict[int, float | None]:
        def write(path: str) -> None:
            sweep = kmeans_k_sweep(sample, self._scaled, self._settings.ks)
            write_report(sweep.curve(self._spark), path, "k")

        path = self._stages.run(self._name("silhouette_curve"), write)
        return dict(
            sorted(read_csv(self._spark, path, SILHOUETTE_CURVE_SCHEMA).collect())
        )

    def _fit(self, prepared: _PreparedData, k: int) -> NumericSegmenter:
        def write(path: str) -> None:
            kmeans = kmeans_fit(prepared.points, self._scaled, k)
            NumericSegmenter(prepared.standardizer, kmeans).save(self._spark, path)

        return NumericSegmenter.load(
            self._spark, self._stages.run(self._name("model"), write, k)
        )

    def _predict(self, prepared: _PreparedData, model: NumericSegmenter) -> DataFrame:
        def write(path: str) -> None:
            scaled_columns = [
                feature.scaled for feature in self._reported(model.standardizer)
            ]
            projection = fit_projection(prepared.points, scaled_columns)
            predictions = projection.transform(model.transform(prepared.cases))
            write_table(
                predictions.select(*prepared.cases.columns, CLUSTER, *AXES), path
            )

        return self._spark.read.parquet(
            self._stages.run(self._name("predictions"), write)
        )

    def _report(
        self, points: DataFrame, profile: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        """Write the reports, and export and return the cluster assignments of all cases."""

        def output_path(name: str) -> str:
            return f"{self._output_dir}/{self._name(name)}"

        spec = self._settings.spec
        features = nullify_interval_outliers(points)
        means = profile.select(CLUSTER, "n", *spec.means)
        centroids = profile.select(CLUSTER, *self._scaled)
        diagnostics = column_diagnostics(features, spec.columns)
        correlations = correlation_matrix(features, spec.columns)
        scatter_df = predictions.select(self._key, *AXES, CLUSTER)
        scatter_df = sample_fraction(
            scatter_df, self._key, *self._settings.scatter_sample
        )
        export_columns = [*self._identifiers[1:], *self._measures]
        assignments, *_ = run_concurrently(
            self._spark,
            lambda: export_predictions(
                predictions, self._key, output_path("assignments"), export_columns
            ),
            lambda: write_csv(scatter_df, output_path("scatter_sample")),
            lambda: write_report(means, output_path("profile"), desc("n"), CLUSTER),
            lambda: write_report(centroids, output_path("centres"), CLUSTER),
            lambda: write_report(diagnostics, output_path("diagnostics"), "feature"),
            lambda: write_report(
                correlations, output_path("correlations"), "feature_a", "feature_b"
            ),
        )
        return assignments

    def _reported(self, standardizer: Standardizer) -> list[Feature]:
        unreported = self._settings.unreported
        return [
            feature
            for feature in standardizer.usable
            if feature.column not in unreported
        ]

    def _name(self, base_name: str) -> str:
        return f"{base_name}_{self._settings.mode}"


def segment_numeric_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mode: str = registry.ALL_CASES,
    k: int | None = None,
    encoding: str = DEFAULT_ENCODING,
    spec: FeatureSpec = FeatureSpec(),
    ks: Sequence[int] = KMEANS_KS,
    k_fraction: float = K_SAMPLE.fraction,
) -> NumericResult:
    """Ingest a directory of delimited files into a raw Parquet table and segment the cases.

    Unless ``k`` is given, it is selected from ``ks`` on a ``k_fraction`` sample of the cases.
    Source record IDs may be missing or duplicated, so a generated row ID is used as the key.
    Scores do not count as usable features if no file has any flag column.
    """
    settings = NumericSettings(mode, k, spec, ks, SampleSpec(k_fraction, K_SAMPLE.seed))
    require_disjoint_dirs(spark, input_dir, output_dir)
    files = csv_dialect_detect(spark, input_dir, encoding)
    status_report = build_file_status_report(files, to_header_names(spec.inputs))
    flag_columns = sorted(set(registry.FLAGS).union(*spec.flags_by_score.values()))
    raw_df, _, all_flags_missing = run_concurrently(
        spark,
        lambda: load_raw_table(
            files, f"{output_dir}/raw_{mode}", spec.inputs, with_origin=True
        ),
        lambda: write_csv(status_report, f"{output_dir}/files_{mode}"),
        files.where(has_any_column_expr(to_header_names(flag_columns))).is_empty,
    )
    if all_flags_missing:
        settings = replace(settings, unreported=tuple(spec.flags_by_score))
    records = number_records(raw_df)
    run_id = uuid.uuid4().hex
    return NumericSegmentation(
        records, ROW_ID, output_dir, settings, version=run_id
    ).run()


def export_predictions(
    predictions: DataFrame,
    key: str,
    path: str,
    columns: Sequence[str] = registry.MEASURES,
) -> DataFrame:
    """Export each case's key, cluster and any available ``columns`` to CSV and read it back."""
    require_columns(predictions, [key, CLUSTER], "the predictions")
    export_df = select_columns(predictions, [key, CLUSTER, *columns], strict=False)
    write_csv(export_df, path)
    return read_csv(export_df.sparkSession, path, export_df.schema)
