"""Mixed-type segmentation: cluster cases on both numeric and categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cohortscope.operators.choose_k import KMEANS_KS, SWEEP_SEED, best_k_cost
from cohortscope.operators.cleaning import Catalog, recode_listed
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmeans import MAX_ITER
from cohortscope.operators.kprototypes import KPrototypesModel, kprototypes_sweep
from cohortscope.operators.profiles import level_shares, mean_agg_exprs
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.scaling import Standardizer, fit_standardizer
from cohortscope.operators.selection import require_columns
from cohortscope.plans.categorical import write_level_shares
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.registry import CASE_ID, CATEGORIES
from cohortscope.small_tables import create_local_df
from cohortscope.sources.sinks import write_report, write_table
from cohortscope.stored_model import StoredModel
from cohortscope.workspace import checkpoint, run_concurrently, stage


@dataclass(frozen=True)
class MixedSegmenter(StoredModel):
    """A k-prototypes model with the imputation medians and scaling it was fitted with."""

    standardizer: Standardizer
    prototypes: KPrototypesModel

    def transform(self, cases: DataFrame) -> DataFrame:
        """Add scaled features, ``cluster`` and ``distance`` to the output of ``labelled_cases``."""
        return self.prototypes.transform(self.standardizer.transform(cases))

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        standardizer = Standardizer.from_dict(fields["standardizer"])
        return cls(standardizer, KPrototypesModel.from_dict(fields["prototypes"]))


@dataclass(frozen=True)
class MixedResult:
    """Result of a run. ``segments`` holds each prototype with its size, cost and feature means."""

    k: int
    costs: dict[int, float | None]
    model: MixedSegmenter
    segments: DataFrame


def segment_mixed(
    records: DataFrame,
    catalog: Catalog,
    output_dir: str,
    spec: FeatureSpec = FeatureSpec(),
    variables: Sequence[str] = CATEGORIES,
    ks: Sequence[int] = KMEANS_KS,
) -> MixedResult:
    """Fit k-prototypes on all clean cases for each k in ``ks`` and select k by the elbow method.

    The input is scanned once.
    """
    spark = records.sparkSession
    columns = [*spec.means.values(), *variables]
    require_columns(records, [CASE_ID, *variables], "the records")
    cases = stage(
        labelled_cases(records, catalog, spec, variables).select(CASE_ID, *columns)
    )
    points = collapse_to_weighted(cases, columns)
    standardizer = fit_standardizer(points, spec.features)
    points = standardizer.transform(points)

    fits = kprototypes_sweep(
        points, standardizer.outputs, variables, ks, SWEEP_SEED, MAX_ITER
    )
    costs = {k: fits[k][1] if k in fits else None for k in ks}
    k = best_k_cost(costs, "elbow")
    model = MixedSegmenter(standardizer, fits[k][0])
    segments = checkpoint(model.prototypes.summary(points, mean_agg_exprs(spec.means)))

    cost_curve = create_local_df(spark, costs.items(), "k int, cost double")
    prototypes = segments.drop(*spec.means)
    profile = segments.select(CLUSTER, "n", *spec.means)
    cluster_sizes = dict(segments.select(CLUSTER, "n").collect())
    shares = level_shares(model.prototypes.transform(points), variables, cluster_sizes)
    assignments = model.transform(cases).select(CASE_ID, CLUSTER)
    run_concurrently(
        spark,
        lambda: write_table(assignments, f"{output_dir}/assignments"),
        lambda: write_report(cost_curve, f"{output_dir}/costs", "k"),
        lambda: write_report(prototypes, f"{output_dir}/prototypes", CLUSTER),
        lambda: write_report(profile, f"{output_dir}/profile", CLUSTER),
        lambda: write_level_shares(shares, f"{output_dir}/level_shares"),
        lambda: model.save(spark, f"{output_dir}/model"),
    )
    return MixedResult(k, costs, model, segments)


def labelled_cases(
    records: DataFrame, catalog: Catalog, spec: FeatureSpec, variables: Sequence[str]
) -> DataFrame:
    """Return the clean cases with ``variables`` recoded to labels.

    Their raw values are preserved during cleaning, because the scores parse them as flags.
    """
    with_raw = records.withColumn("_written", struct(*variables))
    cases = (
        spec.clean(with_raw).drop(*variables).select("*", "_written.*").drop("_written")
    )
    return recode_listed(cases, variables, catalog)
