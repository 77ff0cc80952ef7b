"""Command-line interface for the jobs. Spark config comes from ``spark-submit`` or its defaults."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortscope import registry
from cohortscope.errors import FitError, InputError
from cohortscope.operators.choose_k import KMEANS_KS, KMODES_KS
from cohortscope.operators.condense import row_count
from cohortscope.operators.profiles import (
    cluster_profile_numeric,
    rank_clusters_by_size,
)
from cohortscope.operators.sampling import TARGET_SIZE
from cohortscope.plans.associations import report_file_associations
from cohortscope.plans.categorical import (
    segment_categorical_files,
    segment_categorical_records,
)
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.plans.ingest import ingest_case_files
from cohortscope.plans.mixed import segment_mixed
from cohortscope.plans.numeric import (
    K_SAMPLE,
    NumericSegmentation,
    NumericSettings,
    segment_numeric_files,
)
from cohortscope.plans.scoring import (
    refine_preset_models,
    score_case_files,
    score_extracts,
)
from cohortscope.plans.transcode import transcode_files
from cohortscope.plans.updates import merge_case_updates
from cohortscope.session import session_builder
from cohortscope.sources.tables import Tables
from cohortscope.sources.text_files import DEFAULT_ENCODING
from cohortscope.streaming.ingest import ingested_records, start_file_ingest

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its summary. On invalid input, exit with a message and status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortscope").setLevel(logging.INFO)
    spark = session_builder(f"cohortscope {args.command}").getOrCreate()
    try:
        args.job(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (InputError, FitError) as error:
        raise SystemExit(f"cohortscope: {error}") from error


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load delimited case files into a raw Parquet table."""
    return ingest_case_files(
        spark, args.input, f"{args.output}/raw", args.encoding
    ).orderBy("path")


def _ingest_incremental(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the case files that arrived since the last call to a raw Parquet table."""
    start_file_ingest(
        spark, args.input, args.output, encoding=args.encoding
    ).awaitTermination()
    return row_count(ingested_records(spark, args.output))


def _transcode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy files of any encoding, line ends and compression as plain UTF-8."""
    return transcode_files(spark, args.input, args.output).orderBy("path")


def _segment_numeric_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find k-means segments in delimited case files."""
    options = (
        args.mode,
        args.k,
        args.encoding,
        _build_feature_spec(args),
        args.ks or KMEANS_KS,
        args.k_fraction,
    )
    return segment_numeric_files(spark, args.input, args.output, *options).profile


def _segment_numeric_registry(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Find k-means segments in the registry's case table."""
    k_sample = K_SAMPLE._replace(fraction=args.k_fraction)
    settings = NumericSettings(
        args.mode, args.k, _build_feature_spec(args), args.ks or KMEANS_KS, k_sample
    )
    records_df = Tables(spark, args.input).records()
    job = NumericSegmentation(
        records_df, registry.CASE_ID, args.output, settings, args.resume
    )
    return job.run().profile


def _score_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label delimited case files with a saved numeric model."""
    spec = _build_feature_spec(args)
    scored_df = score_case_files(
        spark, args.input, args.model, args.output, args.encoding, spec
    )
    return rank_clusters_by_size(cluster_profile_numeric(scored_df, spec.means))


def _refine_presets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Settle the preset centres and modes on the registry, and save them for score-extracts."""
    models = refine_preset_models(Tables(spark, args.input))
    models.save(spark, args.output)
    return models.numeric.kmeans.table(spark)


def _score_extracts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label delimited case files with both saved models, and report how well each file fits."""
    return score_extracts(spark, args.model, args.input, args.output, args.encoding)


def _segment_categorical_files(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Find k-modes segments in comma-separated case files, on their raw codes."""
    options = args.sample_size, args.variables, args.ks or KMODES_KS, args.any_delimiter
    paths = args.input, args.output
    return segment_categorical_files(
        spark, *paths, args.k, args.encoding, *options
    ).segments


def _segment_categorical_registry(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Find k-modes segments in the registry's case table, on catalogue labels."""
    tables = Tables(spark, args.input)
    options = (args.k, args.variables, args.ks or KMODES_KS)
    result = segment_categorical_records(
        tables.records(), tables.catalog(), args.output, *options
    )
    return result.segments


def _segment_mixed_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find segments in the registry's case table from numbers and labels together."""
    tables = Tables(spark, args.input)
    options = (_build_feature_spec(args), args.variables, args.ks or KMEANS_KS)
    return segment_mixed(
        tables.records(), tables.catalog(), args.output, *options
    ).segments


def _report_associations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report Cramér's V and the prevalence by sex in delimited case files."""
    options = Tables(spark, args.registry).catalog(), args.variables, args.encoding
    return report_file_associations(spark, args.input, args.output, *options).cramers_v


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the registry's update feed to its case table."""
    tables = Tables(spark, args.input)
    merged_df = merge_case_updates(tables.records(), tables.updates(), args.output)
    return merged_df.selectExpr(
        "count(*) AS n_cases", f"count({registry.UPDATE_ID}) AS n_updated"
    )


def _parse_cluster_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number from 1")
    return int(text)


def _parse_cluster_range(text: str) -> range:
    first, _, last = text.partition("-")
    k_range = range(
        _parse_cluster_count(first), _parse_cluster_count(last or first) + 1
    )
    if not k_range:
        raise argparse.ArgumentTypeError("must be a range such as 3-6")
    return k_range


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError("must be above 0 and at most 1")
    return float(text)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _score(text: str) -> tuple[str, tuple[str, ...]]:
    name, flags = text.split("=")
    return name, _parse_names(flags)


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    return FeatureSpec(args.features, dict(args.score or []))


_OPTIONS = {
    "--mode": {
        "choices": list(registry.COHORT_FILTER_COLUMNS),
        "default": registry.ALL_CASES,
        "help": "A1 segments all cases, A2 the deceased",
    },
    "--features": {
        "type": _parse_names,
        "default": registry.FEATURE_COLUMNS,
        "help": "numeric features, separated by commas",
    },
    "--score": {
        "type": _score,
        "action": "append",
        "help": "a sum of flags, as NAME=FLAG,FLAG",
    },
    "--variables": {
        "type": _parse_names,
        "default": registry.CATEGORIES,
        "help": "categorical variables, separated by commas",
    },
    "--k": {
        "type": _parse_cluster_count,
        "help": "use this many clusters instead of choosing",
    },
    "--ks": {
        "type": _parse_cluster_range,
        "help": "the numbers of clusters to try, such as 3-6",
    },
    "--k-fraction": {
        "type": _parse_fraction,
        "default": K_SAMPLE.fraction,
        "help": "the share of cases that chooses k",
    },
    "--sample-size": {
        "type": int,
        "default": TARGET_SIZE,
        "help": "cases to fit on; 0 for all",
    },
    "--any-delimiter": {
        "action": "store_true",
        "help": "also read files that do not use commas",
    },
    "--model": {
        "required": True,
        "help": "folder of a saved model, such as results/model_A1",
    },
    "--registry": {
        "required": True,
        "help": "folder of the tables, for the catalogue of codes",
    },
    "--encoding": {"default": DEFAULT_ENCODING, "help": "UTF-8 or latin1"},
    "--resume": {
        "action": "store_true",
        "help": "reuse the stages that an earlier run finished",
    },
}
_FEATURE_OPTIONS = ["--features", "--score"]
_NUMERIC_OPTIONS = ["--mode", *_FEATURE_OPTIONS, "--k", "--ks", "--k-fraction"]
_CATEGORICAL_OPTIONS = ["--variables", "--k", "--ks"]
_COMMANDS = {
    "ingest": (_ingest, ["--encoding"]),
    "ingest-new": (_ingest_incremental, ["--encoding"]),
    "transcode": (_transcode, []),
    "numeric-files": (_segment_numeric_files, [*_NUMERIC_OPTIONS, "--encoding"]),
    "numeric-registry": (_segment_numeric_registry, [*_NUMERIC_OPTIONS, "--resume"]),
    "score-files": (_score_files, ["--model", *_FEATURE_OPTIONS, "--encoding"]),
    "refine-presets": (_refine_presets, []),
    "score-extracts": (_score_extracts, ["--model", "--encoding"]),
    "categorical-files": (
        _segment_categorical_files,
        [*_CATEGORICAL_OPTIONS, "--sample-size", "--any-delimiter", "--encoding"],
    ),
    "categorical-registry": (_segment_categorical_registry, _CATEGORICAL_OPTIONS),
    "mixed-registry": (
        _segment_mixed_registry,
        [*_FEATURE_OPTIONS, "--variables", "--ks"],
    ),
    "associations": (_report_associations, ["--registry", "--variables", "--encoding"]),
    "merge": (_merge, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortscope", description="Segment a case registry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "input", help="folder of the files or of the registry's tables"
        )
        subparser.add_argument("output", help="folder for the results")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser
