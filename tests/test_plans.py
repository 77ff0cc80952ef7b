"""Check physical plans for performance problems that small test tables would not reveal."""

import re

import pytest

from cohortscope.errors import InputError
from cohortscope.operators.kmodes import KModesModel
from cohortscope.operators.merge import get_latest_records
from cohortscope.plans.cases import clean_cases
from cohortscope.queries import cleaning, files, numeric_segments, sampling
from cohortscope.queries.inputs import load_case_points, build_preset_segmenter
from cohortscope.queries.kmodes import WIDE_VARIABLES
from cohortscope.registry import CASE_ID, UPDATE_ORDER
from cohortscope.small_tables import collect_bounded
from cohortscope.sources.tables import Tables

# HotSpot does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.case_clean,
        cleaning.binarize_flags,
        cleaning.recode_categories,
        cleaning.cohort_join,
        cleaning.sequential_id,
        numeric_segments.kmeans_assign,
        numeric_segments.cluster_scatter_sample,
    ],
)
def test_row_level_queries_avoid_shuffles_and_stay_under_jit_limit(
    tables, plan_of, query
):
    result_df = query(tables.spark, tables.folder)
    assert not re.search(
        r"\bExchange|Python|Arrow|NestedLoop|Cartesian", plan_of(result_df)
    )
    assert max_method_size(plan_of(result_df, "codegen")) < JIT_LIMIT


def test_mixed_csv_scan_avoids_shuffles_and_python_udfs(tables, plan_of):
    records_df = files.csv_scan_typed(tables.spark, tables.folder)
    plan = plan_of(records_df)
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python|Arrow", plan)
    assert plan.count("FileScan text") == 1
    assert max_method_size(plan_of(records_df, "codegen")) < JIT_LIMIT


def test_large_models_and_cluster_filters_stay_under_jit_limit(tables, plan_of):
    model = KModesModel(
        list(WIDE_VARIABLES), list(range(20)), [[str(n)] * 15 for n in range(20)]
    )
    scored_df = build_preset_segmenter(tables, load_case_points(tables)).transform(
        clean_cases(tables.records())
    )
    for predictions_df in (model.transform(tables.records()), scored_df):
        cluster_df = predictions_df.where("cluster = 1").select(CASE_ID)
        assert max_method_size(plan_of(cluster_df, "codegen")) < JIT_LIMIT


def test_unused_columns_are_pruned_and_each_date_is_parsed_once(tables, plan_of):
    plan = plan_of(sampling.sample_fraction(tables.spark, tables.folder))
    scanned_cols = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_cols == [
        CASE_ID,
        "entidad_res",
        "edad",
        "fecha_sintomas",
        "fecha_ingreso",
    ]
    assert plan.count("M/d/yyyy") == 2


def test_updates_are_partially_deduplicated_before_shuffle(tables, plan_of):
    plan = plan_of(get_latest_records(tables.updates(), [CASE_ID], UPDATE_ORDER))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(InputError, match="at most 3 centres"):
        collect_bounded(spark.range(4), "centres", limit=3)


def max_method_size(generated_code: str) -> int:
    sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)
    ]
    assert min(sizes) > 0, "the generated code does not compile"
    return max(sizes)
