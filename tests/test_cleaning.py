"""Parsing, filters and guards. The garbled values are made up for the tests."""

from datetime import date

import pytest

from cohortscope.errors import InputError
from cohortscope.functions.parsing import FlagCodes
from cohortscope.functions.sql import literal
from cohortscope.operators import cleaning, selection
from cohortscope.plans.cases import clean_cases
from cohortscope.registry import DATE_FORMATS, MEASURES
from cohortscope.small_tables import create_local_df
from tests.support import assert_rows, column


def assert_converts(spark, transform, expected, data_type="string"):
    """Assert that ``transform`` maps each key of ``expected`` to its value.

    The column name contains a space to exercise identifier quoting.
    """
    df = create_local_df(
        spark, [(value,) for value in expected], f"`the value` {data_type}"
    )
    converted = column(transform(df, ["the value"]), "the value")
    assert dict(zip(expected, converted, strict=True)) == expected


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    valid = ["3/5/2020", "03/05/2020", "2020-03-05"]
    invalid = [
        "9999-99-99",
        "13/5/2020",
        "2/30/2020",
        "2021-02-29",
        "3/5/20",
        "2020-3-5",
    ]
    invalid += [
        "2020-03-05 10:00:00",
        " 2020-03-05",
        "2020-03-05\n",
        "1/1/0000",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2020, 3, 5)) | dict.fromkeys(invalid)
    expected |= {
        "1/1/0001": date.min,
        "12/31/9999": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    assert_converts(
        spark, lambda df, c: cleaning.parse_dates_multi(df, c, DATE_FORMATS), expected
    )


def test_date_parsing_uses_first_matching_format(spark):
    formats = ["d/M/yyyy", "M/d/yyyy", "d MMM yyyy"]
    expected = {
        "3/5/2020": date(2020, 5, 3),
        "5/13/2020": date(2020, 5, 13),
        "7 Jan 2021": date(2021, 1, 7),
    }
    assert_converts(
        spark, lambda df, c: cleaning.parse_dates_multi(df, c, formats), expected
    )


def test_extracts_numbers_from_text(spark):
    expected = {
        "45 años": 45,
        "-1": -1,
        "4,5": 45,
        "1e2": 12,
        "aprox. 40": 0.4,
        "045": 45,
        "5.": 5,
    }
    expected |= dict.fromkeys(["N/A", "1.2.3", "30-39", "４５", "-", ".", "", None])
    assert_converts(spark, cleaning.clean_numeric, expected)


def test_binarizes_flags_and_nulls_unknown_values(spark):
    expected = dict.fromkeys(["1", "01", "1.0", "si", " Si "], 1.0)
    expected |= dict.fromkeys(["2", "2.00", "NO", "no "], 0.0)
    expected |= dict.fromkeys(
        ["0", "97", "98", "12", "1.5", "S", "SÍ", "\xa0SI", "１", "", None]
    )
    assert_converts(spark, cleaning.binarize_flags, expected)
    assert_converts(spark, cleaning.binarize_flags, {1: 1.0, 2: 0.0, 99: None}, "int")


def test_binarizes_flags_with_custom_codes(spark):
    codes = FlagCodes(yes=["Y", "+"], no=["0"], unknown=[])
    expected = {"y": 1.0, "+": 1.0, "0.0": 0.0, "1": None}
    assert_converts(
        spark, lambda df, c: cleaning.binarize_flags(df, c, codes), expected
    )


def test_catalog_codes_are_not_normalized(spark):
    catalog = {
        "the value": {"SÍ": "yes", "no": "never", " 1": "never", "IT'S ${X}\\": "odd"}
    }
    expected = {" sí ": "yes", "it's ${x}\\": "odd"}
    expected |= dict.fromkeys(["no", " 1", "\tSÍ", "", None], "UNKNOWN")
    assert_converts(
        spark, lambda df, c: cleaning.recode_categories(df, c, catalog), expected
    )
    assert_converts(
        spark, lambda df, c: cleaning.recode_categories(df, c, {}), {"1": "UNKNOWN"}
    )


def test_outlier_bounds_are_inclusive(spark):
    expected = {-31: None, -30: -30, 400: 400, 401: None, None: None}
    assert_converts(spark, cleaning.null_outliers, expected, "int")


def test_failed_casts_return_null(spark):
    expected = {"97": 97.0, "SI": None}
    assert_converts(
        spark, lambda df, c: cleaning.cast_columns(df, c, "double"), expected
    )


def test_scores_treat_null_and_missing_flags_as_zero(spark):
    flags_df = create_local_df(spark, [(1.0, 1.0), (None, None)], "a double, b double")
    scored_df = cleaning.flag_scores(
        flags_df, {"some": ["a", "b", "absent"], "none": ["absent"]}
    )
    assert_rows(scored_df.select("some", "none"), [(2.0, 0.0), (0.0, 0.0)])


def test_range_and_date_order_filters_keep_nulls(spark):
    ages_df = create_local_df(spark, [(-1,), (0,), (120,), (121,), (None,)], "age int")
    assert column(selection.filter_plausible_range(ages_df, "age"), "age") == [
        0,
        120,
        None,
    ]
    early, late = date(2021, 1, 1), date(2021, 1, 2)
    valid_rows = [(early, late), (early, early), (None, early), (late, None)]
    dates_df = create_local_df(
        spark, [*valid_rows, (late, early)], "onset date, admission date"
    )
    assert_rows(selection.filter_date_order(dates_df, "onset", "admission"), valid_rows)


def test_column_selection_and_validation(spark):
    df = create_local_df(
        spark, [(1, None, None, 4), (None,) * 4], "a int, b int, c int, d int"
    )
    assert selection.select_columns(df, ["d", "x", "a"], strict=False).columns == [
        "d",
        "a",
    ]
    assert selection.drop_all_null_columns(df, ["a", "b", "d"]).columns == [
        "a",
        "c",
        "d",
    ]
    assert selection.drop_all_null_rows(df, ["a", "b"]).count() == 1
    with pytest.raises(InputError, match="missing.*x"):
        selection.select_columns(df, ["a", "x"])
    with pytest.raises(InputError, match="need 2"):
        selection.select_columns(df, ["a", "x"], strict=False, min_columns=2)
    with pytest.raises(InputError, match="need 2"):
        selection.drop_all_null_columns(df, ["a", "b", "c"])


def test_clean_cases_handles_missing_columns(spark):
    records_df = create_local_df(
        spark, [("40", "SI"), ("999", "SI")], "edad string, uci string"
    )
    assert_rows(
        clean_cases(records_df).select(*MEASURES), [(40.0, None, None, None, 0.0, 1.0)]
    )


def test_sql_literals_round_trip_through_spark(spark):
    values = [
        "",
        "it's",
        "a\\'b\\",
        "\\u0041\\%",
        "${system:user.name}",
        "\t\n\0😀",
        "-- /* x",
    ]
    values += [0.1, -1e-300, float("inf"), -(2**63), None, [1.5, None], {"a": "b"}]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
