"""Helpers for comparing results against independently computed reference results."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


class Registry:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._connection = duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": ""}
        )
        for path in folder.glob("*.parquet"):
            self._connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def frame(self, sql: str) -> pd.DataFrame:
        return self._connection.sql(sql).df()

    def rows(self, sql: str) -> list[tuple]:
        return self._connection.sql(sql).fetchall()

    def assert_matches(self, result: DataFrame, sql: str) -> None:
        expected = self._connection.cursor().sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(result, expected.fetchall())


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, result.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def column(result: DataFrame, name: str) -> list:
    return [row[name] for row in result.collect()]


def read_report(folder: Path) -> list[dict]:
    """Read report rows from a directory, which must contain exactly one CSV file."""
    (path,) = folder.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as stream:
        return list(csv.DictReader(stream))


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, list | tuple):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]
