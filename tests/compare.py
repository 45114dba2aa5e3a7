"""Helpers for comparing query results against reference SQL."""

import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

JSON_COLUMNS = {"properties"}


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB, with the raw tables in `data_dir` registered as views, and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert all(
            map(_is_close, got, wanted)
        ), f"of {len(actual)} and {len(expected)} rows:\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def assert_estimates_close(estimated: dict, exact: dict) -> None:
    """Assert that the keys match, 95% of estimates are within 5% or 2 of the exact count, and all within 15% or 3."""
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(0.15 * count, 3) for error, count in errors)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _normalize_row(row: dict) -> tuple:
    return tuple(
        json.loads(value) if name in JSON_COLUMNS else _normalize_value(value)
        for name, value in row.items()
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | dict)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
