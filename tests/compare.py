"""Helpers for comparing results regardless of row order and within a floating-point tolerance."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [_normalize_value(item) for item in value]
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, list):
        return (3, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        abs_tol = tolerance / 1000
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=abs_tol
        )
    return actual == expected


def to_sorted_rows(rows) -> list[list]:
    """Convert a DataFrame or an iterable of sequences to a sorted list of plain lists."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for a query over the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        expected = connection.sql(query).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())
