"""Helpers for comparing results regardless of row order and running the SQL definitions."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.queries import definitions


@cache
def defined(name: str, folder: str) -> pa.Table:
    """Run the SQL definition of `name`. Results are cached, so the feeds must not change."""
    return run_sql(definitions.build_statement(name), folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in Path(folder).glob("*.parquet"):
            files = feed / "*.parquet" if feed.is_dir() else feed
            connection.read_parquet(str(files)).create_view(feed.stem)
        return pa.table(connection.sql(statement))


def get_reference_frame(name: str, folder: str) -> pd.DataFrame:
    return defined(name, folder).to_pandas()


def to_records(
    rows: DataFrame | pa.Table | pd.DataFrame | Iterable[dict],
) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_sort_key(row: dict) -> list[str]:
        return [
            _sort_key(row[name])
            for name in sorted(row, key=lambda n: (n in float_cols, n))
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ between {actual_row} and {expected_row}"


def _sort_key(value) -> str:
    """Return a string sort key shared by nearly equal floats, even on opposite sides of zero."""
    return f"{value + math.pi:.5f}" if isinstance(value, float) else repr(value)


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
