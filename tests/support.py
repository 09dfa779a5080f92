"""Test helpers for comparing results, reading test tables with DuckDB and simulating job failures."""

from __future__ import annotations

import contextlib
import datetime as dt
import math
import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from radlake.sources import files


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect(
        config={"threads": 1, "memory_limit": "2GB", "temp_directory": ""}
    )
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _order(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors cannot reorder rows with different keys."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = _to_arrow_table(result.select(list(columns)) if columns else result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_order)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(result: DataFrame | pa.Table, expected, *columns: str) -> None:
    """Assert that a result, or some of its columns, has the ``expected`` tuples in any order."""
    actual = collect_sorted_rows(result, *columns)
    expected = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows, ignoring row order."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution changes if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Inject a failure between the data write and the commit, and assert that the enclosed job raises it."""
    with mock.patch.object(
        files, "create_marker", side_effect=RuntimeError("stopped for the test")
    ):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
