"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from kinrank.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(table_path(data_dir, name)).exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
    return connection


def collect_all(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> list[list[Row]]:
    """Run the queries concurrently and collect the rows of each."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(lambda query: query(spark, data_dir).collect(), queries))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    assert [_normalise_type_name(field.type) for field in actual.schema] == [
        _normalise_type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not _is_list(field.type)
    ]
    if sort_cols:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_cols])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(expected_col), name


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-6
) -> None:
    """Assert that a small DataFrame contains exactly the expected rows, in any order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_non_float_sort_key)
        for rows in (actual.collect(), expected)
    )
    assert actual_rows == [
        tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type)


def _normalise_type_name(data_type: pa.DataType) -> str:
    return f"list<{data_type.value_type}>" if _is_list(data_type) else str(data_type)
