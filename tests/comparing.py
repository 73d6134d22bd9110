"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point columns."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(statement: str, warehouse_dir: str) -> pa.Table:
    """Run a DuckDB statement against the warehouse tables and return the result."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(warehouse_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(statement))


def _plain(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and the same multiset of rows."""
    actual = _plain(actual)
    expected = _plain(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        if pa.types.is_floating(field.type):
            actual_values = actual[field.name].to_numpy()
            expected_values = expected[field.name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
            assert (
                actual[field.name].null_count == expected[field.name].null_count
            ), field.name
        else:
            assert (
                actual[field.name].to_pylist() == expected[field.name].to_pylist()
            ), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows: Iterable[tuple]) -> list:
    """Wrap expected rows in ``pytest.approx`` to compare numbers to six decimal places."""
    return [pytest.approx(row, abs=1e-6) for row in rows]
