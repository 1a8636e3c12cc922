"""Order-insensitive assertions for comparing query results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    _assert_rows_equal([tuple(row) for row in actual_df.collect()], list(expected))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = actual_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual.columns] == [
        column.type.id for column in expected.columns
    ]
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_non_float_sort_key)
    expected = sorted(expected, key=_non_float_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
