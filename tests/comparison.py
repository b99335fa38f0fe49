"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import contextlib
import importlib
import importlib.util
import io
import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank import queries, schemas
from shelfrank.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_reference_queries() -> dict[str, str]:
    """Return each job's reference SQL, if defined: the constant named after the job in its sibling ``_sql`` module."""
    sql_by_name = {}
    for name, query_fn in queries.all_queries().items():
        module_name = f"{query_fn.__module__}_sql"
        if importlib.util.find_spec(module_name) and hasattr(
            importlib.import_module(module_name), name.upper()
        ):
            sql_by_name[name] = getattr(
                importlib.import_module(module_name), name.upper()
            )
    return sql_by_name


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot reorder rows with distinct keys."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right
