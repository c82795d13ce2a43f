"""Compare results in any row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stridebook.equivalents import with_common_tables
from stridebook.sources.tables import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return connect(data_dir).execute(with_common_tables(sql)).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the output of a standalone SQL statement."""
    actual = _as_arrow(result)
    expected = pa.table(connect(data_dir).sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first so that rounding errors cannot change the order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]
