"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonpanel import crosscheck
from carbonpanel.sources.tables import SCHEMAS, landed_path


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named cross-check query in DuckDB against the landed tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(landed_path(data_dir, table_name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(crosscheck.statement(query_name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first.

    Timestamps keep their time zone.
    """
    table = (df.select(*columns) if columns else df).toArrow()
    return _sorted_rows(table)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, or the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table = _as_arrow_table(actual)
    expected = _as_arrow_table(expected)
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _as_arrow_table(data: pa.Table | DataFrame) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
