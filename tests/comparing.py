"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import csv
import math
from collections import namedtuple
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.schema import EVENT_COLUMNS

TABLES = ("shop_events", "event_feed", "export_lines", "run_timings")

Event = namedtuple("Event", EVENT_COLUMNS)


def query_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory, using a non-UTC time zone."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'Asia/Kolkata'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, with timestamps as timezone-aware datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def load_events(data_dir: str, *required_columns: str) -> list[Event]:
    """Load the events that have no nulls in ``required_columns``."""
    condition = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    events = query_duckdb(data_dir, f"FROM shop_events WHERE {condition}")
    return [Event(*row) for row in to_rows(events)]


def read_csv_rows(path: Path) -> list[list[str]]:
    """Read the header and rows of a CSV file as an external consumer would."""
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [value for value in row if not isinstance(value, float)]
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in exact_values
    ]
    return repr(exact_values), [f"{v + 0.0:.6e}" for v in row if isinstance(v, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    actual_rows = sorted(to_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str | Path, query: str
) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = query_duckdb(data_dir, query)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"found {actual_table.schema}, expected {expected_table.schema}"
    assert_rows(actual_table, to_rows(expected_table))
