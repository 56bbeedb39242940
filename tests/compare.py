"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the input tables of ``data_dir`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            if Path(input_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{input_path(data_dir, name)}')"
                )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` against ``data_dir`` and return the sorted rows."""
    return _sorted_rows(run_sql(data_dir, sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, with ``TimestampType`` values as aware datetimes regardless of the system time zone."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result, ignoring row order."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, within floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
