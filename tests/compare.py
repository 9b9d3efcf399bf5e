"""Helpers for order-independent result comparison and for running the SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglens.plans.definitions import build_sql_definition

RELATIVE_TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Return a query's expected result by running its SQL definition in DuckDB."""
    return run_sql(data_dir, build_sql_definition(name))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, optionally selecting columns, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_null_safe_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _is_close(actual_row[column], expected_row[column])
            for column in expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert actual.num_rows == expected.num_rows


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name
        for field in sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: _null_safe_sort_key([row[name] for name in sort_columns]),
    )


def _null_safe_sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=1e-12
        )
    return actual == expected
