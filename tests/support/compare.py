"""Helpers for comparing Spark results with DuckDB reference results."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from shoptrail.plans.catalog import QUERIES
from tests.support.shops import SCHEMAS


def get_reference_sql(query_name):
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if undefined."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(sql))


def to_tuples(table):
    """Convert a DataFrame or Arrow table to row tuples, with timestamps as epoch microseconds."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of tuples match in any order, using a relative tolerance for floats."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                ), (row, expected_row)


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(to_tuples(result_df), to_tuples(expected))
