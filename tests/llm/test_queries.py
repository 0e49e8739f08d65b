"""Test that queries match their reference SQL and that native queries use no Python UDFs."""

import duckdb
import pyarrow as pa
import pytest

from shoptrail.llm import queries, queries_sql
from shoptrail.llm.tables import SCHEMAS
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.spark import (
    assert_no_python_or_cross_joins,
    get_physical_plan,
    plans_written,
)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "benchmark_leaks", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, small_shop, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{small_shop}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result_df = getattr(queries, name)(spark, small_shop)
    assert result_df.columns == expected.column_names
    assert_same_rows(to_tuples(result_df), to_tuples(expected))


@pytest.mark.parametrize("name", ["domain_mixture", "url_verdicts", "benchmark_leaks"])
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_shop, name):
    with plans_written() as plans:
        result_df = getattr(queries, name)(spark, small_shop)
    assert_no_python_or_cross_joins([*plans, get_physical_plan(result_df)])
