"""Validate the results and physical plans of every query that has reference SQL."""

import pytest

from shoptrail.plans.catalog import QUERIES
from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.spark import (
    assert_no_python_or_cross_joins,
    get_physical_plan,
    plans_written,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Stored-table and streaming queries have their own edge-case tests, with crashes and restarts.
BATCH_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if not QUERIES[name].__module__.endswith(("stored", "streams"))
]

# Together, these queries cover every way of merging a path across chunks.
CROSS_CHUNK_QUERIES = [
    "view_led_path_report",
    "visitor_paths",
    "type_path_frequency",
    "frequent_subpaths",
    "product_entry_exit",
    "cart_assist_attribution",
    "path_frequency_refresh",
    "stream_finished_paths",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_shop, name):
    with plans_written() as plans:
        result_df = QUERIES[name](spark, small_shop)
    assert_no_python_or_cross_joins([*plans, get_physical_plan(result_df)])
    assert_matches_sql(result_df, small_shop, get_reference_sql(name))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, odd_shop, sliced, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_shop), odd_shop, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", CROSS_CHUNK_QUERIES)
def test_matches_sql_on_edge_cases_with_cross_chunk_paths(
    spark, odd_shop, cut_inside_runs, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_shop), odd_shop, get_reference_sql(name)
    )
