"""Check that physical plans retain the optimizations needed to run efficiently on large tables."""

import json
import re
from unittest.mock import patch

import pytest

from shoptrail.plans import engagement, navigation, paths, raw_log, timelines
from shoptrail.plans.catalog import QUERIES
from shoptrail.session import settings
from shoptrail.sources.log import read_log
from shoptrail.sources.scratch import materialize
from tests.support.compare import get_reference_sql
from tests.support.shops import CARTED, VIEWED, event, write_shop
from tests.support.spark import (
    assert_no_python_or_cross_joins,
    get_physical_plan,
    plans_written,
)


@pytest.fixture
def busy_shop(tmp_path, sliced):
    """Create a dataset with one hot visitor whose paths are all short, plus synthetic log lines."""
    event_names = [VIEWED, CARTED] * 100
    payload = {
        "receivedAt": "2025-03-03T10:00:00.0Z",
        "properties": {"section": "Home"},
    }
    return write_shop(
        tmp_path,
        shop_events=[event(seq, name) for seq, name in enumerate(event_names)],
        event_lines=[
            {
                "line_id": seq,
                "file_name": "log",
                "line": json.dumps({**payload, "event": name}),
            }
            for seq, name in enumerate(event_names)
        ],
    )


def get_plan_after_decoding(plan):
    """Return the plan downstream of parsing, excluding the repartition applied to small logs."""
    return plan.partition("unreadable")[0]


@pytest.mark.parametrize("shop", ["small_shop", "busy_shop"])
def test_path_frequency_scans_and_parses_once_and_shuffles_twice(spark, request, shop):
    plan = get_physical_plan(
        raw_log.product_path_frequency(spark, request.getfixturevalue(shop))
    )
    assert ("_slice" in plan) == (shop == "busy_shop")
    assert plan.count("FileScan") == 1
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert get_plan_after_decoding(plan).count("Exchange hashpartitioning") == 2


def test_log_is_parsed_once_when_long_runs_are_split(spark, small_shop, sliced):
    with patch(
        "shoptrail.operators.paths.materialize", wraps=materialize
    ) as materialize_spy:
        result_plan = get_physical_plan(
            raw_log.product_path_frequency(spark, small_shop)
        )
    (write_plan,) = (
        get_physical_plan(call.args[0]) for call in materialize_spy.call_args_list
    )
    assert (
        write_plan.count("FileScan")
        == get_plan_after_decoding(write_plan).count("Exchange hashpart")
        == 1
    )
    assert (
        sum("from_json" in line for line in (write_plan + result_plan).splitlines())
        == 1
    )


def test_user_product_counts_are_partially_aggregated_before_single_shuffle(
    spark, small_shop
):
    plan = get_physical_plan(raw_log.user_product_counts(spark, small_shop))
    post_shuffle, pre_shuffle = get_plan_after_decoding(plan).split("Exchange")
    assert "partial_sum" in pre_shuffle and "partial_sum" not in post_shuffle
    assert "RLIKE" not in plan


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (4, False)])
def test_raw_lines_are_shuffled_only_if_most_cores_would_be_idle(
    spark, tmp_path, files, shuffled
):
    for index in range(files):
        (tmp_path / f"{index}.jsonl").write_text("{}")
    assert (
        "Exchange hash" in get_physical_plan(read_log(spark, str(tmp_path)))
    ) == shuffled


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, small_shop):
    plan = get_physical_plan(
        paths.reco_section_path_frequency(spark, small_shop), "formatted"
    )
    assert "EqualTo(properties.section,UserRecoPDP)" in plan
    read_schema = re.search("ReadSchema: (.*)", plan).group(1)
    assert "product_ids" not in read_schema and "user_id" not in read_schema


def test_hot_visitor_steps_are_scanned_once(spark, busy_shop):
    assert (
        get_physical_plan(navigation.product_entry_exit(spark, busy_shop)).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_path_frequency",
        "visitor_sessions",
        "co_viewed_products",
        "compared_products",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, odd_shop, sliced, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_physical_plan(QUERIES[name](spark, odd_shop), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000


def test_hot_visitor_sessionization_scans_and_shuffles_events_once(spark, busy_shop):
    with plans_written() as plans:
        result_plan = get_physical_plan(timelines.visitor_sessions(spark, busy_shop))
    (write_plan,) = plans
    assert (
        write_plan.count("FileScan")
        == write_plan.count("Exchange hashpartitioning")
        == 1
    )
    assert result_plan.count("FileScan") == 2 and "shop_events" not in result_plan


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_all_stages_avoid_python_udfs_and_cross_joins(spark, odd_shop, name):
    """Queries with reference SQL have their plans checked in the SQL comparison tests."""
    with plans_written() as plans:
        result = QUERIES[name](spark, odd_shop)
    assert_no_python_or_cross_joins([*plans, get_physical_plan(result)])


def test_top_n_limit_is_applied_before_shuffle(spark, small_shop):
    plan = get_physical_plan(engagement.user_top_products(spark, small_shop))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "run_log_jobs"])
def test_queries_accept_empty_tables_and_avoid_python_udfs_and_cross_joins(
    spark, empty_shop, name
):
    result = QUERIES[name](spark, empty_shop)
    assert_no_python_or_cross_joins([get_physical_plan(result)])
    assert result.collect() == []
