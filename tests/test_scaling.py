"""Check that shuffle volume scales with the changed data and that task sizes stay bounded."""

import re
from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest

from shoptrail.analytics.navigation import count_entries_and_exits
from shoptrail.maintenance import path_counts
from shoptrail.operators import sieve
from shoptrail.operators.copies import drop_known_events
from shoptrail.operators.skew import STRIDE_SETTING, TASK_ROWS_SETTING, partitioned
from shoptrail.operators.timeline import Timeline
from shoptrail.plans.catalog import QUERIES
from shoptrail.session import settings
from shoptrail.sources.store import Store
from shoptrail.sources.tables import read_events
from tests.support.compare import assert_matches_sql, get_reference_sql, to_tuples
from tests.support.shops import CARTED, VIEWED, event, write_shop
from tests.support.spark import get_physical_plan, plans_written
from tests.test_graphs import solve_page_rank


def visits(num_visitors):
    """Return events for visitors who each compare two products and add one to the cart."""
    steps = [(VIEWED, 0), (VIEWED, 1), (VIEWED, 0), (CARTED, 1)]
    return [
        event(
            4 * n + index,
            name,
            f"p{(n + offset) % 15}",
            visitor=f"v{n}",
            user=f"u{n}",
            minute=0,
        )
        for n in range(num_visitors)
        for index, (name, offset) in enumerate(steps)
    ]


@pytest.fixture(scope="module")
def quiet_shop(tmp_path_factory):
    """Create 400 events with one correction, one bot label and one erasure request."""
    return write_shop(
        tmp_path_factory.mktemp("quiet_shop"),
        shop_events=visits(100),
        shop_event_batches=[{**event(0, visitor="v0"), "batch_day": date(2025, 4, 1)}],
        visitor_labels=[{"label_id": 0, "anonymous_id": "v1", "is_robot": True}],
        erasure_requests=[{"request_id": 0, "user_id": "u2"}],
    )


def assert_matches_reference(spark, name, shop):
    result = QUERIES[name](spark, shop)
    assert_matches_sql(result, shop, get_reference_sql(name))
    return result


@contextmanager
def rows_given(owner, name, place):
    """Spy on a function and yield a list of per-call row counts of its argument at index ``place``."""
    row_counts, original_fn = [], getattr(owner, name)

    def spy(*args, **kwargs):
        row_counts.append(args[place].count())
        return original_fn(*args, **kwargs)

    with patch.object(owner, name, spy):
        yield row_counts


def test_single_user_erasure_avoids_full_table_shuffle_on_write(spark, quiet_shop):
    with rows_given(Store, "write", 2) as shuffle_row_counts:
        assert_matches_reference(spark, "erase_users", quiet_shop)
    assert max(shuffle_row_counts) < 40


def test_saturated_bloom_filter_does_not_change_results(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    assert_matches_reference(spark, "erase_users", odd_shop)


def test_bloom_filter_matches_inserted_keys_including_null_and_rejects_others(spark):
    df = spark.range(1000).selectExpr("string(nullif(id, 0)) AS key")
    bloom_filter = sieve.BloomFilter(df.filter("key IS NULL OR key = '1'"), "key")
    assert set(to_tuples(bloom_filter.passing(df))) == {(None,), ("1",)}
    assert bloom_filter.failing(df).count() == 998


def test_upsert_does_not_shuffle_unchanged_events_in_partition(spark, quiet_shop):
    with rows_given(Store, "write", 2) as shuffle_row_counts:
        assert_matches_reference(spark, "event_table_upsert", quiet_shop)
    assert sum(shuffle_row_counts) == 1


def test_initial_load_spanning_many_days_is_repartitioned_by_day(spark, tmp_path):
    shop = write_shop(
        tmp_path, shop_events=[event(n, minute=24 * 60 * n) for n in range(50)]
    )
    with rows_given(Store, "write", 2) as shuffle_row_counts:
        assert_matches_reference(spark, "event_table_upsert", shop)
    assert shuffle_row_counts == [50]


def test_expired_events_are_recorded_without_shuffle(spark, quiet_shop):
    with rows_given(Store, "write", 2) as shuffle_row_counts:
        assert_matches_reference(spark, "expire_old_events", quiet_shop)
    assert max(shuffle_row_counts) == 1


def assert_tasks_scale_with_rows(spark, name, shop):
    """Assert that 400 events use about 20 tasks of 20 rows, despite the session's 4 partitions."""
    with settings(
        spark, {STRIDE_SETTING: 1, TASK_ROWS_SETTING: 20}
    ), plans_written() as plans:
        plans.append(get_physical_plan(assert_matches_reference(spark, name, shop)))
    task_counts = re.findall(
        r"hashpartitioning\(anonymous_id.* (\d+)\), REPARTITION", "".join(plans)
    )
    assert task_counts and all(16 <= int(count) <= 25 for count in task_counts)
    return plans


def test_frequent_subpaths_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "frequent_subpaths", quiet_shop)


def test_cart_assist_attribution_has_bounded_task_size_and_one_visitor_shuffle(
    spark, quiet_shop
):
    (plan,) = assert_tasks_scale_with_rows(spark, "cart_assist_attribution", quiet_shop)
    assert plan.partition("Initial Plan")[0].count("hashpartitioning(anonymous_id") == 1


def test_refresh_filters_history_with_broadcast_semi_join_before_shuffle(
    spark, quiet_shop
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), plans_written() as plans:
        assert_matches_reference(spark, "path_frequency_refresh", quiet_shop)
    (lookup_plan,) = (plan for plan in plans if "change_before" in plan)
    assert re.search(r"BroadcastHashJoin .*anonymous_id.* LeftSemi", lookup_plan)
    assert not re.search(r"SortMergeJoin .*anonymous_id", lookup_plan)


def test_deduplication_aggregates_only_in_bounded_tasks(spark, quiet_shop):
    write_plan = assert_tasks_scale_with_rows(spark, "drop_resent_events", quiet_shop)[
        0
    ]
    assert "Aggregate" not in write_plan.partition("Exchange")[2]


def test_heavily_duplicated_event_is_partially_aggregated_before_shuffle(
    spark, tmp_path, sliced
):
    duplicates = [event(seq, minute=0) for seq in range(100, 200)]
    shop = write_shop(tmp_path, shop_events=visits(10) + duplicates)
    with plans_written() as plans:
        assert_matches_reference(spark, "drop_resent_events", shop)
    assert "partial_count" in plans[0].rpartition("Exchange")[2]


def test_streaming_deduplication_aggregates_only_in_bounded_tasks(spark, quiet_shop):
    with settings(
        spark, {STRIDE_SETTING: 1, TASK_ROWS_SETTING: 20}
    ), plans_written() as plans:
        assert QUERIES["stream_drop_resent_events"](spark, quiet_shop).count() == 300
    _, shuffle, pre_shuffle = plans[0].partition("REPARTITION_BY_NUM")
    assert shuffle and "Aggregate" not in pre_shuffle


def test_compared_products_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "compared_products", quiet_shop)


def test_excluding_a_visitor_joins_only_their_events(spark, quiet_shop):
    with rows_given(path_counts, "salted_join", 0) as join_row_counts:
        assert_matches_reference(spark, "path_frequency_exclusions", quiet_shop)
    assert max(join_row_counts) == 4


def test_co_viewed_products_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "co_viewed_products", quiet_shop)


def test_page_rank_iterations_read_same_edge_schema_for_shuffle_reuse(
    spark, quiet_shop
):
    with plans_written() as plans:
        scores = dict(to_tuples(QUERIES["product_rank"](spark, quiet_shop)))
    assert scores == pytest.approx(dict(solve_page_rank(quiet_shop)), rel=1e-3)
    assert (
        len(set(re.findall(r"ReadSchema: struct<source:bigint.*", "".join(plans)))) == 1
    )


def test_product_entry_exit_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "product_entry_exit", quiet_shop)


def test_stream_finished_paths_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "stream_finished_paths", quiet_shop)


def test_stream_path_frequency_has_bounded_task_size(spark, quiet_shop):
    assert_tasks_scale_with_rows(spark, "stream_path_frequency", quiet_shop)


@pytest.mark.parametrize("count", [10_000, 100_000])
def test_hot_visitor_slice_size_stays_bounded_as_table_grows(spark, count):
    df = spark.range(count).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id) AS anonymous_id"
    )
    with settings(spark, {STRIDE_SETTING: 16, TASK_ROWS_SETTING: 1000}):
        timeline = Timeline(df, ["anonymous_id"], ["seq"])
        slice_sizes_df = timeline.sliced(df).groupBy(*timeline.partition).count()
        max_slice_size, total_rows = slice_sizes_df.selectExpr(
            "max(count)", "sum(count)"
        ).first()
    assert max_slice_size < 250 and total_rows == count


def test_backlog_deduplication_against_known_events_has_bounded_task_size(
    spark, tmp_path
):
    visitors = [None, *(f"v{n}" for n in range(198))]
    originals = [
        event(seq, visitor=visitor, minute=0) for seq, visitor in enumerate(visitors)
    ]
    originals.append({**event(199), "received_at": None})
    duplicates = [{**row, "seq": row["seq"] + 200} for row in originals]
    shop = write_shop(
        tmp_path,
        shop_events=[*originals, *duplicates, event(400, visitor="", minute=0)],
    )
    events_df = read_events(spark, shop)
    with settings(
        spark, {TASK_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        new_df = drop_known_events(
            events_df.filter("seq >= 200"), events_df.filter("seq < 200")
        )
        assert (
            re.findall(
                r"Exchange hashpartitioning.* (\d+)\), ", get_physical_plan(new_df)
            )
            == ["21"] * 2
        )
        assert sorted(row.seq for row in new_df.collect()) == [399, 400]


@pytest.fixture(scope="module")
def crawled_shop(tmp_path_factory):
    """Create a single 400-event path whose run of views is long enough to require splitting."""
    views = [event(seq, VIEWED, f"p{seq // 10 + seq % 2}") for seq in range(399)]
    data_dir = tmp_path_factory.mktemp("crawled_shop")
    return write_shop(data_dir, shop_events=[*views, event(399, CARTED, "p1")])


def test_crawler_slice_aggregation_has_bounded_task_size(spark, crawled_shop):
    (plan,) = assert_tasks_scale_with_rows(spark, "compared_products", crawled_shop)
    assert not re.search(
        r"hashpartitioning\(anonymous_id#\d+, _slice\w+#\w+, 4\)", plan
    )


def test_large_batch_merge_has_bounded_task_size(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        shop_events=visits(10),
        shop_event_batches=[
            {**row, "batch_day": date(2025, 4, 1)} for row in visits(100)
        ],
        visitor_labels=[{"label_id": 0, "anonymous_id": "v1", "is_robot": True}],
    )
    small_task_conf = {
        TASK_ROWS_SETTING: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, small_task_conf), plans_written() as plans:
        assert_matches_reference(spark, "path_frequency_exclusions", shop)
    assert set(
        re.findall(r"hashpartitioning\(seq#\w+, (\d+)\), REPART", "".join(plans))
    ) == {"20"}


def test_co_view_pairs_are_preaggregated_then_counted_and_ranked_in_bounded_tasks(
    spark, quiet_shop
):
    plans = "".join(
        assert_tasks_scale_with_rows(spark, "co_viewed_products", quiet_shop)
    )
    assert re.findall(r"hashpartitioning\(product_.* (\d+)\), ENSURE", plans) == [
        "20",
        "20",
    ]
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plans)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_hot_visitor_entries_and_exits_are_counted_in_small_slices(spark):
    events_df = spark.range(100_000).selectExpr(
        "id AS seq",
        "string(id % 1) AS anonymous_id",
        "timestamp_seconds(id) AS received_at",
        "if(id % 2 = 0, 'view', 'other') AS kind",
        "'p1' AS product_id",
        "'Home' AS section",
    )
    patcher = patch("shoptrail.operators.timeline.partitioned", wraps=partitioned)
    with settings(spark, {STRIDE_SETTING: 16}), patcher as partitioned_spy:
        assert to_tuples(count_entries_and_exits(events_df)) == [
            ("p1", *[50_000] * 4, 0, 1.0)
        ]
    df, _, *partition_keys = partitioned_spy.call_args.args
    assert df.groupBy(*partition_keys).count().selectExpr("max(count)").first()[0] < 500


def test_finished_paths_are_aggregated_only_in_bounded_tasks(spark, quiet_shop):
    plans = assert_tasks_scale_with_rows(spark, "stream_finished_paths", quiet_shop)
    (write_plan,) = (plan for plan in plans if "hashpartitioning(end_day" in plan)
    _, shuffle, pre_shuffle = write_plan.partition(", 5), REPARTITION_BY_NUM")
    assert shuffle and "Aggregate" not in pre_shuffle


def test_stream_path_frequency_is_preaggregated_then_summed_in_bounded_tasks(
    spark, quiet_shop
):
    plans = "".join(
        assert_tasks_scale_with_rows(spark, "stream_path_frequency", quiet_shop)
    )
    assert re.findall(r"hashpartitioning\(steps.* (\d+)\), ENSURE", plans) == ["20"]
