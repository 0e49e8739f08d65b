"""Test incremental updates and backfills of stored tables, including crash recovery and replays."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from shoptrail.maintenance import ledger
from shoptrail.maintenance.backfill import DAILY_PATHS, backfill_daily_paths
from shoptrail.maintenance.event_table import EVENTS
from shoptrail.operators.paths import format_paths
from shoptrail.plans import stored, stored_sql
from shoptrail.plans.catalog import QUERIES
from shoptrail.session import settings
from shoptrail.sources.store import Store
from shoptrail.sources.tables import read_events
from tests.support.compare import assert_matches_sql, get_reference_sql, to_tuples
from tests.support.shops import (
    CARTED,
    START,
    event,
    make_events_df,
    generate_edge_case_tables,
    write_shop,
)
from tests.support.spark import plans_written
from tests.support.stops import SimulatedCrash, stopped_at_commit
from tests.support.stores import (
    simulate_previous_run,
    files_written,
    count_rows_by_file,
)

MINUTES_PER_DAY = 24 * 60


def with_batch_day(day, *rows):
    return [{**row, "batch_day": date(2025, 4, day)} for row in rows]


def list_files_by_day(spark, root, table):
    store = Store(spark, root)
    return {
        day: store.read(table, [day]).inputFiles() for day in store.partitions(table)
    }


@pytest.mark.parametrize(
    "name",
    ["event_table_upsert", "user_product_counts_merge", "path_frequency_refresh"],
)
def test_resumes_after_crash_and_replay_is_idempotent(
    spark, odd_shop, tmp_path, sliced, name
):
    query, target = QUERIES[name], str(tmp_path)
    with stopped_at_commit(3), pytest.raises(SimulatedCrash):
        query(spark, odd_shop, target)
    assert Store(spark, target).note("deliveries") == ["2025-03-31"]

    assert_matches_sql(
        query(spark, odd_shop, target), odd_shop, get_reference_sql(name)
    )

    files = set(tmp_path.rglob("*"))
    assert_matches_sql(
        query(spark, odd_shop, target), odd_shop, get_reference_sql(name)
    )
    assert set(tmp_path.rglob("*")) == files


def test_applying_batches_individually_matches_full_recompute(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(ledger, "DELIVERIES_PER_PASS", 1)
    result = stored.path_frequency_refresh(spark, odd_shop)
    assert_matches_sql(result, odd_shop, stored_sql.PATH_FREQUENCY_REFRESH)


def test_upsert_drops_emptied_partition_and_preserves_other_partitions(spark, tmp_path):
    events = [event(1, minute=0), event(2, minute=MINUTES_PER_DAY)]
    target = str(tmp_path / "store")
    stored.event_table_upsert(
        spark, write_shop(tmp_path / "before", shop_events=events), target
    )
    before = list_files_by_day(spark, target, EVENTS)

    correction = with_batch_day(1, event(1, minute=2 * MINUTES_PER_DAY))
    shop = write_shop(
        tmp_path / "after", shop_events=events, shop_event_batches=correction
    )
    stored.event_table_upsert(spark, shop, target)

    after = list_files_by_day(spark, target, EVENTS)
    assert set(before) == {"2025-03-08", "2025-03-09"}
    assert set(after) == {"2025-03-09", "2025-03-10"}
    assert after["2025-03-09"] == before["2025-03-09"]


def test_merge_deletes_user_product_pair_with_no_remaining_events(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        shop_events=[event(1, user="wrong")],
        shop_event_batches=with_batch_day(1, event(1, CARTED, user="right")),
    )
    assert to_tuples(stored.user_product_counts_merge(spark, shop)) == [
        ("right", "p1", 0, 0, 1, 0)
    ]


def test_rejects_out_of_order_batch(spark, tmp_path):
    target = str(tmp_path / "store")
    first = with_batch_day(1, event(1))
    second = with_batch_day(2, event(1, CARTED))
    stored.event_table_upsert(
        spark, write_shop(tmp_path / "a", shop_event_batches=second), target
    )
    combined_shop = write_shop(tmp_path / "b", shop_event_batches=first + second)
    with pytest.raises(ValueError, match="2025-04-01"):
        stored.event_table_upsert(spark, combined_shop, target)


def test_bot_label_changes_exclude_and_restore_paths(spark, tmp_path, sliced):
    events = generate_edge_case_tables(seed=4)["shop_events"]
    labels = []
    target = str(tmp_path / "store")
    for label_updates in [
        {"busy": True, "a": True},
        {"busy": False, "a": None, "b": True},
        {},
    ]:
        for visitor, is_robot in label_updates.items():
            labels.append(
                {"label_id": len(labels), "anonymous_id": visitor, "is_robot": is_robot}
            )
        data_dir = tmp_path / f"shop{len(label_updates)}"
        shop = write_shop(data_dir, shop_events=events, visitor_labels=labels)
        result = stored.path_frequency_exclusions(spark, shop, target)
        assert_matches_sql(result, shop, stored_sql.PATH_FREQUENCY_EXCLUSIONS)


def test_label_updates_and_batches_can_interleave_on_same_store(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    target = str(tmp_path / "store")

    def write_shop_as_of(last_day, bot_ids):
        batches = [
            row for row in tables["shop_event_batches"] if row["batch_day"] <= last_day
        ]
        labels = [
            {"label_id": 0, "anonymous_id": bot_id, "is_robot": True}
            for bot_id in bot_ids
        ]
        overrides = {"shop_event_batches": batches, "visitor_labels": labels}
        return write_shop(tmp_path / f"{last_day}-{len(bot_ids)}", **tables | overrides)

    stored.path_frequency_exclusions(
        spark, write_shop_as_of(date(2025, 3, 31), ["busy"]), target
    )
    for query, shop in [
        (stored.path_frequency_refresh, write_shop_as_of(date.max, ["busy"])),
        (stored.path_frequency_exclusions, write_shop_as_of(date.max, ["a", "b"])),
    ]:
        assert_matches_sql(
            query(spark, shop, target), shop, stored_sql.PATH_FREQUENCY_EXCLUSIONS
        )


def test_exclusions_reject_modified_initial_load(spark, tmp_path):
    target = str(tmp_path / "store")
    label = {"label_id": 0, "anonymous_id": "a", "is_robot": True}
    stored.path_frequency_refresh(
        spark, write_shop(tmp_path / "a", shop_events=[event(1)]), target
    )
    modified = write_shop(
        tmp_path / "b", shop_events=[event(1), event(2)], visitor_labels=[label]
    )
    with pytest.raises(ValueError, match="first load has changed"):
        stored.path_frequency_exclusions(spark, modified, target)


@pytest.mark.parametrize(
    "name", ["user_product_counts_merge", "path_frequency_refresh"]
)
def test_small_batch_writes_small_fraction_of_large_store(
    spark, large_shop, tmp_path, name
):
    batches = pq.read_table(f"{large_shop}/shop_event_batches.parquet").sort_by(
        "batch_day"
    )
    shop = str(tmp_path)
    target = str(tmp_path / "store")
    (tmp_path / "shop_events.parquet").symlink_to(f"{large_shop}/shop_events.parquet")
    pq.write_table(batches[:0], tmp_path / "shop_event_batches.parquet")
    QUERIES[name](spark, shop, target)

    pq.write_table(batches[:200], tmp_path / "shop_event_batches.parquet")
    with files_written(target) as rows_by_file:
        result = QUERIES[name](spark, shop, target)

    assert 0 < sum(rows_by_file.values()) < 0.05 * result.count()
    assert_matches_sql(result, shop, get_reference_sql(name))


def read_distinct_values_from_files(root, column):
    tables = (pq.ParquetFile(file).read() for file in count_rows_by_file(root))
    return {row.get(column) for table in tables for row in table.to_pylist()}


def test_erasure_removes_users_from_all_stored_files(spark, odd_shop, tmp_path, sliced):
    stored.event_table_upsert(spark, odd_shop, str(tmp_path))
    result = stored.erase_users(spark, odd_shop, str(tmp_path))
    assert_matches_sql(result, odd_shop, stored_sql.ERASE_USERS)
    assert read_distinct_values_from_files(tmp_path, "user_id") == {
        None,
        "",
        "u1",
        "u3",
    }


def test_erasure_covers_linked_anonymous_events_and_survives_crash_and_replay(
    spark, tmp_path
):
    events = [
        event(1, product="before", user=""),
        event(2, product="own", user="gone"),
        event(3, "search"),
        event(4, product="theirs", user="stays"),
    ]
    target = str(tmp_path / "store")
    requests = [{"request_id": 0, "user_id": "gone"}]
    shop = write_shop(tmp_path / "a", shop_events=events, erasure_requests=requests)
    with simulate_previous_run():
        stored.user_product_counts_merge(spark, shop, target)
    with stopped_at_commit(2), pytest.raises(SimulatedCrash):
        stored.erase_users(spark, shop, target)
    with pytest.warns(UserWarning, match="folders of earlier runs"):
        stored.erase_users(spark, shop, target)

    # The original input is no longer available, and the next batch replays an erased event.
    next_batch = with_batch_day(1, events[1], event(5, CARTED, "theirs"))
    next_shop = write_shop(tmp_path / "b", shop_event_batches=next_batch)
    assert dict(to_tuples(stored.path_frequency_refresh(spark, next_shop, target))) == {
        "[theirs, shoe] -> [theirs, shoe, Cart]": 1
    }
    counts_df = stored.user_product_counts_merge(spark, next_shop, target)
    assert to_tuples(counts_df) == [("stays", "theirs", 0, 1, 0, 0)]


def test_incremental_expiration_matches_full_recompute(spark, odd_shop, tmp_path):
    initial_load = write_shop(
        tmp_path / "a", shop_events=generate_edge_case_tables(seed=1)["shop_events"]
    )
    target = str(tmp_path / "store")
    stored.expire_old_events(
        spark, initial_load, target, START + timedelta(days=12, seconds=2)
    )
    result = stored.expire_old_events(spark, odd_shop, target)
    assert_matches_sql(result, odd_shop, stored_sql.EXPIRE_OLD_EVENTS)


def test_batch_extends_open_path_but_cannot_modify_expired_views(spark, tmp_path):
    events = [
        event(1, CARTED, "old", section="Old"),
        event(2, product="open", section="Old"),
    ]
    batch = with_batch_day(1, event(2, minute=30), event(3), event(20, CARTED, "new"))
    shop = write_shop(tmp_path / "shop", shop_events=events, shop_event_batches=batch)
    target = str(tmp_path / "store")

    result = stored.expire_old_events(
        spark, shop, target, START + timedelta(minutes=10)
    )

    assert set(to_tuples(result.select("seq", "path"))) == {
        (20, None),
        (None, "[old, shoe, Cart]"),
        (None, "[open, shoe] -> [new, shoe, Cart]"),
    }
    assert sorted(to_tuples(Store(spark, target).read(ledger.QUARANTINE)[["seq"]])) == [
        (2,),
        (3,),
    ]
    assert "Old" not in read_distinct_values_from_files(target, "section")


def test_single_day_backfill_pushes_time_filter_down_to_every_scan(spark, odd_shop):
    day = date(2025, 3, 15)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": 999}
    ), plans_written() as plans:
        stored.daily_path_backfill(spark, odd_shop, first_day=day, last_day=day)
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "shop_events.parquet" in line
    ]
    assert len(scans) == 3
    assert all(
        re.search(r"PushedFilters: .*Than(OrEqual)?\(received_at", scan)
        for scan in scans
    )


def test_backfill_by_date_range_matches_full_backfill(
    spark, odd_shop, tmp_path, sliced
):
    target = str(tmp_path)
    stored.daily_path_backfill(spark, odd_shop, target, first_day=date(2025, 3, 15))
    first_run_files = list_files_by_day(spark, target, DAILY_PATHS)
    result = stored.daily_path_backfill(
        spark, odd_shop, target, last_day=date(2025, 3, 14)
    )

    assert_matches_sql(result, odd_shop, stored_sql.DAILY_PATH_BACKFILL)
    assert min(first_run_files) == "2025-03-15"
    assert (
        first_run_files.items() <= list_files_by_day(spark, target, DAILY_PATHS).items()
    )


def test_resumed_backfill_skips_committed_partitions(spark, odd_shop, tmp_path):
    events_df = read_events(spark, odd_shop)
    target = str(tmp_path)
    with stopped_at_commit(2), pytest.raises(SimulatedCrash):
        backfill_daily_paths(events_df, Store(spark, target), days_per_commit=5)
    committed_files = list_files_by_day(spark, target, DAILY_PATHS)

    result = backfill_daily_paths(events_df, Store(spark, target))

    assert_matches_sql(format_paths(result), odd_shop, stored_sql.DAILY_PATH_BACKFILL)
    assert len(committed_files) == 5
    assert (
        committed_files.items() <= list_files_by_day(spark, target, DAILY_PATHS).items()
    )


def test_backfill_rerun_drops_partition_with_no_remaining_paths(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    cart_add = event(2, CARTED, minute=MINUTES_PER_DAY)
    backfill_daily_paths(make_events_df(spark, [event(1, minute=0), cart_add]), store)
    assert store.partitions(DAILY_PATHS) == {"2025-03-08"}
    backfill_daily_paths(make_events_df(spark, [cart_add]), store)
    assert store.partitions(DAILY_PATHS) == {"2025-03-09"}
