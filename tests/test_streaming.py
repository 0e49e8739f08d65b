"""Test that streaming results match batch results for any micro-batch split or restart point."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans import streams
from shoptrail.plans.catalog import QUERIES
from shoptrail.sources.store import Store
from shoptrail.streaming.ingest import LOGGED_EVENTS, QUARANTINE, log_ingester
from shoptrail.streaming.job import stream_lines
from shoptrail.streaming.timelines import TIMELINE_EVENTS
from shoptrail.streaming.visits import SESSIONS
from tests.support.compare import assert_matches_sql, get_reference_sql, to_tuples
from tests.support.shops import (
    CARTED,
    ORDERED,
    event,
    generate_edge_case_tables,
    write_rows,
)
from tests.support.stops import stopped_at_commit
from tests.support.stores import files_written, partitions_read

STREAMING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]
RAW_LOG_QUERIES = ("stream_ingest_log", "stream_user_product_counts")
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows to a new Parquet file in a table's folder."""

    def add_file(rows, table="shop_events"):
        folder = tmp_path / f"{table}.parquet"
        write_rows(folder / f"part-{len(list(folder.glob('*')))}.parquet", table, rows)

    return add_file


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a stream over the available files, reusing its state."""
    return lambda query: query(spark, str(tmp_path), str(tmp_path / "state"))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_after_late_rows_and_restarts(
    tmp_path, arrive, catch_up, name
):
    table = "event_lines" if name in RAW_LOG_QUERIES else "shop_events"
    rows = generate_edge_case_tables(seed=2)[table]
    query = QUERIES[name]

    arrive(rows[:300], table)
    with stopped_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        catch_up(query)
    arrive(rows[300:550], table)
    with stopped_at_commit(1), pytest.raises(StreamingQueryException):
        catch_up(query)
    arrive(rows[550:], table)

    assert_matches_sql(catch_up(query), tmp_path, get_reference_sql(name))


def test_hot_key_paths_are_independent_of_arrival_order(
    tmp_path, arrive, catch_up, sliced
):
    rows = generate_edge_case_tables(seed=3)["shop_events"]
    for batch in (rows[400::2], rows[:400], [], rows[401::2]):
        arrive(batch)
        result_df = catch_up(streams.stream_path_frequency)
    assert_matches_sql(result_df, tmp_path, get_reference_sql("stream_path_frequency"))


def test_old_open_path_is_extended_without_reading_old_partitions(arrive, catch_up):
    arrive([event(1, CARTED, "p0"), event(2, product="p1")])
    catch_up(streams.stream_path_frequency)

    arrive([event(3, CARTED, "p2", minute=90 * MINUTES_PER_DAY)])
    with partitions_read(TIMELINE_EVENTS) as days_read:
        counts = dict(to_tuples(catch_up(streams.stream_path_frequency)))

    assert counts == {"[p0, shoe, Cart]": 1, "[p1, shoe] -> [p2, shoe, Cart]": 1}
    assert days_read == [set()]


@pytest.mark.parametrize(
    ("name", "table", "days"),
    [
        ("stream_path_frequency", TIMELINE_EVENTS, {"2025-03-10", "2025-03-11"}),
        ("stream_finished_paths", TIMELINE_EVENTS, {"2025-03-10", "2025-03-11"}),
        ("stream_visitor_sessions", SESSIONS, {"2025-03-10"}),
    ],
)
def test_very_late_event_reads_and_writes_only_affected_partitions(
    tmp_path, arrive, catch_up, name, table, days
):
    arrive(
        [
            event(n, CARTED, visitor="ab"[n % 2], minute=n // 2 * MINUTES_PER_DAY)
            for n in range(40)
        ]
    )
    catch_up(QUERIES[name])

    arrive([event(99, minute=2 * MINUTES_PER_DAY + 5)])
    with partitions_read(table) as days_read, files_written(
        tmp_path / "state"
    ) as written:
        result_df = catch_up(QUERIES[name])

    assert_matches_sql(result_df, tmp_path, get_reference_sql(name))
    assert days_read[0] == days
    assert {
        file.parent.name[-10:] for file in written if "_day=" in file.parent.name
    } <= days
    assert sum(written.values()) <= 5


@pytest.mark.parametrize(
    "name",
    ["stream_user_product_counts", "stream_path_frequency", "stream_recently_viewed"],
)
def test_small_batch_has_low_write_amplification(large_shop, tmp_path, catch_up, name):
    table = f"{'event_lines' if name in RAW_LOG_QUERIES else 'shop_events'}.parquet"
    rows = pq.read_table(f"{large_shop}/{table}")
    folder = tmp_path / table
    folder.mkdir()
    pq.write_table(rows[:-200], folder / "first.parquet")
    catch_up(QUERIES[name])

    pq.write_table(rows[-200:], folder / "second.parquet")
    with files_written(tmp_path / "state") as written:
        result_df = catch_up(QUERIES[name])

    assert 0 < sum(written.values()) < 0.05 * result_df.count()
    assert_matches_sql(result_df, tmp_path, get_reference_sql(name))


def test_published_path_is_retracted_when_late_view_reopens_it(arrive, catch_up):
    def get_published_paths():
        return to_tuples(
            catch_up(streams.stream_finished_paths).select("ending", "path")
        )

    arrive(
        [event(1, minute=0), event(2, "search", visitor="b", minute=30, section=None)]
    )
    assert get_published_paths() == [("timeout", "[p1, shoe]")]
    arrive([event(3, product="p2", minute=10)])
    assert get_published_paths() == []
    arrive([event(4, "search", visitor="b", minute=40, section=None)])
    assert get_published_paths() == [("timeout", "[p1, shoe] -> [p2, shoe]")]


def test_cart_status_changes_from_pending_to_abandoned_to_ordered(arrive, catch_up):
    def get_status():
        return catch_up(streams.stream_cart_outcomes).first().status

    arrive(
        [
            event(1, CARTED, user="u", minute=0),
            event(2, "search", minute=MINUTES_PER_DAY),
        ]
    )
    assert get_status() == "pending"
    arrive([event(3, "search", minute=9 * MINUTES_PER_DAY)])
    assert get_status() == "abandoned"
    arrive([event(4, ORDERED, user="u", minute=MINUTES_PER_DAY)])
    assert get_status() == "ordered"


def test_late_event_merges_two_sessions_across_midnight(arrive, catch_up):
    arrive([event(1, minute=40), event(2, minute=90)])
    assert catch_up(streams.stream_visitor_sessions).count() == 2
    arrive([event(3, minute=65)])
    assert to_tuples(catch_up(streams.stream_visitor_sessions).select("events")) == [
        (3,)
    ]


def test_rejects_state_from_another_job_or_without_checkpoint(
    spark, tmp_path, arrive, catch_up
):
    arrive([event(1)])
    catch_up(streams.stream_visitor_sessions)
    with pytest.raises(ValueError, match="holds the stream of visits"):
        catch_up(streams.stream_recently_viewed)

    copy_dir = shutil.copytree(
        tmp_path / "state" / "commits", tmp_path / "copy" / "commits"
    ).parent
    with pytest.raises(ValueError, match="checkpoint is gone"):
        streams.stream_visitor_sessions(spark, str(tmp_path), str(copy_dir))


def test_ingests_one_text_file_per_micro_batch(spark, tmp_path):
    log_dir = tmp_path / "log"
    state_dir = str(tmp_path / "state")
    log_dir.mkdir()
    # The malformed line is synthetic test data.
    (log_dir / "day 1.jsonl").write_text(
        '{"receivedAt":"2025-03-03T23:30:00.0-01:00"}\n\n {"cut\n'
    )
    (log_dir / "day+2.jsonl").write_text('{"event":"product_viewed"}\n')

    counts_df = log_ingester().catch_up(
        stream_lines(spark, str(log_dir), files_per_batch=1), state_dir
    )

    assert set(
        to_tuples(counts_df.select("file_name", "kind", "line_count", "timed"))
    ) == {
        ("day 1.jsonl", "other", 1, 1),
        ("day 1.jsonl", "blank", 1, 0),
        ("day 1.jsonl", "rejected", 1, 0),
        ("day+2.jsonl", "view", 1, 0),
    }
    store = Store(spark, state_dir)
    assert store.note("batch_id") == 1
    assert "2025-03-04" in store.partitions(LOGGED_EVENTS)
    assert store.read(QUARANTINE).first().line == ' {"cut'
