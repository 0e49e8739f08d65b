"""Per-visitor streaming jobs: sessionization and recently viewed products."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.visits import merged_visit_aggregates, visit_aggregates
from shoptrail.functions.events import VIEW, is_kind, event_order_key
from shoptrail.functions.times import (
    VISIT_TIMEOUT,
    to_micros,
    micros_between,
    period_number,
    add_duration,
    utc_day,
)
from shoptrail.operators.changes import ADDED, REMOVED
from shoptrail.operators.filters import filter_nonempty_ids, filter_timestamped
from shoptrail.operators.merge import (
    merge_counts,
    read_counts,
    read_resolved,
    summed,
    write_changes,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import Store, Table
from shoptrail.streaming.job import CommitMetadata, StreamJob

SESSIONS = Table(
    "sessions",
    "anonymous_id string, started_at timestamp, ended_at timestamp, "
    "events bigint, views bigint, carts bigint, orders bigint, end_day date, sign bigint",
    "end_day",
    counts=("sign",),
)
RECENT_VIEWS = Table(
    "recent_views",
    "anonymous_id string, rank bigint, product_id string, received_at timestamp, seq bigint, "
    "edition bigint",
    bucket_by=("anonymous_id",),
)


def session_tracker(timeout: timedelta = VISIT_TIMEOUT) -> StreamJob:
    """Build a job that sessionizes events, merging sessions that a late event connects.

    Events are pre-aggregated per visitor into tumbling windows of length ``timeout``, which cannot
    span two sessions. This leaves even the busiest visitor with a few dozen rows a day. These are
    merged with the visitor's stored sessions, and only changed sessions are written. Sessions are
    partitioned by end day; commit metadata records each partition's earliest start day for pruning.
    """

    def pre_aggregate(events: DataFrame) -> DataFrame:
        period = period_number("received_at", timeout).alias("period")
        return (
            events.groupBy("anonymous_id", period)
            .agg(*visit_aggregates())
            .drop("period")
        )

    def apply(partial_sessions: DataFrame, store: Store) -> CommitMetadata:
        first_days = dict(store.note("first_days", {}))
        affected_ranges = (
            _collect_date_ranges(partial_sessions, timeout) if first_days else []
        )
        affected_days = {
            last_day
            for last_day, first_day in first_days.items()
            if any(
                first_day <= end and start <= last_day for end, start in affected_ranges
            )
        }
        visitor_sessions = join_skewed_lookup(
            store.read(SESSIONS, affected_days),
            partial_sessions,
            "anonymous_id",
            how="left_semi",
        )
        stored = summed(SESSIONS, visitor_sessions).drop("end_day", "sign")
        merged = _merge_sessions(
            stored.unionByName(partial_sessions), timeout
        ).withColumn("sign", F.lit(ADDED))
        deltas = merged.unionByName(stored.withColumn("sign", F.lit(REMOVED)))
        changes = materialize(
            summed(SESSIONS, deltas).withColumn("end_day", utc_day("ended_at"))
        )
        merge_counts(store, SESSIONS, changes)
        for last_day, first_day in _collect_date_ranges(changes, timedelta(0)):
            first_days[last_day] = min(first_day, first_days.get(last_day, first_day))
        return {"first_days": first_days}

    return StreamJob(
        name=f"visits with the timeout {timeout}",
        prepare=lambda events: filter_timestamped(events).select(
            "anonymous_id", "received_at", "kind"
        ),
        condense=pre_aggregate,
        apply=apply,
        result=lambda store: read_counts(store, SESSIONS).drop("end_day", "sign"),
    )


def recent_view_tracker(count: int = 10) -> StreamJob:
    """Build a job that maintains each visitor's most recently viewed products from events.

    The top-N lists are the only state needed, since an evicted product can only return through a
    newer view. Each batch writes a new list version only for the visitors in that batch.
    """
    columns = ["anonymous_id", "product_id", "received_at", "seq"]

    def prepare(events: DataFrame) -> DataFrame:
        views = filter_nonempty_ids(
            filter_timestamped(events), "anonymous_id", "product_id"
        ).filter(is_kind(VIEW))
        return views.select(*columns)

    def apply(views: DataFrame, store: Store) -> None:
        latest_views = (
            store.read(RECENT_VIEWS, store.touched(RECENT_VIEWS, views))
            .join(views.select("anonymous_id").distinct(), "anonymous_id", "left_semi")
            .select(*columns)
            .unionByName(views)
            .groupBy("anonymous_id", "product_id")
            .agg(F.max(event_order_key()).alias("last"))
            .select("anonymous_id", "product_id", "last.*")
        )
        newest_first = [F.desc("received_at"), F.desc("seq")]
        recent_views = top_n_per_group(
            latest_views, ["anonymous_id"], newest_first, count
        )
        version = F.lit(store.note("batch_id", -1) + 1)
        write_changes(
            store,
            RECENT_VIEWS,
            recent_views.withColumn("edition", version),
            _keep_latest_versions,
        )

    def read_result(store: Store) -> DataFrame:
        return read_resolved(store, RECENT_VIEWS, _keep_latest_versions).select(
            "anonymous_id",
            "rank",
            "product_id",
            F.col("received_at").alias("viewed_at"),
        )

    name = f"each visitor's last {count} products"
    return StreamJob(name=name, prepare=prepare, apply=apply, result=read_result)


def _keep_latest_versions(lists: DataFrame) -> DataFrame:
    version_rank = F.rank().over(
        Window.partitionBy("anonymous_id").orderBy(F.desc("edition"))
    )
    return lists.withColumn("age", version_rank).filter("age = 1").drop("age")


def _collect_date_ranges(
    sessions: DataFrame, margin: timedelta
) -> list[tuple[str, str]]:
    """Collect (end day, earliest start day) pairs after padding each session by ``margin``."""
    last_day = utc_day(add_duration("ended_at", margin))
    first_day = utc_day(add_duration("started_at", -margin))
    return (
        sessions.groupBy(last_day.cast("string"))
        .agg(F.min(first_day).cast("string"))
        .collect()
    )


def _merge_sessions(sessions: DataFrame, timeout: timedelta) -> DataFrame:
    """Merge each visitor's sessions that overlap or are less than ``timeout`` apart."""
    visitor_window = Window.partitionBy("anonymous_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens",
            micros_between(previous_max_end, "started_at") >= to_micros(timeout),
        )
        .withColumn("visit", F.count_if("opens").over(visitor_window))
        .groupBy("anonymous_id", "visit")
        .agg(*merged_visit_aggregates())
        .drop("visit")
    )
