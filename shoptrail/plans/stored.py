"""Queries that maintain stored tables incrementally. Reruns with the same ``target`` resume.

All queries except the backfill can share one ``target``, whose tables are then updated together.
"""

from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.maintenance import retention
from shoptrail.maintenance.backfill import backfill_daily_paths
from shoptrail.maintenance.counters import USER_PRODUCT_COUNTS
from shoptrail.maintenance.deliveries import Deliveries
from shoptrail.maintenance.event_table import EVENTS
from shoptrail.maintenance.exclusions import exclude_visitors
from shoptrail.maintenance.ledger import Ledger
from shoptrail.maintenance.path_counts import PATH_COUNTS
from shoptrail.models.robots import get_latest_labels
from shoptrail.operators.merge import read_counts
from shoptrail.operators.paths import format_paths
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.store import Store
from shoptrail.sources.tables import (
    read_deliveries,
    read_erasure_requests,
    read_events,
    read_labels,
)

# Default retention cutoff: events before this timestamp are expired.
RETENTION_CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)


def event_table_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each delivered batch into an event table partitioned by day, and return its rows."""
    ledger = _build_ledger(spark, data_dir, target).keep(EVENTS).catch_up()
    return ledger.store.read(EVENTS).select(
        "seq",
        "batch_day",
        "event_day",
        "anonymous_id",
        "user_id",
        "received_at",
        "event",
        "product_id",
        "product_type",
        "section",
        F.array_size("product_ids").cast("long").alias("listed"),
    )


def user_product_counts_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each delivered batch into the stored user-product counts."""
    ledger = _build_ledger(spark, data_dir, target).keep(USER_PRODUCT_COUNTS).catch_up()
    return read_counts(ledger.store, USER_PRODUCT_COUNTS)


def path_frequency_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the stored path frequencies with each delivered batch."""
    ledger = _build_ledger(spark, data_dir, target).keep(PATH_COUNTS).catch_up()
    return format_paths(read_counts(ledger.store, PATH_COUNTS))


def path_frequency_exclusions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Exclude labeled bots from stored path frequencies and restore visitors no longer flagged."""
    ledger = _build_ledger(spark, data_dir, target)
    exclude_visitors(
        ledger, get_latest_labels(read_labels(spark, data_dir)).filter("is_robot")
    )
    return format_paths(read_counts(ledger.catch_up().store, PATH_COUNTS))


def erase_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply user erasure requests to the stored events, counters and paths."""
    ledger = (
        _build_ledger(spark, data_dir, target).keep(*retention.ALL_TABLES).catch_up()
    )
    retention.erase_users(ledger, read_erasure_requests(spark, data_dir))
    return _union_ledger_tables(ledger.store)


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete stored events before ``cutoff`` but keep updating the all-time counters and paths."""
    ledger = _build_ledger(spark, data_dir, target)
    retention.expire_events(ledger, cutoff)
    return _union_ledger_tables(ledger.catch_up().store)


def daily_path_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill or recompute stored daily path frequencies for a date range (default: all days)."""
    events = read_events(spark, data_dir)
    return format_paths(
        backfill_daily_paths(events, _open_store(spark, target), first_day, last_day)
    )


def _union_ledger_tables(store: Store) -> DataFrame:
    """Union the ledger's three tables, adding a ``store`` column that names the source table."""
    tables = {
        "events": store.read(EVENTS).select("seq", "user_id", "product_id"),
        "counters": read_counts(store, USER_PRODUCT_COUNTS),
        "paths": format_paths(read_counts(store, PATH_COUNTS)),
    }
    tagged_tables = (
        df.select(F.lit(name).alias("store"), "*") for name, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    )


def _build_ledger(spark: SparkSession, data_dir: str, target: str | None) -> Ledger:
    deliveries = Deliveries(
        read_events(spark, data_dir), read_deliveries(spark, data_dir)
    )
    return Ledger(_open_store(spark, target), deliveries)


def _open_store(spark: SparkSession, target: str | None) -> Store:
    return Store(spark, target or scratch_path(spark, "store"))
