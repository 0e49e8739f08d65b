"""Incremental upserts into an event table partitioned by day.

An update rewrites only the partitions that contain superseded rows; a correction may move a row to
another partition. Insert-only partitions are appended to, and all others are left untouched. Nearly
all unchanged rows in a rewritten partition are copied between files without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_day
from shoptrail.maintenance.deliveries import TableMaintainer, EventHistory
from shoptrail.operators.changes import ADDED, REMOVED, signed_changes
from shoptrail.operators.sieve import BloomFilter
from shoptrail.sources.store import Store, Table
from shoptrail.sources.tables import EVENTS_SCHEMA

EVENTS = Table(
    "events", f"{EVENTS_SCHEMA}, batch_day date, event_day date", "event_day"
)


def _load(store: Store, events: DataFrame) -> None:
    store.load(EVENTS, events.withColumn("event_day", utc_day("received_at")))


def _find_changes(
    store: Store, history: EventHistory, changed: DataFrame, updates: int
) -> DataFrame:
    return signed_changes(changed, updates).withColumn(
        "event_day", utc_day("received_at")
    )


def _merge(store: Store, changes: DataFrame, rewrite: bool) -> None:
    deletes = changes.filter(F.col("sign") == REMOVED)
    affected_days = store.touched(EVENTS, deletes)
    existing = store.read(EVENTS, affected_days)
    bloom_filter = BloomFilter(deletes, "seq")
    false_positives = bloom_filter.passing(existing).join(
        deletes.select("seq"), "seq", "left_anti"
    )
    inserts = changes.filter(F.col("sign") == ADDED).drop("sign")
    store.write(
        EVENTS,
        false_positives.unionByName(inserts),
        replacing=affected_days,
        arranged=bloom_filter.failing(existing),
    )


FOLLOWER = TableMaintainer(
    table=EVENTS, load=_load, find_changes=_find_changes, merge=_merge
)
