"""Incremental maintenance of the path frequency table.

An update processes only the affected visitors, and only the timeline segments around the changed
events. It retracts the old paths in those segments and adds the new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.maintenance.deliveries import TableMaintainer, EventHistory
from shoptrail.operators.changes import (
    filter_affected_events,
    changed_paths,
    mark_added,
    stretch_timeline,
)
from shoptrail.operators.filters import filter_browsing_events
from shoptrail.operators.merge import merge_counts
from shoptrail.operators.paths import (
    PATH_INPUT_COLUMNS,
    STEPS_TYPE,
    VISITOR_KEY,
    count_paths,
    find_paths,
)
from shoptrail.operators.sieve import BloomFilter
from shoptrail.operators.skew import HotKeys, join_skewed_lookup, salted_join
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import Store, Table
from shoptrail.sources.tables import EVENT_COLUMNS

PATH_INPUT_SCHEMA = ", ".join(
    f"{name} {EVENT_COLUMNS[name]}" for name in PATH_INPUT_COLUMNS
)

PATH_COUNTS = Table(
    "path_frequency",
    f"steps {STEPS_TYPE}, frequency bigint",
    bucket_by=("steps",),
    counts=("frequency",),
)

# The visitors whose paths are not counted.
EXCLUDED_VISITORS = Table("excluded_visitors", "anonymous_id string")

# Each visitor's trailing expired views, retained because a later delivery may extend their path.
EXPIRED_RUNS = Table("expired_runs", PATH_INPUT_SCHEMA)


def frequency_changes(affected_events: DataFrame, updates: int = 1) -> DataFrame:
    """Return the nonzero ``frequency`` deltas per ``update`` and ``steps`` for affected events."""
    # Use one conditional sum per update, so the steps are shuffled once rather than per update.
    deltas = (
        F.struct(
            F.lit(update).alias("update"),
            F.sum(F.when(F.col("update") == update, F.col("sign"))).alias("frequency"),
        )
        for update in range(1, updates + 1)
    )
    return (
        changed_paths(affected_events, updates)
        .groupBy("steps")
        .agg(F.array(*deltas).alias("gains"))
        .select("steps", F.inline("gains"))
        .filter(F.col("frequency") != 0)
    )


def read_visitor_timelines(
    store: Store, history: EventHistory, visitors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Read the path input events for ``visitors``, joined with the columns of ``visitors``."""
    return salted_join(
        _read_prefiltered_timelines(store, history, visitors), visitors, hot_keys
    )


def _read_prefiltered_timelines(
    store: Store, history: EventHistory, visitors: DataFrame
) -> DataFrame:
    """Read the full timelines of ``visitors``, plus any Bloom filter false positives."""
    bloom_filter = BloomFilter(visitors, *VISITOR_KEY)
    events = history.current(
        bloom_filter.passing(filter_browsing_events(history.versions))
    )
    expired_views = bloom_filter.passing(store.read(EXPIRED_RUNS))
    return events.select(*expired_views.columns).unionByName(expired_views)


def _filter_countable_events(store: Store, events: DataFrame) -> DataFrame:
    return join_skewed_lookup(
        filter_browsing_events(events),
        store.read(EXCLUDED_VISITORS),
        *VISITOR_KEY,
        how="left_anti",
    )


def _load(store: Store, events: DataFrame) -> None:
    store.load(
        PATH_COUNTS, count_paths(find_paths(_filter_countable_events(store, events)))
    )


def _find_changes(
    store: Store, history: EventHistory, changed: DataFrame, updates: int
) -> DataFrame:
    changed = materialize(
        _filter_countable_events(store, changed).select(
            *PATH_INPUT_COLUMNS, "since", "until"
        )
    )
    timelines = _read_prefiltered_timelines(store, history, changed)
    bloom_filter = BloomFilter(changed, "seq")
    false_positives = bloom_filter.passing(timelines).join(
        changed.select("seq"), "seq", "left_anti"
    )
    events = mark_added(
        bloom_filter.failing(timelines).unionByName(false_positives), 0
    ).unionByName(changed)
    affected_events = filter_affected_events(events, stretch_timeline(events))
    return frequency_changes(materialize(affected_events), updates)


def _merge(store: Store, changes: DataFrame, rewrite: bool) -> None:
    merge_counts(store, PATH_COUNTS, changes, rewrite)


FOLLOWER = TableMaintainer(
    table=PATH_COUNTS, load=_load, find_changes=_find_changes, merge=_merge
)
