"""Incremental path changes caused by added and removed events.

Events change in *updates*, numbered from 1. Each event carries ``since``, the update that added it
(0 if it already existed), and ``until``, the update that removed it (null if none did).

An unchanged non-view event ends a path both before and after every update, so such events split a
timeline into independent segments (*stretches*). Only the segments that contain a change are
recomputed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_kind
from shoptrail.operators.measures import Measure, first_after, last_before
from shoptrail.operators.paths import VISITOR_KEY, find_paths
from shoptrail.operators.timeline import Timeline

ADDED, REMOVED = 1, -1


def mark_added(events: DataFrame, update: int) -> DataFrame:
    """Mark events as added by ``update`` (0 for pre-existing events) and never removed."""
    return events.withColumns(
        {"since": F.lit(update), "until": F.lit(None).cast("int")}
    )


def signed_changes(df: DataFrame, num_updates: int) -> DataFrame:
    """Emit each row with ``sign`` +1 for the ``update`` adding it and -1 for the one removing it."""
    update_signs = F.stack(F.lit(2), "since", F.lit(ADDED), "until", F.lit(REMOVED))
    changes = df.select("*", update_signs.alias("update", "sign")).drop(
        "since", "until"
    )
    return changes.filter(F.col("update").between(1, num_updates))


def stretch_timeline(events: DataFrame) -> Timeline:
    """Build a timeline that splits hot visitors at segment boundaries where possible."""
    return Timeline(events, VISITOR_KEY, cut_after=~_is_changed() & ~is_kind(VIEW))


def filter_affected_events(
    events: DataFrame, timeline: Timeline, **measures: Measure
) -> DataFrame:
    """Keep the events in segments that contain a change, with measures over those segments."""
    change_marker = F.when(_is_changed(), True).when(~is_kind(VIEW), False)
    scanned = timeline.scan_stretches(
        events,
        change_before=last_before(change_marker),
        change_after=first_after(change_marker),
        **measures
    )
    affected_events = scanned.filter(
        F.col("change_before") | F.coalesce(change_marker, "change_after")
    )
    return timeline.unsliced(affected_events).drop("change_before", "change_after")


def changed_paths(
    affected_events: DataFrame, num_updates: int = 1, timeout: timedelta | None = None
) -> DataFrame:
    """Return the affected paths, with ``sign`` -1 before each ``update`` and +1 after it."""
    versions = F.sequence("since", F.coalesce(F.col("until") - 1, F.lit(num_updates)))
    versioned_events = affected_events.withColumn("since", F.explode(versions))
    paths = find_paths(versioned_events, [*VISITOR_KEY, "since"], timeout)
    return signed_changes(paths.withColumn("until", F.col("since") + 1), num_updates)


def _is_changed() -> Column:
    return (F.col("since") > 0) | F.isnotnull("until")
