"""Backfill the daily path frequency table by date range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, event_order_key
from shoptrail.functions.times import DAY, EPOCH, to_micros, utc_day
from shoptrail.operators.filters import filter_browsing_events
from shoptrail.operators.paths import (
    PATH_INPUT_COLUMNS,
    STEPS_TYPE,
    VISITOR_KEY,
    count_paths,
    find_paths,
)
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.store import Store, Table, collect_partitions

DAILY_PATHS = Table(
    "daily_paths", f"path_day date, steps {STEPS_TYPE}, frequency bigint", "path_day"
)


def backfill_daily_paths(
    events: DataFrame,
    store: Store,
    start_date: date | None = None,
    end_date: date | None = None,
    days_per_commit: int = 14,
) -> DataFrame:
    """Backfill ``start_date`` through ``end_date`` (all dates by default) and return the table.

    A path is assigned to the UTC date of its first step and is never split at midnight, so the
    result does not depend on how dates are divided between runs. Partitions in the range are
    overwritten and all others are unchanged. Each commit checkpoints the pending days, so an
    interrupted run resumes with only those.
    """
    store.claim("daily path counts")
    start_date, end_date = start_date or date.min, end_date or date.max
    run_key = f"{start_date}..{end_date}"
    unfinished_runs = store.note("unfinished", {})
    other_runs = {key: days for key, days in unfinished_runs.items() if key != run_key}
    if run_key in unfinished_runs:
        start_date = date.fromisoformat(unfinished_runs[run_key][0])

    with scratch_scope():
        path_events = filter_browsing_events(events).select(*PATH_INPUT_COLUMNS)
        if (start_date, end_date) != (date.min, date.max):
            path_events = materialize(
                _with_boundary_events(path_events, start_date, end_date)
            )
        paths = find_paths(path_events).withColumn("path_day", utc_day("started_at"))
        in_range = F.col("started_at").between(*_day_range_bounds(start_date, end_date))
        counts = materialize(count_paths(paths.filter(in_range), "path_day"))
        partitions = collect_partitions(counts, "path_day") | store.partitions(
            DAILY_PATHS
        )
        pending_days = sorted(
            day for day in partitions if str(start_date) <= day <= str(end_date)
        )
        while pending_days:
            batch, pending_days = (
                pending_days[:days_per_commit],
                pending_days[days_per_commit:],
            )
            store.write(
                DAILY_PATHS,
                counts.filter(F.col("path_day").isin(batch)),
                replacing=batch,
            )
            store.commit(
                unfinished=other_runs
                | ({run_key: pending_days} if pending_days else {})
            )
    return store.read(DAILY_PATHS)


def _with_boundary_events(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the events in a date range, plus those outside it that determine path boundaries.

    Paths have no inactivity timeout, so boundary events can be arbitrarily far from the range. They
    are each visitor's last preceding event, of which only the kind is used, and the later events of
    visitors whose last path is still open. The periods before, within and after the range are each
    scanned once, with predicate pushdown.
    """
    event_time, (start, end) = F.col("received_at"), _day_range_bounds(
        start_date, end_date
    )
    range_events = materialize(events.filter(event_time.between(start, end)))
    boundaries = range_events.groupBy(*VISITOR_KEY).agg(
        F.min_by("kind", event_order_key()).isin(VIEW, CART).alias("may_continue"),
        (F.max_by("kind", event_order_key()) == VIEW).alias("is_open"),
    )
    earlier = (
        join_skewed_lookup(
            events.filter(event_time < start),
            boundaries.filter("may_continue"),
            *VISITOR_KEY,
            how="left_semi",
        )
        .groupBy(*VISITOR_KEY)
        .agg(F.max(F.struct("received_at", "seq", "kind")).alias("last"))
        .select(*VISITOR_KEY, "last.*")
    )
    later = join_skewed_lookup(
        events.filter(event_time > end),
        boundaries.filter("is_open"),
        *VISITOR_KEY,
        how="left_semi",
    )
    return range_events.unionByName(later).unionByName(
        earlier, allowMissingColumns=True
    )


def _day_range_bounds(start_date: date, end_date: date) -> tuple[Column, Column]:
    """Return timestamps for the first and last microsecond of an inclusive UTC date range."""
    start = to_micros(start_date - EPOCH.date())
    end = to_micros(end_date - EPOCH.date() + DAY) - 1
    return F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
