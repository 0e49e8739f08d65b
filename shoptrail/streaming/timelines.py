"""Event state that streaming jobs retain to update paths incrementally.

A run of views can be arbitrarily long, but a micro-batch should not scan the full history. Events
are therefore partitioned by ``filed_day``, a day by which their run had ended, rather than by event
date. Until the run ends, they stay in ``OPEN_RUNS``. ``filed_day`` is non-decreasing along a
timeline and changes only at path boundaries. A new event can thus only affect its visitor's rows in
that day's partition, the visitor's next partition, or ``OPEN_RUNS``. ``VISITOR_DAY_INDEX`` locates
those partitions, so an event that arrives a year late reads two days of history, not the full year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_kind
from shoptrail.functions.times import utc_day
from shoptrail.maintenance.path_counts import PATH_INPUT_SCHEMA
from shoptrail.operators.changes import (
    ADDED,
    REMOVED,
    filter_affected_events,
    mark_added,
    stretch_timeline,
)
from shoptrail.operators.measures import first_after
from shoptrail.operators.merge import merge_counts, summed
from shoptrail.operators.paths import PATH_INPUT_COLUMNS, VISITOR_KEY
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import Store, Table

TIMELINE_EVENTS = Table(
    "filed_events", f"{PATH_INPUT_SCHEMA}, filed_day date", "filed_day"
)
VISITOR_DAY_INDEX = Table("filed_days", "anonymous_id string, filed_day date")
OPEN_RUNS = Table(
    "open_runs",
    f"{PATH_INPUT_SCHEMA}, sign bigint",
    bucket_by=VISITOR_KEY,
    counts=("sign",),
)


def merge_into_timelines(new_events: DataFrame, store: Store) -> DataFrame:
    """Merge new events into the stored timelines and return the affected timeline segments."""
    new_events = mark_added(new_events.select(*PATH_INPUT_COLUMNS), 1)
    events = _union_by_name(
        mark_added(_read_affected_events(new_events, store), 0), new_events
    )
    run_end_day = F.when(~is_kind(VIEW), utc_day("received_at"))
    annotated_events = filter_affected_events(
        events,
        stretch_timeline(events),
        next_filed_day=first_after("filed_day"),
        next_ending_day=first_after(run_end_day),
    )
    affected_events = materialize(
        annotated_events.select(
            *new_events.columns,
            F.isnull("filed_day").alias("unfiled"),
            F.coalesce("next_filed_day", run_end_day, "next_ending_day").alias(
                "filed_day"
            ),
        )
    )

    pending_events = affected_events.filter("unfiled")
    is_new = F.col("since") > 0
    is_open = F.isnull("filed_day")
    store.write(TIMELINE_EVENTS, pending_events.filter(~is_open))
    store.write(
        VISITOR_DAY_INDEX,
        pending_events.filter(~is_open).select(*VISITOR_KEY, "filed_day").distinct(),
    )
    sign = (
        F.when(is_new & is_open, ADDED).when(~is_new & ~is_open, REMOVED).otherwise(0)
    )
    merge_counts(
        store, OPEN_RUNS, pending_events.select(*PATH_INPUT_COLUMNS, sign.alias("sign"))
    )
    return affected_events.select(*new_events.columns)


def _read_affected_events(new_events: DataFrame, store: Store) -> DataFrame:
    """Read the stored events, with ``filed_day``, of every path that ``new_events`` can affect."""
    open_runs = store.read(OPEN_RUNS, store.touched(OPEN_RUNS, new_events))
    if not store.partitions(VISITOR_DAY_INDEX):
        return _union_by_name(store.read(TIMELINE_EVENTS), open_runs.drop("sign"))
    new_visitor_days = new_events.select(
        *VISITOR_KEY, utc_day("received_at").alias("filed_day")
    ).distinct()
    min_epoch_day = F.lit(
        new_events.select(F.unix_date(utc_day(F.min("received_at")))).first()[0]
    )
    day_index = store.read(VISITOR_DAY_INDEX).filter(
        F.col("filed_day") >= F.date_from_unix_date(min_epoch_day)
    )
    follows_new_event = F.lag("arrived").over(
        Window.partitionBy(*VISITOR_KEY).orderBy("filed_day")
    )
    affected_days = materialize(
        join_skewed_lookup(day_index, new_visitor_days, *VISITOR_KEY, how="left_semi")
        .unionByName(
            new_visitor_days.withColumn("arrived", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*VISITOR_KEY, "filed_day")
        .agg(
            F.max("arrived").alias("arrived"),
            F.bool_or(F.isnull("arrived")).alias("filed"),
        )
        .withColumn("reached", F.col("arrived") | follows_new_event)
        .filter("filed AND reached")
    )
    stored_events = store.read(
        TIMELINE_EVENTS, store.touched(TIMELINE_EVENTS, affected_days)
    )
    return materialize(
        _union_by_name(
            join_skewed_lookup(
                stored_events, affected_days, *VISITOR_KEY, "filed_day", how="left_semi"
            ),
            summed(
                OPEN_RUNS,
                join_skewed_lookup(
                    open_runs, new_visitor_days, *VISITOR_KEY, how="left_semi"
                ),
            ).drop("sign"),
        )
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
