"""Step-level operators for navigation paths.

These operators never collect a path into a single row or task, so they tolerate extreme skew, such
as a crawler whose consecutive views make up much of the table. All require non-null timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, is_kind, event_order_key
from shoptrail.operators.measures import (
    Measure,
    count_before,
    first_after,
    last_before,
    next_row,
    next_rows,
    previous_row,
)
from shoptrail.operators.once import with_pushdown_barrier
from shoptrail.operators.paths import build_path_timeline
from shoptrail.operators.timeline import Timeline

# Composite key that identifies a path. A hot visitor's timeline may be split into several parts,
# and segment numbering restarts in each part.
PATH_KEY = ("anonymous_id", "part", "segment")


def segment_number() -> Measure:
    """Count the preceding non-view events. All steps of a path share this value."""
    return count_before(~is_kind(VIEW))


def is_entry() -> Measure:
    """Return whether the step is the first in its path."""
    return previous_row("kind").then(lambda previous: ~previous.kind.eqNullSafe(VIEW))


def next_step(*columns: str) -> Measure:
    """Return ``kind`` and the given columns of the next step, or null for a path's last step."""
    return next_row("kind", *columns).then(
        lambda next_event: F.when(
            is_kind(VIEW) & next_event.kind.isin(VIEW, CART), next_event
        )
    )


def closing_cart() -> Measure:
    """Return a struct with the ``product_id`` of the cart add ending the path, or null if none."""
    end_event = F.when(~is_kind(VIEW), F.struct("kind", "product_id"))

    def keep_if_cart(next_end_event: Column) -> Column:
        path_end = F.coalesce(end_event, next_end_event)
        return F.when(path_end.kind == CART, path_end)

    return first_after(end_event).then(keep_if_cart)


def path_steps(
    events: DataFrame, timeline: Timeline | None = None, **measures: Measure
) -> DataFrame:
    """Return views and cart adds with the ``PATH_KEY`` columns and one column per measure.

    Measures must depend only on the step's path and the event that ends it.
    """
    timeline = timeline or build_path_timeline(events)
    measured_df = timeline.scan_stretches(events, segment=segment_number(), **measures)
    return _with_part(timeline, measured_df).filter(is_kind(VIEW, CART))


def steps_with_lookahead(
    events: DataFrame, limit: int, timeline: Timeline | None = None, **measures: Measure
) -> DataFrame:
    """Like :func:`path_steps`, but add an ``ahead`` array of up to ``limit`` next steps in the path.

    Each element is a struct of ``kind`` and ``product_id``.
    """
    steps = path_steps(
        events, timeline, ahead=next_rows(limit, "kind", "product_id"), **measures
    )
    ahead_size = F.when(~is_kind(VIEW), 0)
    for index in range(limit):
        kind = F.get("ahead", index).kind
        ahead_size = ahead_size.when(kind != VIEW, index + (kind == CART).cast("int"))
    return with_pushdown_barrier(
        steps, "ahead", F.slice("ahead", 1, ahead_size.otherwise(limit))
    )


def numbered_steps(
    events: DataFrame,
    condition: Column | None = None,
    timeline: Timeline | None = None,
    **measures: Measure,
) -> DataFrame:
    """Like :func:`path_steps`, but keep only steps matching ``condition``, numbered per path.

    ``depth`` is the 1-based position among the path's matching steps. ``final_depth`` is their
    total count, or null for a run of views with no terminating event. With a per-visitor
    ``timeline`` without ``cut_after``, each visitor has a single part, so ``segment`` counts from
    the visitor's first event.
    """
    condition = is_kind(VIEW, CART) if condition is None else condition
    timeline = timeline or build_path_timeline(events)
    running_count = count_before(condition).then(
        lambda prior: prior + condition.cast("int")
    )
    counted_df = timeline.scan_stretches(
        events, segment=segment_number(), tally=running_count, **measures
    )
    end_count = F.when(~is_kind(VIEW), F.col("tally"))
    bounds_df = timeline.scan_stretches(
        counted_df,
        opening=last_before(end_count).then(
            lambda prev_count: F.coalesce(prev_count, F.lit(0))
        ),
        closing=first_after(end_count).then(
            lambda next_count: F.coalesce(end_count, next_count)
        ),
    )
    offset = F.col("opening")
    return (
        _with_part(timeline, bounds_df)
        .filter(condition)
        .withColumns(
            {"depth": F.col("tally") - offset, "final_depth": F.col("closing") - offset}
        )
        .drop("tally", "opening", "closing")
    )


def summarize_paths(events: DataFrame) -> DataFrame:
    """Return one fixed-size row per path: view count, time range, entry section and cart type."""
    return (
        path_steps(events)
        .groupBy(*PATH_KEY)
        .agg(
            F.count_if(is_kind(VIEW)).alias("views"),
            F.bool_or(is_kind(CART)).alias("carted"),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.min_by("section", event_order_key()).alias("entry_section"),
            F.max(F.when(is_kind(CART), F.col("product_type"))).alias("cart_type"),
        )
    )


def _with_part(timeline: Timeline, df: DataFrame) -> DataFrame:
    if timeline.hot_keys and timeline.cuts_cleanly:
        return df.withColumnRenamed(timeline.slice_column, "part")
    return timeline.unsliced(df).withColumn("part", F.lit(None).cast("long"))
