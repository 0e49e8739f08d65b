"""Visitor timelines and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, ORDER, OTHER, VIEW, empty_as_null, is_kind
from shoptrail.functions.times import VISIT_TIMEOUT, to_micros, micros_between
from shoptrail.operators.filters import filter_timestamped
from shoptrail.operators.measures import count_before, previous_row
from shoptrail.operators.paths import VISITOR_KEY
from shoptrail.operators.steps import segment_number
from shoptrail.operators.timeline import TIME_ORDER, Timeline, scan
from shoptrail.sources.scratch import materialize


def assign_timeline_positions(events: DataFrame) -> DataFrame:
    """Assign each timestamped event a ``position`` and ``segment`` on its visitor's timeline.

    ``kind`` is normalized to the values that paths distinguish: view, cart or other.
    ``gap_micros`` is the time since the visitor's previous event.
    """
    scanned = scan(
        filter_timestamped(events),
        VISITOR_KEY,
        earlier=count_before(),
        segment=segment_number(),
        previous=previous_row("received_at"),
    )
    return scanned.select(
        "seq",
        "anonymous_id",
        (F.col("earlier") + 1).alias("position"),
        F.when(is_kind(VIEW, CART), F.col("kind")).otherwise(OTHER).alias("kind"),
        "segment",
        micros_between("previous.received_at", "received_at").alias("gap_micros"),
    )


def collect_event_pages(
    events: DataFrame,
    key: str,
    item: Column,
    order: tuple[str, ...] = TIME_ORDER,
    page_size: int = 1000,
) -> DataFrame:
    """Collect ``item`` from each key's events into ordered arrays named ``events``.

    A key with more than ``page_size`` events is split across rows with a 1-based ``page`` number,
    which bounds row size without dropping events.
    """
    items = materialize(events.select(key, *order, item.alias("item")))
    numbered = Timeline(items, [key], order).scan(items, earlier=count_before())
    page = F.floor(F.col("earlier") / page_size) + 1
    return numbered.groupBy(key, page.alias("page")).agg(
        F.count("*").alias("event_count"),
        F.sort_array(F.collect_list(F.struct("earlier", "item")))["item"].alias(
            "events"
        ),
    )


def visit_aggregates() -> list[Column]:
    """Return aggregate expressions for start time, end time, and total and per-kind event counts."""
    return [
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(is_kind(VIEW)).alias("views"),
        F.count_if(is_kind(CART)).alias("carts"),
        F.count_if(is_kind(ORDER)).alias("orders"),
    ]


def summarize_sessions(
    events: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Sessionize events into one row per visit, splitting on gaps of at least ``timeout``.

    ``entry_section`` is the visit's first section and ``user_id`` is its last non-empty user ID.

    Events are read and shuffled once. For hot keys, visits are pre-aggregated within each timeline
    slice, and only the first and last visit of each slice are merged across slice boundaries.
    """
    timestamped = filter_timestamped(events)
    timeline = Timeline(timestamped, VISITOR_KEY)
    frames = timeline.frames
    gap_micros = micros_between(
        F.lag("received_at").over(frames.ordered), "received_at"
    )
    sessionized = (
        timeline.sliced(timestamped)
        .withColumn("opens", F.coalesce(gap_micros >= to_micros(timeout), F.lit(True)))
        .withColumn("session_no", F.count_if("opens").over(frames.ordered))
        .withColumn("viewed", F.when(is_kind(VIEW), empty_as_null("product_id")))
    )
    aggregates = [
        *visit_aggregates(),
        F.count_distinct("viewed").alias("products_viewed"),
        F.min(_with_order_key(F.col("section"))).alias("entry_section"),
        F.max(_with_order_key(empty_as_null("user_id"))).alias("user_id"),
    ]
    unwrapped_cols = {
        name: F.col(name)["value"] for name in ("entry_section", "user_id")
    }
    if not timeline.hot_keys:
        return (
            sessionized.groupBy(*VISITOR_KEY, "session_no")
            .agg(*aggregates)
            .withColumns(unwrapped_cols)
        )

    is_boundary_visit = F.col("session_no").isin(
        F.lit(1), F.max("session_no").over(frames.whole)
    )
    partial_visits = (
        sessionized.withColumn(
            "at_edge", F.isnotnull(timeline.slice_column) & is_boundary_visit
        )
        # Group boundary visits by product so that merging them does not double-count products.
        .withColumn("product", F.when(F.col("at_edge"), F.col("viewed")))
        .groupBy(*timeline.partition, "session_no", "at_edge", "product")
        .agg(*aggregates)
        .withColumnRenamed(timeline.slice_column, "slice")
    )
    return _number_visits_across_slices(
        materialize(partial_visits), timeout
    ).withColumns(unwrapped_cols)


def merged_visit_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial :func:`visit_aggregates` results."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("events", "views", "carts", "orders")),
    ]


def _with_order_key(value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(*TIME_ORDER, value.alias("value")))


def _number_visits_across_slices(
    partial_visits: DataFrame, timeout: timedelta
) -> DataFrame:
    """Renumber visits across slices and merge those that span a slice boundary.

    The sample size bounds the number of slices, so their offsets are small enough to broadcast.
    """
    slice_window = Window.partitionBy(*VISITOR_KEY).orderBy("slice")
    is_continuation = micros_between(
        F.lag("ended_at").over(slice_window), "started_at"
    ) < to_micros(timeout)
    prior_visit_count = F.sum("visits").over(slice_window) - F.col("visits")
    offsets = (
        partial_visits.filter("at_edge")
        .groupBy(*VISITOR_KEY, "slice")
        .agg(*merged_visit_aggregates(), F.max("session_no").alias("visits"))
        .withColumn("continues", is_continuation)
        .select(
            "slice",
            (prior_visit_count - F.count_if("continues").over(slice_window)).alias(
                "offset"
            ),
        )
    )
    offsets = F.broadcast(
        partial_visits.sparkSession.createDataFrame(offsets.toArrow())
    )
    renumbered = partial_visits.join(offsets, "slice", "left").withColumn(
        "session_no", F.col("session_no") + F.zeroifnull("offset")
    )
    merged = (
        renumbered.filter("at_edge")
        .groupBy(*VISITOR_KEY, "session_no")
        .agg(
            *merged_visit_aggregates(),
            F.count_distinct("product").alias("products_viewed"),
            F.min("entry_section").alias("entry_section"),
            F.max("user_id").alias("user_id"),
        )
    )
    return merged.unionByName(
        renumbered.filter(~F.col("at_edge")).select(*merged.columns)
    )
