"""Streaming jobs that count impressions, views, cart adds and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_day
from shoptrail.maintenance.counters import USER_PRODUCT_COUNTS
from shoptrail.operators.decode import COUNTER_KEYS, LENIENT, decode_events
from shoptrail.operators.filters import filter_timestamped
from shoptrail.operators.merge import merge_counts, read_counts
from shoptrail.operators.touches import (
    COUNTERS,
    COUNTERS_SCHEMA,
    count_user_products,
    counters,
    with_interaction_count,
)
from shoptrail.sources.store import Table
from shoptrail.streaming.job import StreamJob, prepare_batch_lines

WINDOW_COUNTS = Table(
    "section_windows",
    f"window_start timestamp, section string, {COUNTERS_SCHEMA}, window_day date",
    "window_day",
    counts=tuple(COUNTERS),
)


def user_product_counter() -> StreamJob:
    """Build a job that maintains user-product counters from log lines, dropping malformed ones."""

    def aggregate_batch(lines: DataFrame) -> DataFrame:
        return count_user_products(
            decode_events(prepare_batch_lines(lines), LENIENT, COUNTER_KEYS)
        )

    return StreamJob(
        name="counters",
        condense=aggregate_batch,
        apply=lambda counts, store: merge_counts(store, USER_PRODUCT_COUNTS, counts),
        result=lambda store: read_counts(store, USER_PRODUCT_COUNTS),
    )


def section_monitor(length: str = "1 hour", slide: str = "15 minutes") -> StreamJob:
    """Build a job that maintains sliding-window event counters per page section.

    Each micro-batch is aggregated independently and merged into the stored windows, so arbitrarily
    late events are counted and Spark's state store is not used.
    """

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return (
            events.groupBy(F.window("received_at", length, slide), "section")
            .agg(*counters(F.col("touches")))
            .select(F.col("window.start").alias("window_start"), "section", *COUNTERS)
            .withColumn("window_day", utc_day("window_start"))
        )

    def prepare_events(events: DataFrame) -> DataFrame:
        return with_interaction_count(filter_timestamped(events)).select(
            "received_at", "section", "kind", "touches"
        )

    return StreamJob(
        name=f"section windows of {length}, every {slide}",
        prepare=prepare_events,
        condense=aggregate_batch,
        apply=lambda counts, store: merge_counts(store, WINDOW_COUNTS, counts),
        result=lambda store: read_counts(store, WINDOW_COUNTS).drop("window_day"),
    )
