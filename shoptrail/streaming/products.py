"""Streaming jobs for trending products and cart add outcomes."""

from datetime import timedelta
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, ORDER, VIEW, is_kind
from shoptrail.functions.times import DAY, HOUR, to_micros, period_start, utc_day
from shoptrail.operators.enrich import carts_with_order_time
from shoptrail.operators.filters import filter_nonempty_ids, filter_timestamped
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import Store, Table, collect_partitions
from shoptrail.streaming.job import (
    CommitMetadata,
    StreamJob,
    get_max_event_time,
    expand_days,
)

HOURLY_VIEWS = Table(
    "hourly_views",
    "hour_start timestamp, product_id string, views bigint, day date",
    "day",
)
RANKINGS = Table(
    "rankings",
    "hour_start timestamp, rank bigint, product_id string, views bigint, "
    "earlier_views bigint, day date",
    "day",
)

_PURCHASE_COLUMNS = (
    "seq bigint, user_id string, product_id string, received_at timestamp, kind string"
)
ORDERS = Table("orders", f"{_PURCHASE_COLUMNS}, day date", "day")
CART_ADDS = Table(
    "cart_adds",
    f"{_PURCHASE_COLUMNS}, status string, ordered_at timestamp, day date",
    "day",
)


def trend_tracker(count: int = 10) -> StreamJob:
    """Build a job that maintains each hour's most viewed products from events.

    ``earlier_views`` counts a product's views in the preceding 24 hours, so new views only affect
    the rankings for their own day and the next.
    """

    def prepare(events: DataFrame) -> DataFrame:
        views = filter_nonempty_ids(filter_timestamped(events), "product_id").filter(
            is_kind(VIEW)
        )
        return views.select(
            period_start("received_at", HOUR).alias("hour_start"),
            "product_id",
            F.lit(1).alias("views"),
            utc_day("received_at").alias("day"),
        )

    def apply(views: DataFrame, store: Store) -> None:
        view_days = collect_partitions(views, "day")
        ranking_days = expand_days(view_days, 1)
        hourly_views = materialize(
            store.read(HOURLY_VIEWS, expand_days(ranking_days, -1))
            .unionByName(views)
            .groupBy("day", "hour_start", "product_id")
            .agg(F.sum("views").alias("views"))
        )

        def filter_by_days(days: set[str]) -> DataFrame:
            return hourly_views.filter(F.col("day").cast("string").isin(*days))

        sort_order = [F.desc("views"), "product_id"]
        top_products = top_n_per_group(
            filter_by_days(ranking_days), ["hour_start"], sort_order, count
        )
        store.write(HOURLY_VIEWS, filter_by_days(view_days), replacing=view_days)
        store.write(
            RANKINGS,
            _with_earlier_views(top_products, hourly_views),
            replacing=ranking_days,
        )

    return StreamJob(
        name=f"each hour's top {count} products",
        prepare=prepare,
        apply=apply,
        result=lambda store: store.read(RANKINGS).drop("day"),
    )


def cart_tracker(within: timedelta = DAY) -> StreamJob:
    """Build a job that tracks the ``status`` of signed-in users' cart add events.

    A cart add is ``ordered`` if its user orders the product ``within`` the given window. Otherwise
    it is ``pending`` until the stream's maximum event time passes the window, then ``abandoned``.
    A late-arriving order can still change ``abandoned`` to ``ordered``. Only the day partitions
    that a batch can affect are recomputed.
    """
    columns = ["seq", "user_id", "product_id", "received_at", "kind", "day"]
    lookahead_offsets = range(1, ceil(within / DAY) + 1)
    lookback_offsets = [-offset for offset in lookahead_offsets]

    def prepare(events: DataFrame) -> DataFrame:
        return (
            filter_timestamped(events)
            .withColumn("day", utc_day("received_at"))
            .select(*columns)
        )

    def apply(events: DataFrame, store: Store) -> CommitMetadata:
        max_event_time = get_max_event_time(events, store)
        new_events = filter_nonempty_ids(events, "user_id", "product_id").filter(
            is_kind(CART, ORDER)
        )
        cart_days = expand_days(
            collect_partitions(new_events, "day") | _get_max_event_day(store),
            *lookback_offsets,
        )
        stored_events = store.read(
            ORDERS, expand_days(cart_days, *lookahead_offsets)
        ).unionByName(store.read(CART_ADDS, cart_days).select(*columns))
        carts = carts_with_order_time(
            stored_events.unionByName(new_events), "user_id", within
        )
        status = (
            F.when(F.col("ordered_at").isNotNull(), "ordered")
            .when(
                F.unix_micros("received_at") + to_micros(within)
                < F.lit(max_event_time),
                "abandoned",
            )
            .otherwise("pending")
        )
        store.write(CART_ADDS, carts.withColumn("status", status), replacing=cart_days)
        store.write(ORDERS, new_events.filter(is_kind(ORDER)))
        return {"clock": max_event_time}

    def read_result(store: Store) -> DataFrame:
        return store.read(CART_ADDS).select(
            "seq", "user_id", "product_id", "status", "ordered_at"
        )

    name = f"cart outcomes within {within}"
    return StreamJob(name=name, prepare=prepare, apply=apply, result=read_result)


def _with_earlier_views(top_products: DataFrame, hourly_views: DataFrame) -> DataFrame:
    start = F.unix_micros("hour_start")
    lookback_hours = F.sequence(
        start - to_micros(DAY), start - to_micros(HOUR), F.lit(to_micros(HOUR))
    )
    earlier_views = hourly_views.select(
        start.alias("hour"), "product_id", F.col("views").alias("earlier")
    )
    return (
        top_products.withColumn("hour", F.explode(lookback_hours))
        .join(earlier_views, ["hour", "product_id"], "left")
        .groupBy(*top_products.columns)
        .agg(F.coalesce(F.sum("earlier"), F.lit(0)).alias("earlier_views"))
    )


def _get_max_event_day(store: Store) -> set[str]:
    """Return the latest event day before this batch, if any, to help locate pending cart adds."""
    max_event_time = store.note("clock")
    return (
        set()
        if max_event_time is None
        else {str(np.datetime64(max_event_time // to_micros(DAY), "D"))}
    )
