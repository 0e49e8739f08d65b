"""Engagement reports on the four counters: impressions, views, cart adds and orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    CART,
    IMPRESSION,
    ORDER,
    VIEW,
    is_kind,
    event_order_key,
    non_empty,
)
from shoptrail.functions.times import utc_day, utc_week
from shoptrail.operators.enrich import with_resolved_user
from shoptrail.operators.filters import (
    filter_signed_in,
    filter_nonempty_ids,
    filter_timestamped,
)
from shoptrail.operators.measures import overall_max, overall_min
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timeline import scan
from shoptrail.operators.touches import (
    COUNTERS,
    count_user_products,
    counters,
    explode_interactions,
    sum_counters,
    with_interaction_count,
)

_USER_PRODUCT_KEYS = ("user_id", "product_id")
_FUNNEL_STAGES = {"shown": IMPRESSION, "viewed": VIEW, "carted": CART, "ordered": ORDER}


def product_funnel(events: DataFrame) -> DataFrame:
    """Compute each product's counters, viewers, buyers and conversion rates for signed-in users.

    Stage order is not enforced, so a rate may exceed 1. A rate is null if its denominator is 0.
    """
    return (
        count_user_products(events)
        .groupBy("product_id")
        .agg(
            *sum_counters(),
            F.count_if(F.col("view_count") > 0).alias("viewers"),
            F.count_if(F.col("order_count") > 0).alias("buyers"),
        )
        .withColumns(
            {
                "view_rate": F.try_divide("view_count", "impression_count"),
                "cart_rate": F.try_divide("cart_count", "view_count"),
                "order_rate": F.try_divide("order_count", "cart_count"),
            }
        )
    )


def build_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the users per product who reach each stage in sequence: impression, view, cart, order.

    Using the earliest view after the first impression misses no user, and if any order follows a
    cart add, so does the user's last order. A single pass therefore finds all four stages.
    """
    interactions = explode_interactions(
        filter_nonempty_ids(filter_timestamped(events), "user_id")
    )
    with_bounds = scan(
        interactions,
        _USER_PRODUCT_KEYS,
        first_impression=overall_min(_event_order_key_when(is_kind(IMPRESSION))),
        last_order=overall_max(_event_order_key_when(is_kind(ORDER))),
    )
    is_converted_cart = is_kind(CART) & (event_order_key() < F.col("last_order"))
    user_stages = (
        with_bounds.filter(event_order_key() >= F.col("first_impression"))
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.min(_event_order_key_when(is_kind(VIEW))).alias("first_view"),
            F.max(_event_order_key_when(is_kind(CART))).alias("last_cart"),
            F.max(_event_order_key_when(is_converted_cart)).alias("bought_cart"),
        )
    )
    return user_stages.groupBy("product_id").agg(
        F.count("*").alias("shown"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("last_cart") > F.col("first_view")).alias("carted"),
        F.count_if(F.col("bought_cart") > F.col("first_view")).alias("ordered"),
    )


def engagement_cube(events: DataFrame) -> DataFrame:
    """Aggregate counters and distinct users by day, product type and section, with all subtotals.

    ``rolled_up`` is a bitmask that distinguishes a rolled-up dimension from a null value: 4 for the
    day, 2 for the type and 1 for the section. Events are pre-aggregated per user and cell before
    the cube expands each row into eight.
    """
    dimensions = ["event_day", "product_type", "section"]
    return (
        with_interaction_count(events)
        .withColumn("event_day", utc_day("received_at"))
        .groupBy(*dimensions, "user_id")
        .agg(*counters(F.col("touches")))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_counters(),
            F.count_distinct("user_id").alias("users"),
        )
        .select("rolled_up", *dimensions, *COUNTERS, "users")
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Profile each user with interactions: counters, product count, activity and favourite type."""
    totals = (
        count_user_products(events)
        .groupBy("user_id")
        .agg(*sum_counters(), F.count("*").alias("products"))
    )
    product_events = with_interaction_count(filter_signed_in(events))
    activity = product_events.groupBy("user_id").agg(
        F.count_distinct(utc_day("received_at")).alias("active_days"),
        F.max("received_at").alias("last_seen"),
    )
    favourite_types = (
        product_events.filter(is_kind(VIEW) & non_empty("product_type"))
        .groupBy("user_id", "product_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(F.struct(-F.col("count"), "product_type")).product_type.alias(
                "favourite_type"
            )
        )
    )
    return totals.join(activity, "user_id").join(favourite_types, "user_id", "left")


def top_interests(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's top products among those they viewed or carted but never ordered."""
    candidates = count_user_products(filter_nonempty_ids(events, "user_id")).filter(
        (F.col("order_count") == 0) & (F.col("view_count") + F.col("cart_count") > 0)
    )
    sort_order = [
        F.desc("cart_count"),
        F.desc("view_count"),
        F.desc("impression_count"),
        "product_id",
    ]
    return top_n_per_group(candidates, ["user_id"], sort_order, count).select(
        "user_id", "rank", "product_id", "impression_count", "view_count", "cart_count"
    )


def stitched_counts(events: DataFrame) -> DataFrame:
    """Compute user-product counters including signed-out interactions, counted in ``recovered``."""
    resolved_events = with_resolved_user(events).filter(F.col("owner").isNotNull())
    return (
        explode_interactions(resolved_events)
        .groupBy("owner", "product_id")
        .agg(*counters(), F.count_if(~non_empty("user_id")).alias("recovered"))
        .withColumnRenamed("owner", "user_id")
    )


def find_open_carts(events: DataFrame) -> DataFrame:
    """Return one row per user and product that has a cart add with no subsequent order."""
    product_events = filter_nonempty_ids(
        filter_timestamped(events), *_USER_PRODUCT_KEYS
    ).filter(is_kind(VIEW, CART, ORDER))
    with_bounds = scan(
        product_events,
        _USER_PRODUCT_KEYS,
        last_cart=overall_max(_event_order_key_when(is_kind(CART))),
        last_order=overall_max(_event_order_key_when(is_kind(ORDER))),
    )
    added_at = F.when(is_kind(CART), F.col("received_at"))
    return (
        with_bounds.filter(
            F.isnull("last_order") | (event_order_key() > F.col("last_order"))
        )
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.count(added_at).alias("open_adds"),
            F.min(added_at).alias("first_added_at"),
            F.max(added_at).alias("last_added_at"),
            F.count_if(event_order_key() > F.col("last_cart")).alias("views_since"),
            F.bool_or(F.col("last_order").isNotNull()).alias("ordered_before"),
        )
        .filter(F.col("open_adds") > 0)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Count active users and buyers by cohort (first-seen week) and weeks since.

    Both windows run over weekly aggregates, so each partition has at most one row per week.
    """
    user_weeks = (
        filter_nonempty_ids(filter_timestamped(events), "user_id")
        .groupBy("user_id", utc_week("received_at").alias("week"))
        .agg(F.bool_or(is_kind(ORDER)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("long")
    cohorts = user_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("active_users") / cohort_size)


def catalog_coverage(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the products ever shown, viewed, carted or ordered, per current catalog type.

    Products missing from the catalog are grouped into one row where ``listed`` is false.
    """
    catalog = revisions.groupBy("product_id").agg(
        F.max_by("product_type", F.struct("valid_from", "revision_id")).alias(
            "product_type"
        ),
        F.lit(True).alias("listed"),
    )
    stage_flags = (
        explode_interactions(events)
        .groupBy("product_id")
        .agg(
            *(
                F.bool_or(is_kind(kind)).alias(stage)
                for stage, kind in _FUNNEL_STAGES.items()
            )
        )
    )
    return (
        catalog.join(stage_flags, "product_id", "full")
        .groupBy(F.col("listed").isNotNull().alias("listed"), "product_type")
        .agg(
            F.count("*").alias("products"),
            *(F.count_if(stage).alias(stage) for stage in _FUNNEL_STAGES),
            F.count_if(F.isnull("shown")).alias("untouched"),
        )
    )


def _event_order_key_when(condition: Column) -> Column:
    return F.when(condition, event_order_key())
