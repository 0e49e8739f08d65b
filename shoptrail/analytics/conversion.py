"""Conversion and attribution reports for cart adds and orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    IMPRESSION,
    ORDER,
    VIEW,
    count_distinct_visitors,
    is_kind,
)
from shoptrail.functions.times import (
    HOUR,
    VISIT_TIMEOUT,
    to_micros,
    micros_between,
    seconds_between,
)
from shoptrail.operators.enrich import carts_with_order_time
from shoptrail.operators.filters import (
    filter_browsing_events,
    filter_product_browsing_events,
    filter_nonempty_ids,
    filter_timestamped,
)
from shoptrail.operators.measures import last_before, next_row
from shoptrail.operators.ranking import top_n_per_group, with_share
from shoptrail.operators.steps import (
    PATH_KEY,
    closing_cart,
    numbered_steps,
    path_steps,
    summarize_paths,
)
from shoptrail.operators.timeline import Timeline, scan
from shoptrail.operators.touches import explode_interactions


def conversion_by_path_length(events: DataFrame) -> DataFrame:
    """Compute the cart conversion rate and mean duration of paths, grouped by number of views.

    ``cart_rate`` is relative to the paths with exactly that many views, and ``cart_hazard`` to
    those that ``reached`` at least that many.
    """
    length_stats = (
        summarize_paths(filter_browsing_events(events))
        .groupBy("views")
        .agg(
            F.count("*").alias("paths"),
            F.count_if("carted").alias("carted"),
            F.avg(seconds_between("started_at", "ended_at")).alias("mean_seconds"),
        )
    )
    # n views yield at most sqrt(2n) distinct lengths, so an unpartitioned window is safe.
    reached = F.sum("paths").over(Window.orderBy(F.desc("views")))
    return length_stats.withColumn("reached", reached).select(
        "views",
        "paths",
        "carted",
        "reached",
        (F.col("carted") / F.col("paths")).alias("cart_rate"),
        (F.col("carted") / F.col("reached")).alias("cart_hazard"),
        "mean_seconds",
    )


def conversion_by_section(events: DataFrame) -> DataFrame:
    """Count paths and their cart adds, with and without prior views, per entry page section."""
    carted, views = F.col("carted"), F.col("views")
    return (
        summarize_paths(filter_browsing_events(events))
        .groupBy(F.col("entry_section").alias("section"))
        .agg(
            F.count("*").alias("paths"),
            count_distinct_visitors().alias("visitors"),
            F.count_if(views == 0).alias("direct_carts"),
            F.count_if(carted & (views > 0)).alias("led_carts"),
            F.avg(carted.cast("int")).alias("cart_rate"),
            F.avg(views).alias("mean_views"),
        )
    )


def attribute_cart_adds(events: DataFrame) -> DataFrame:
    """Attribute each cart add to its path's viewed products: first-touch, last-touch and linear.

    ``assists`` counts the paths that view the product and then add a different one to the cart.
    """
    is_product_view = is_kind(VIEW) & F.col("product_id").isNotNull()
    views = numbered_steps(
        filter_product_browsing_events(events), is_product_view, cart=closing_cart()
    )
    is_assist = ~F.col("cart.product_id").eqNullSafe(F.col("product_id"))
    path_credits = (
        views.filter(F.col("cart").isNotNull())
        .groupBy(*PATH_KEY, "product_id")
        .agg(
            F.bool_or(F.col("depth") == 1).alias("is_first"),
            F.bool_or(F.col("depth") == F.col("final_depth")).alias("is_last"),
            (F.count("*") / F.max("final_depth")).alias("credit"),
            F.bool_or(is_assist).alias("assisted"),
        )
    )
    return path_credits.groupBy("product_id").agg(
        F.count_if("is_first").alias("first_touch"),
        F.count_if("is_last").alias("last_touch"),
        F.sum("credit").alias("linear_credit"),
        F.count_if("assisted").alias("assists"),
    )


def top_carted_alternatives(events: DataFrame, count: int = 5) -> DataFrame:
    """For each viewed product, rank the other products most often carted at the end of its paths.

    ``share`` is relative to all its paths that cart a product, including the viewed product itself.
    """
    pair_counts = (
        path_steps(filter_product_browsing_events(events), cart=closing_cart())
        .filter(is_kind(VIEW))
        .select(
            *PATH_KEY,
            F.col("product_id").alias("viewed_product"),
            F.col("cart.product_id").alias("carted_product"),
        )
        .dropna(subset=["viewed_product", "carted_product"])
        .distinct()
        .groupBy("viewed_product", "carted_product")
        .agg(F.count("*").alias("paths"))
    )
    alternatives = with_share(pair_counts, ["viewed_product"], "paths", "share").filter(
        F.col("carted_product") != F.col("viewed_product")
    )
    ranked = top_n_per_group(
        alternatives, ["viewed_product"], [F.desc("paths"), "carted_product"], count
    )
    return ranked.select("viewed_product", "rank", "carted_product", "paths", "share")


def click_through_rates(
    events: DataFrame, max_delay: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Compute the share of impressions followed by a view of the product, per section and slot.

    A view is attributed to the visitor's latest preceding list with that product, at its lowest
    slot, if the list is at most ``max_delay`` older. Each visitor-product timeline sorts a list's
    slots in reverse, so an impression is clicked if and only if the next row is such a view.
    """
    impressions_and_views = filter_nonempty_ids(
        filter_timestamped(events), "anonymous_id"
    ).filter(is_kind(IMPRESSION, VIEW))
    interactions = filter_nonempty_ids(
        explode_interactions(impressions_and_views), "product_id"
    )
    interactions = interactions.withColumn("reversed_slot", -F.col("slot"))
    timeline = Timeline(
        interactions,
        ["anonymous_id", "product_id"],
        ["received_at", "seq", "reversed_slot"],
    )
    clicked = next_row("kind", "received_at").then(
        lambda next_event: (next_event.kind == VIEW)
        & (
            micros_between("received_at", next_event.received_at)
            <= to_micros(max_delay)
        )
    )
    return (
        timeline.scan(interactions, clicked=clicked)
        .filter(is_kind(IMPRESSION))
        .groupBy("section", "slot")
        .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("impressions"))
    )


def attribute_orders(
    events: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Match orders to the buyer's last view of that product in a section, within ``lookback``."""
    is_section_view = is_kind(VIEW) & F.col("section").isNotNull()
    views_and_orders = filter_nonempty_ids(
        filter_timestamped(events), "user_id", "product_id"
    ).filter(is_section_view | is_kind(ORDER))

    def null_if_expired(view: Column) -> Column:
        return F.when(
            micros_between(view.received_at, "received_at") <= to_micros(lookback), view
        )

    last_view = last_before(
        F.when(is_kind(VIEW), F.struct("seq", "section", "received_at"))
    )
    return (
        scan(
            views_and_orders,
            ["user_id", "product_id"],
            view=last_view.then(null_if_expired),
        )
        .filter(is_kind(ORDER))
        .select(
            "seq",
            "user_id",
            "product_id",
            F.col("view.seq").alias("view_seq"),
            F.col("view.section").alias("section"),
            micros_between("view.received_at", "received_at").alias("lag_micros"),
        )
    )


def cart_to_order_delays(
    events: DataFrame, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Estimate the cumulative ``ordered_share`` of users' cart adds per hour, up to ``horizon``.

    ``hours`` counts full hours since the cart add; hours without ``orders`` are omitted. A simple
    ratio would treat recent cart adds as abandoned, so this uses the Kaplan-Meier estimator: each
    cart add is at risk (``waiting``) only until it is ordered or censored at the end of the log.
    """
    carts = carts_with_order_time(
        filter_nonempty_ids(filter_timestamped(events), "user_id", "product_id"),
        "user_id",
        horizon,
    )
    end_of_log = events.select(F.max("received_at")).scalar()
    elapsed_micros = micros_between("received_at", F.coalesce("ordered_at", end_of_log))
    hours = F.floor(
        F.least(elapsed_micros, F.lit(to_micros(horizon))) / to_micros(HOUR)
    )
    hourly_outcomes = (
        carts.withColumn("hours", hours)
        .groupBy("hours")
        .agg(F.count("*").alias("ended"), F.count("ordered_at").alias("orders"))
    )
    # At most one row per hour of the horizon remains, so unpartitioned windows are safe.
    survival = F.product(1 - F.col("orders") / F.col("waiting")).over(
        Window.orderBy("hours")
    )
    return (
        hourly_outcomes.withColumn(
            "waiting", F.sum("ended").over(Window.orderBy(F.desc("hours")))
        )
        .filter(F.col("orders") > 0)
        .select("hours", "waiting", "orders", (1 - survival).alias("ordered_share"))
    )
