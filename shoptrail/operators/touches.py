"""Product interactions: one row per product in an impression, view, cart or order event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    CART,
    IMPRESSION,
    ORDER,
    VIEW,
    counted_products,
    is_kind,
    product_slots,
)
from shoptrail.operators.filters import filter_signed_in

COUNTERS = {
    "impression_count": IMPRESSION,
    "view_count": VIEW,
    "cart_count": CART,
    "order_count": ORDER,
}
COUNTERS_SCHEMA = ", ".join(f"{counter} bigint" for counter in COUNTERS)


def explode_interactions(events: DataFrame) -> DataFrame:
    """Return one row per interaction, with its ``product_id`` and 1-based ``slot`` in the event.

    Every non-null array element is kept, including duplicates and empty strings.
    """
    other_cols = [
        name for name in events.columns if name not in ("product_id", "product_ids")
    ]
    return (
        events.select(
            *other_cols, F.posexplode(product_slots()).alias("slot", "product_id")
        )
        .filter(F.col("product_id").isNotNull())
        .withColumn("slot", F.col("slot").cast("long") + 1)
    )


def with_interaction_count(events: DataFrame) -> DataFrame:
    """Add each event's interaction count as ``touches`` and drop events with none.

    Cheaper than :func:`explode_interactions` when the product IDs are not needed.
    """
    return events.withColumn("touches", F.size(counted_products())).filter(
        F.col("touches") > 0
    )


def counters(weight: Column | int = 1) -> list[Column]:
    """Return the four counter aggregates. Each row adds ``weight`` to the counter for its kind."""
    return [
        F.sum(F.when(is_kind(kind), weight).otherwise(0)).alias(counter)
        for counter, kind in COUNTERS.items()
    ]


def sum_counters() -> list[Column]:
    """Return aggregates that sum each of the four existing counter columns."""
    return [F.sum(counter).alias(counter) for counter in COUNTERS]


def counter_total() -> Column:
    """Return the row-wise sum of the four counters."""
    return sum(F.col(counter) for counter in COUNTERS)


def count_user_products(events: DataFrame) -> DataFrame:
    """Count interactions of each kind per signed-in user and product.

    Partial aggregation runs before the only shuffle, so hot users or products do not cause skew.
    """
    interactions = explode_interactions(filter_signed_in(events))
    return interactions.groupBy("user_id", "product_id").agg(*counters())
