"""Event enrichment using as-of lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, ORDER, empty_as_null, is_kind, non_empty
from shoptrail.functions.times import to_micros, micros_between
from shoptrail.operators.measures import first_after, last_before, overall_min
from shoptrail.operators.paths import VISITOR_KEY
from shoptrail.operators.timeline import Timeline, scan


def with_resolved_user(events: DataFrame) -> DataFrame:
    """Add ``owner``, the resolved user id of each event, including signed-out events.

    Uses the event's own non-empty user id, falling back to the nearest preceding one on the same
    visitor's timeline, then the nearest following one. Events without a visitor id or a timestamp
    neither inherit a user id nor propagate their own.
    """
    user_id = empty_as_null("user_id")
    on_timeline = non_empty("anonymous_id") & F.col("received_at").isNotNull()
    can_propagate = on_timeline & user_id.isNotNull()
    scanned = scan(
        events,
        VISITOR_KEY,
        earlier_user=last_before(F.when(can_propagate, user_id)),
        # With no preceding user id, the nearest following one is the visitor's first sign-in.
        first_sign_in=overall_min(
            F.when(can_propagate, F.struct("received_at", "seq", "user_id"))
        ),
    )
    inferred_user_id = F.when(
        on_timeline, F.coalesce("earlier_user", "first_sign_in.user_id")
    )
    return scanned.withColumn("owner", F.coalesce(user_id, inferred_user_id)).drop(
        "earlier_user", "first_sign_in"
    )


def with_catalog_types(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace each event's ``product_type`` with the catalog value as of the event time.

    Uses the revision with the latest ``valid_from`` at or before the event, breaking ties by the
    most recently saved. Revisions without a type or a timestamp are ignored. If no revision
    matches, the logged type is kept.

    Revisions are unioned into their product's timeline instead of range-joined, so the cost for a
    hot product with many revisions is events + revisions rather than events * revisions.
    """
    type_changes = revisions.dropna(subset=["product_type", "valid_from"]).select(
        "product_id",
        F.col("valid_from").alias("received_at"),
        F.col("revision_id").alias("seq"),
        F.col("product_type").alias("revised_type"),
    )
    merged = events.unionByName(type_changes, allowMissingColumns=True).withColumns(
        {
            "is_event": F.isnull("revised_type"),
            # Events with a null product id match no revision, so each gets its own timeline key.
            "unmatched": F.when(F.isnull("product_id"), F.col("seq")),
        }
    )
    timeline = Timeline(
        merged, ["product_id", "unmatched"], ["received_at", "is_event", "seq"]
    )
    return (
        timeline.scan(merged, catalog_type=last_before("revised_type"))
        .filter("is_event")
        .withColumn("product_type", F.coalesce("catalog_type", "product_type"))
        .select(*events.columns)
    )


def carts_with_order_time(
    events: DataFrame, buyer_col: str, max_delay: timedelta
) -> DataFrame:
    """Return cart adds with ``ordered_at``, the time the same buyer first ordered the product.

    Only orders from the time of the cart add to ``max_delay`` later match, both bounds inclusive.
    One order may match several cart adds.
    """
    df = events.filter(is_kind(CART, ORDER)).withColumn("is_order", is_kind(ORDER))
    timeline = Timeline(
        df, [buyer_col, "product_id"], ["received_at", "is_order", "seq"]
    )
    ordered_at = first_after(F.when(is_kind(ORDER), F.col("received_at"))).then(
        lambda ts: F.when(micros_between("received_at", ts) <= to_micros(max_delay), ts)
    )
    scanned = timeline.scan(df, ordered_at=ordered_at)
    return scanned.filter(is_kind(CART)).select(*events.columns, "ordered_at")
