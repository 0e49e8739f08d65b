"""Column expressions for event data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPRESSION = "impression"
VIEW = "view"
CART = "cart"
ORDER = "order"
OTHER = "other"

# Maps the event names sent by the shop's tracker to event kinds.
EVENT_KINDS = {
    "plp_scrolled": IMPRESSION,
    "product_viewed": VIEW,
    "product_added_to_cart": CART,
    "product_ordered": ORDER,
}

# The page section of the recommendation widget.
RECOMMENDATION_SECTION = "UserRecoPDP"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def event_kind(event: Column | str, kinds: Mapping[str, str] = EVENT_KINDS) -> Column:
    """Classify an event name by exact match. Unknown and null names map to ``other``.

    Jobs depend only on ``kind``, so trackers with other event names can use a custom mapping.
    """
    event = as_column(event)
    (name, label), *remaining = kinds.items()
    kind = F.when(event == name, label)
    for name, label in remaining:
        kind = kind.when(event == name, label)
    return kind.otherwise(OTHER)


def is_kind(*kinds: str) -> Column:
    """Check whether the event's ``kind`` is one of ``kinds``."""
    return F.col("kind").isin(*kinds)


def non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Never returns null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.when(non_empty(text), as_column(text))


def event_order_key() -> Column:
    """Return the event sort key: timestamp, with arrival order as the tiebreaker."""
    return F.struct("received_at", "seq")


def count_distinct_visitors() -> Column:
    """Count distinct visitors in an aggregation, treating all null IDs as one visitor."""
    return F.count_distinct(
        F.coalesce("anonymous_id", F.lit("")), F.isnull("anonymous_id")
    )


def product_slots() -> Column:
    """Return an event's product IDs as a positional array, or null if it has none.

    Impressions return ``product_ids`` unchanged, so null elements keep their positions. Views, cart
    adds and orders return a single-element array if ``product_id`` is non-empty.
    """
    return F.when(is_kind(IMPRESSION), F.col("product_ids")).when(
        is_kind(VIEW, CART, ORDER) & non_empty("product_id"), F.array("product_id")
    )


def counted_products() -> Column:
    """Return an event's non-null product IDs in order, keeping duplicates. Never returns null."""
    return F.coalesce(F.array_compact(product_slots()), F.array())
