"""Attribution of browsing paths and cart adds to search terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, is_kind
from shoptrail.operators.decode import LENIENT, event_columns, parse_lines, scalar_field
from shoptrail.operators.filters import filter_timestamped
from shoptrail.operators.measures import last_before
from shoptrail.operators.paths import VISITOR_KEY
from shoptrail.operators.steps import is_entry
from shoptrail.operators.timeline import scan
from shoptrail.sources.scratch import leaves_only_its_result, materialize

SEARCH_EVENT = "search_submitted"


def decode_searches(lines: DataFrame) -> DataFrame:
    """Parse log lines into events with ``properties.query`` as ``term``, dropping malformed lines."""
    parsed = parse_lines(lines, LENIENT, ["query"]).filter(F.isnotnull("record"))
    return parsed.select(
        *event_columns(), scalar_field("properties.query").alias("term")
    )


@leaves_only_its_result
def paths_after_searches(events: DataFrame) -> DataFrame:
    """Count ``searches`` and their attributed ``paths`` and ``cart_adds`` per ``term``.

    A path is attributed to the visitor's most recent preceding search, with no lookback limit.
    ``carted_searches`` counts searches that led to at least one cart add. Events without a section
    are included.
    """
    search_struct = F.when(
        F.col("event") == SEARCH_EVENT, F.struct("seq", "term")
    ).alias("search")
    timestamped = materialize(
        filter_timestamped(events).select(
            *VISITOR_KEY, "received_at", "seq", "kind", search_struct
        )
    )
    per_search = (
        scan(timestamped, VISITOR_KEY, earlier=last_before("search"), entry=is_entry())
        .withColumn("search", F.coalesce("search", "earlier"))
        .filter(F.isnotnull("search"))
        .groupBy(*VISITOR_KEY, "search")
        .agg(
            F.count_if(is_kind(VIEW, CART) & F.col("entry")).alias("paths"),
            F.count_if(is_kind(CART)).alias("carts"),
        )
    )
    return per_search.groupBy("search.term").agg(
        F.count("*").alias("searches"),
        F.sum("paths").alias("paths"),
        F.sum("carts").alias("cart_adds"),
        F.count_if(F.col("carts") > 0).alias("carted_searches"),
    )
