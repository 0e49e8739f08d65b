"""Event filters that select the input for each job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import counted_products, empty_as_null, non_empty
from shoptrail.operators.decode import LENIENT, validate_error_mode


def filter_timestamped(events: DataFrame, on_error: str = LENIENT) -> DataFrame:
    """Keep events that have a timestamp. In strict mode, a null timestamp fails the job."""
    validate_error_mode(on_error)
    if on_error == LENIENT:
        return events.filter(F.col("received_at").isNotNull())
    error_msg = F.format_string("Missing or invalid receivedAt on line %s", "seq")
    return events.withColumn(
        "received_at", F.coalesce("received_at", F.raise_error(error_msg))
    )


def filter_by_section(events: DataFrame, section: str | None = None) -> DataFrame:
    """Keep events in the given page section, or by default any non-null section, even if empty."""
    column = F.col("section")
    return events.filter(column.isNotNull() if section is None else column == section)


def filter_browsing_events(events: DataFrame, section: str | None = None) -> DataFrame:
    """Keep the events used to build paths: those with a page section and a timestamp.

    Other events are dropped before paths are built, so they neither extend nor interrupt a path.
    """
    return filter_timestamped(filter_by_section(events, section))


def filter_product_browsing_events(events: DataFrame) -> DataFrame:
    """Apply :func:`filter_browsing_events` and null out empty product ids, for per-product jobs."""
    return filter_browsing_events(events).withColumn(
        "product_id", empty_as_null("product_id")
    )


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Keep events from signed-in users. An empty string counts as a valid user id."""
    return events.filter(F.col("user_id").isNotNull())


def filter_product_events(events: DataFrame) -> DataFrame:
    """Keep events that count towards at least one product, listing those in ``product_ids``."""
    return events.withColumn("product_ids", counted_products()).filter(
        F.size("product_ids") > 0
    )


def filter_nonempty_ids(events: DataFrame, *columns: str) -> DataFrame:
    """Keep events where all the given id columns are non-null and non-empty."""
    for column in columns:
        events = events.filter(non_empty(column))
    return events
