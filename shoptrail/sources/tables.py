"""Schemas and readers for the shop's Parquet tables, which share one data directory.

Every job operates on *events*: flat rows with the columns in ``EVENT_COLUMNS``. The typed feed is
flattened to that schema here; the raw log is parsed into it by :mod:`shoptrail.operators.decode`.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import event_kind
from shoptrail.sources.files import SharedPath
from shoptrail.sources.log import read_log

TABLES = (
    "event_lines",
    "shop_events",
    "shop_event_batches",
    "product_revisions",
    "visitor_labels",
    "erasure_requests",
)

FEED_SCHEMA = (
    "seq bigint, anonymous_id string, user_id string, received_at timestamp, event string, "
    "properties struct<product_id: string, product_ids: array<string>, "
    "product_type: string, section: string>"
)
DELIVERIES_SCHEMA = f"batch_day date, {FEED_SCHEMA}"
REVISIONS_SCHEMA = (
    "revision_id bigint, product_id string, product_type string, valid_from timestamp"
)
LABELS_SCHEMA = "label_id bigint, anonymous_id string, is_robot boolean"
ERASURE_REQUESTS_SCHEMA = "request_id bigint, user_id string, requested_at timestamp"

EVENT_COLUMNS = {
    "seq": "bigint",
    "anonymous_id": "string",
    "user_id": "string",
    "received_at": "timestamp",
    "event": "string",
    "product_id": "string",
    "product_ids": "array<string>",
    "product_type": "string",
    "section": "string",
    "kind": "string",
}
EVENTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_COLUMNS.items()
)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Convert typed feed rows to events by flattening ``properties`` and adding ``kind``."""
    return feed.select("*", "properties.*", event_kind("event").alias("kind")).drop(
        "properties"
    )


def locate_log(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the path and format of the raw log.

    In a directory of Parquet tables, the log is ``event_lines``. Any other file, directory or glob
    pattern is treated as the log itself, in JSON Lines format.
    """
    if any(name.endswith(".parquet") for name in SharedPath(spark, data_dir).names()):
        return table_path(data_dir, "event_lines"), "parquet"
    return data_dir, "text"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log found by :func:`locate_log`."""
    return read_log(spark, *locate_log(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed as stored, with its nested ``properties`` struct."""
    return _read(spark, data_dir, "shop_events", FEED_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed as flattened events."""
    return flatten_feed(read_feed(spark, data_dir))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event batches delivered after the typed feed, identified by ``batch_day``."""
    return flatten_feed(_read(spark, data_dir, "shop_event_batches", DELIVERIES_SCHEMA))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog's product type history."""
    return _read(spark, data_dir, "product_revisions", REVISIONS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels that classify visitors as bots or humans."""
    return _read(spark, data_dir, "visitor_labels", LABELS_SCHEMA)


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' data erasure requests."""
    return _read(spark, data_dir, "erasure_requests", ERASURE_REQUESTS_SCHEMA)


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))
