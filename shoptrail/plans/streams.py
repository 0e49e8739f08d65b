"""Streaming queries that process all of a table's available files and then stop.

Reruns with the same ``target`` process only files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.paths import format_paths
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.tables import locate_log, table_path
from shoptrail.streaming import counters, ingest, paths, products, visits
from shoptrail.streaming.job import StreamJob, stream_events, stream_lines


def stream_ingest_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse incoming log files into events, quarantine invalid lines and return line counts."""
    return _run_line_stream(ingest.log_ingester(), spark, data_dir, target)


def stream_user_product_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the user-product counts from the log stream."""
    return _run_line_stream(counters.user_product_counter(), spark, data_dir, target)


def stream_path_frequency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update path frequencies as events extend or split paths."""
    return format_paths(
        _run_event_stream(paths.path_counter(), spark, data_dir, target)
    )


def stream_finished_paths(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit each path once a cart add, another non-view event or a 30-minute timeout ends it."""
    return format_paths(
        _run_event_stream(paths.path_publisher(), spark, data_dir, target)
    )


def stream_section_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count interactions per page section in one-hour windows sliding every 15 minutes."""
    return _run_event_stream(counters.section_monitor(), spark, data_dir, target)


def stream_trending_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each hour's ten most viewed products, with their views in the preceding 24 hours."""
    return _run_event_stream(products.trend_tracker(), spark, data_dir, target)


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a session table, merging sessions when a late event bridges them."""
    return _run_event_stream(visits.session_tracker(), spark, data_dir, target)


def stream_drop_resent_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, including events the tracker resends days later."""
    return _run_event_stream(ingest.resend_filter(), spark, data_dir, target).drop(
        "product_ids", "kind", "event_day"
    )


def stream_cart_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match cart adds to orders, and mark those with no order within a day as abandoned."""
    return _run_event_stream(products.cart_tracker(), spark, data_dir, target)


def stream_recently_viewed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each visitor's ten most recently viewed products."""
    return _run_event_stream(visits.recent_view_tracker(), spark, data_dir, target)


def _run_event_stream(
    job: StreamJob, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    events = stream_events(spark, table_path(data_dir, "shop_events"))
    return job.catch_up(events, target or scratch_path(spark, "stream"))


def _run_line_stream(
    job: StreamJob, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    path, log_format = locate_log(spark, data_dir)
    lines = stream_lines(spark, path, log_format=log_format)
    return job.catch_up(lines, target or scratch_path(spark, "stream"))
