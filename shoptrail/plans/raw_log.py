"""Queries over the raw log. Malformed lines are dropped unless ``on_error`` is ``strict``.

``data_dir`` is either the tables directory or a JSON Lines file, directory or glob pattern.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import log_jobs
from shoptrail.analytics.log_quality import profile_schema
from shoptrail.analytics.searches import decode_searches, paths_after_searches
from shoptrail.analytics.visits import collect_event_pages
from shoptrail.functions import render
from shoptrail.maintenance.ingest import ingest_log, validate_log
from shoptrail.operators.decode import COUNTER_KEYS, LENIENT, PATH_KEYS, decode_events
from shoptrail.operators.filters import (
    filter_browsing_events,
    filter_signed_in,
    filter_product_events,
    filter_timestamped,
)
from shoptrail.operators.paths import (
    PATH_INPUT_COLUMNS,
    VISITOR_KEY,
    count_paths,
    find_view_led_paths,
    path_step,
    format_paths,
)
from shoptrail.operators.steps import numbered_steps
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.scratch import materialize, scratch_path
from shoptrail.sources.sinks import read_numbered_report, write_report
from shoptrail.sources.tables import locate_log, read_lines


def product_path_frequency(
    spark: SparkSession, data_dir: str, on_error: str = LENIENT
) -> DataFrame:
    """Count paths of views and cart adds, using only events that have a page section."""
    events = _read_log_events(spark, data_dir, on_error, PATH_KEYS)
    return log_jobs.product_path_frequency(events, on_error).drop("steps")


def user_product_counts(
    spark: SparkSession, data_dir: str, on_error: str = LENIENT
) -> DataFrame:
    """Count impressions, views, cart adds and orders per user and product."""
    return log_jobs.user_product_counts(
        _read_log_events(spark, data_dir, on_error, COUNTER_KEYS)
    )


def view_led_path_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    on_error: str = LENIENT,
) -> DataFrame:
    """Write a text report of the paths that start with a view, in first-seen order."""
    report = log_jobs.view_led_path_report(
        _read_log_events(spark, data_dir, on_error), on_error
    )
    target = target or scratch_path(spark, "report")
    write_report(report, target)
    report_lines = read_numbered_report(spark, target)
    return report_lines.withColumn("frequency", render.reported_frequency("line"))


def run_log_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the three jobs above, write their results and return row counts and totals per job."""
    path, log_format = locate_log(spark, data_dir)
    target = target or scratch_path(spark, "results")
    return log_jobs.run_jobs(
        spark, path, target, list(log_jobs.JOBS), LENIENT, log_format
    )


def ingest_event_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the log once into an event table partitioned by day, and return its rows."""
    events = ingest_log(
        read_lines(spark, data_dir), target or scratch_path(spark, "ingest")
    )
    return events.select(
        F.col("seq").alias("line_id"),
        "anonymous_id",
        "user_id",
        "received_at",
        "event_day",
        "kind",
        "product_id",
        "product_type",
        "section",
        F.array_join("product_ids", ",").alias("product_ids"),
        F.size("product_ids").cast("long").alias("product_count"),
    )


def validate_event_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report a validation error for each line that would fail a job or fall back to a default."""
    return validate_log(
        read_lines(spark, data_dir), target or scratch_path(spark, "validation")
    )


def log_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed for each event name."""
    return profile_schema(read_lines(spark, data_dir))


def visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the path counts: classified events with a section and a timestamp."""
    return _read_browsing_events(spark, data_dir).select(
        "seq",
        "anonymous_id",
        "received_at",
        "kind",
        "product_id",
        "product_type",
        "section",
    )


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the user-product counts: signed-in users' events and product IDs."""
    events = _read_user_product_events(spark, data_dir)
    return events.withColumn("product_ids", F.array_join("product_ids", ","))


def visitor_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each visitor's events in time order, e.g. ``view:p1 cart:p1 other``."""
    label = F.concat_ws(":", "kind", "product_id")
    pages = collect_event_pages(
        filter_timestamped(_read_log_events(spark, data_dir)), "anonymous_id", label
    )
    return pages.withColumn("events", F.array_join("events", " "))


def user_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's product events in log order, e.g. ``impression:p1,p2 view:p1``."""
    label = F.concat_ws(":", "kind", F.array_join("product_ids", ","))
    pages = collect_event_pages(
        _read_user_product_events(spark, data_dir), "user_id", label, order=("seq",)
    )
    return pages.withColumn("events", F.array_join("events", " "))


def path_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view and cart add in the log with its path segment and depth."""
    events = materialize(
        _read_browsing_events(spark, data_dir).select(*PATH_INPUT_COLUMNS)
    )
    return numbered_steps(events, timeline=Timeline(events, VISITOR_KEY)).select(
        "seq",
        "anonymous_id",
        "segment",
        "depth",
        render.step_text(path_step()).alias("step"),
    )


def view_led_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths that start with a view, separating those with and without a cart add."""
    return format_paths(
        count_paths(
            find_view_led_paths(filter_timestamped(_read_log_events(spark, data_dir)))
        )
    )


def user_product_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the user-product counts as a text report, and read its lines back."""
    records = user_product_counts(spark, data_dir).select(F.col("record").alias("line"))
    return write_report(records, target or scratch_path(spark, "report"))


def search_term_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths and cart adds that follow each search term."""
    return paths_after_searches(decode_searches(read_lines(spark, data_dir)))


def _read_log_events(
    spark: SparkSession,
    data_dir: str,
    on_error: str = LENIENT,
    needed: Sequence[str] = (),
) -> DataFrame:
    return decode_events(read_lines(spark, data_dir), on_error, needed)


def _read_browsing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_browsing_events(_read_log_events(spark, data_dir, needed=PATH_KEYS))


def _read_user_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = filter_product_events(
        filter_signed_in(_read_log_events(spark, data_dir, needed=COUNTER_KEYS))
    )
    return events.select("seq", "user_id", "kind", "product_ids")
