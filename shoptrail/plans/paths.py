"""Queries that count or list complete browsing paths from the typed event feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import path_reports
from shoptrail.functions import render
from shoptrail.functions.events import RECOMMENDATION_SECTION
from shoptrail.functions.times import VISIT_TIMEOUT
from shoptrail.operators.filters import filter_browsing_events
from shoptrail.operators.paths import find_numbered_paths, format_paths, step_count
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.sinks import write_report, write_table
from shoptrail.sources.tables import read_events, read_revisions


def path_report_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each path and its count as a line of text, and read the lines back."""
    counts = path_reports.path_frequency(read_events(spark, data_dir))
    lines = counts.select(render.format_report_line(render.format_path()).alias("line"))
    return write_report(lines, target or scratch_path(spark, "report"))


def visitor_paths(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per path with its visitor, timestamps and outcome for drill-down analysis."""
    paths = find_numbered_paths(
        filter_browsing_events(read_events(spark, data_dir))
    ).select(
        "first_seq",
        "anonymous_id",
        "path_no",
        "started_at",
        "ended_at",
        step_count().alias("step_count"),
        "carted",
        "steps",
    )
    return format_paths(write_table(paths, target or scratch_path(spark, "paths")))


def reco_section_path_frequency(
    spark: SparkSession, data_dir: str, section: str = RECOMMENDATION_SECTION
) -> DataFrame:
    """Count paths within one page section, by default the recommendation section."""
    return format_paths(
        path_reports.path_frequency(read_events(spark, data_dir), section)
    )


def timeout_path_frequency(
    spark: SparkSession, data_dir: str, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Count paths, also splitting on an inactivity timeout to separate views days apart."""
    return format_paths(
        path_reports.path_frequency(read_events(spark, data_dir), timeout=timeout)
    )


def type_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product-type paths, which recur far more often than product-level paths."""
    counts = path_reports.type_path_frequency(read_events(spark, data_dir))
    return counts.select(render.format_type_path().alias("path"), "frequency", "views")


def path_frequency_without_robots(
    spark: SparkSession, data_dir: str, target: str | None = None, per_minute: int = 30
) -> DataFrame:
    """Detect bots by event rate, write them to ``target``, and count paths excluding them."""
    events = read_events(spark, data_dir)
    robots = path_reports.find_robots(events, per_minute)
    robots = write_table(robots, target or scratch_path(spark, "robots"))
    return format_paths(
        path_reports.path_frequency(path_reports.without_visitors(events, robots))
    )


def cross_device_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths built per resolved user identity instead of per device."""
    return format_paths(
        path_reports.cross_device_path_frequency(read_events(spark, data_dir))
    )


def catalog_typed_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths using catalog product types, so misspelled types do not split the counts."""
    events = read_events(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    return format_paths(path_reports.catalog_typed_path_frequency(events, revisions))


def view_led_path_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and cart conversions for each view sequence."""
    return format_paths(
        path_reports.view_sequence_conversion(read_events(spark, data_dir)), "views"
    )


def path_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product sequences whose counts differ between the section and view-led path rules."""
    return format_paths(path_reports.compare_path_rules(read_events(spark, data_dir)))


def top_paths_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 multi-step paths by distinct visitors, so no single visitor dominates."""
    return path_reports.top_paths_by_visitors(read_events(spark, data_dir))


def top_cart_paths_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent paths leading to a cart add for each product."""
    return path_reports.top_cart_paths(read_events(spark, data_dir))


def weekly_rising_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top 20 paths by week-over-week increase in frequency."""
    return path_reports.rising_paths(read_events(spark, data_dir))
