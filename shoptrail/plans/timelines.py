"""Event ordering and data quality queries: timelines, sessions, duplicates and anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import log_quality, visits
from shoptrail.operators.copies import deduplicate_events
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_events, read_revisions


def visitor_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each visitor's events and number the segments used to build paths."""
    return visits.assign_timeline_positions(read_events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout and summarize each session."""
    return visits.summarize_sessions(read_events(spark, data_dir))


def drop_resent_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate tracker resends, write the events and return each with its occurrence count."""
    deduplicated_events = deduplicate_events(read_events(spark, data_dir))
    return write_table(
        deduplicated_events, target or scratch_path(spark, "events")
    ).select("seq", "anonymous_id", "received_at", "event", "product_id", "copies")


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness per day, which indicates when that day's paths are final."""
    return log_quality.measure_lateness(read_events(spark, data_dir))


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 4.0,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Detect hours with abnormally low or high event volume."""
    return log_quality.detect_hourly_anomalies(
        read_events(spark, data_dir), min_score, first_hour, last_hour
    )


def catalog_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged product types that are missing or differ from the catalog, for correction."""
    events = read_events(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    return log_quality.find_product_type_mismatches(events, revisions)
