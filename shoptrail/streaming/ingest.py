"""Streaming jobs that ingest the raw log or the deduplicated feed into event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_kind
from shoptrail.functions.times import utc_day
from shoptrail.maintenance.ingest import (
    BLANK,
    LOG_FILES,
    LOGGED_EVENTS,
    REJECTED,
    classify_lines,
    number_files,
)
from shoptrail.operators.copies import deduplicate_events, drop_known_events
from shoptrail.sources.log import LINES_SCHEMA, line_id
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import NULL_PARTITION, Store, Table
from shoptrail.sources.tables import EVENTS_SCHEMA
from shoptrail.streaming.job import CommitMetadata, StreamJob, prepare_batch_lines

QUARANTINE = Table("quarantine", LINES_SCHEMA)
BLANK_LINES = Table("blank_lines", "file_name string, line_count bigint")
UNIQUE_EVENTS = Table("unique_events", f"{EVENTS_SCHEMA}, event_day date", "event_day")


def log_ingester() -> StreamJob:
    """Build a job that stores each log line as an event, quarantines it or counts it as blank.

    Text files are numbered as they arrive. A line id combines that number with the line's position.
    """
    return StreamJob(
        name="log lines",
        condense=_classify_batch,
        apply=_append_lines,
        result=_summarize_ingested_lines,
    )


def resend_filter() -> StreamJob:
    """Build a job that deduplicates events, no matter how late a duplicate arrives."""
    return StreamJob(
        name="events without copies",
        condense=lambda events: deduplicate_events(events).withColumn(
            "event_day", utc_day("received_at")
        ),
        apply=_append_new_events,
        result=lambda store: store.read(UNIQUE_EVENTS),
    )


def _classify_batch(lines: DataFrame) -> DataFrame:
    return classify_lines(
        prepare_batch_lines(lines), *{"file_uri"}.intersection(lines.columns)
    )


def _append_lines(lines: DataFrame, store: Store) -> CommitMetadata:
    file_count = store.note("files", 0)
    if "file_uri" in lines.columns:
        files = number_files(
            materialize(lines.select("file_uri").distinct()), "file_number"
        )
        files = materialize(
            files.withColumn("file_number", F.col("file_number") + file_count)
        )
        lines = lines.join(files, "file_uri").withColumn(
            "seq", line_id("file_number", "seq")
        )
        store.write(LOG_FILES, files)
        file_count += files.count()
    store.write(LOGGED_EVENTS, lines.filter(~is_kind(BLANK, REJECTED)))
    store.write(
        QUARANTINE, lines.filter(is_kind(REJECTED)).withColumnRenamed("seq", "line_id")
    )
    blank_counts = (
        lines.filter(is_kind(BLANK))
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
    )
    store.write(BLANK_LINES, blank_counts)
    return {"files": file_count}


def _summarize_ingested_lines(store: Store) -> DataFrame:
    """Return the line count, timestamped line count and latest timestamp per file and kind."""
    line_count = F.lit(1).alias("line_count")
    events = store.read(LOGGED_EVENTS).select(
        "file_name", "kind", "received_at", line_count
    )
    rejected = store.read(QUARANTINE).select(
        "file_name", F.lit(REJECTED).alias("kind"), line_count
    )
    blank_counts = store.read(BLANK_LINES).withColumn("kind", F.lit(BLANK))
    return (
        events.unionByName(rejected.unionByName(blank_counts), allowMissingColumns=True)
        .groupBy("file_name", "kind")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("received_at").alias("timed"),
            F.max("received_at").alias("latest"),
        )
    )


def _append_new_events(events: DataFrame, store: Store) -> None:
    """Append events that are not already stored.

    Duplicates share the original's timestamp, so only the batch's date partitions are scanned.
    """
    existing_events = store.read(
        UNIQUE_EVENTS, store.touched(UNIQUE_EVENTS, events) - {NULL_PARTITION}
    )
    store.write(UNIQUE_EVENTS, drop_known_events(events, existing_events))
