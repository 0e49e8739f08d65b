"""Ingest the raw log into an event table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics.log_quality import FAULTS, diagnose_lines
from shoptrail.functions.events import counted_products, is_kind
from shoptrail.functions.times import utc_day
from shoptrail.operators.decode import event_columns, is_blank, parse_lines
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.log import extract_file_number, line_id
from shoptrail.sources.scratch import materialize
from shoptrail.sources.sinks import write_table
from shoptrail.sources.store import Store, Table
from shoptrail.sources.tables import EVENT_COLUMNS, EVENTS_SCHEMA

# Values of the kind column for lines that are not events.
BLANK = "blank"
REJECTED = "rejected"

INGESTED_SCHEMA = f"{EVENTS_SCHEMA}, file_name string, event_day date"

# Streaming ingestion tables: the events, and their source files numbered in arrival order.
LOGGED_EVENTS = Table("events", INGESTED_SCHEMA, "event_day")
LOG_FILES = Table("log_files", "file_uri string, file_number bigint")

_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def classify_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each line as an event with ``file_name``, UTC ``event_day`` and ``passthrough_cols``.

    ``product_ids`` lists the products that the event counts towards. Lines that are not JSON
    objects get the kind ``blank`` or ``rejected``. Only rejected lines keep their text in ``line``.
    """
    invalid_kind = F.when(is_blank(), BLANK).when(F.isnull("record"), REJECTED)
    decoded = parse_lines(lines).select(
        *event_columns(),
        *passthrough_cols,
        "file_name",
        "line",
        invalid_kind.alias("unusable"),
    )
    return decoded.withColumns(
        {
            "product_ids": counted_products(),
            "kind": F.coalesce("unusable", "kind"),
            "line": F.when(F.col("unusable") == REJECTED, F.col("line")),
            "event_day": utc_day("received_at"),
        }
    ).drop("unusable")


def ingest_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Decode a log into ``table=events``, by day, and put rejected lines in ``table=quarantine``.

    One write fills both folders, so each line is parsed once and neither can appear without the
    other. Events without a time go to the null day. A second run replaces the first.

    Returns:
        The events, as :func:`read_ingested` gives them.
    """
    classified = classify_lines(lines).filter(~is_kind(BLANK))
    target_table = F.when(is_kind(REJECTED), "quarantine").otherwise("events")
    write_table(
        classified.withColumn("table", target_table), output_dir, ["table", "event_day"]
    )
    return read_ingested(lines.sparkSession, output_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read events written by :func:`ingest_log` or streaming ingestion, for use in any event job.

    ``seq`` follows log order, even if the streamed files arrived out of order.
    """
    store = Store(spark, output_dir)
    if store.note("job") is None:
        return _read_output_table(spark, output_dir, "events").select(
            *EVENT_COLUMNS, "file_name", "event_day"
        )
    events = store.read(LOGGED_EVENTS)
    files = materialize(number_files(store.read(LOG_FILES), "by_name"))
    if files.filter("file_number != by_name").isEmpty():
        return events
    joined = events.join(files, extract_file_number("seq") == F.col("file_number"))
    return joined.withColumn("seq", line_id("by_name", "seq")).select(*events.columns)


def number_files(files: DataFrame, output_col: str) -> DataFrame:
    """Number a stored table's files from 1 by ``file_uri``, ignoring compression suffixes."""
    normalized = files.withColumn(
        "plain", F.regexp_replace("file_uri", _COMPRESSION_SUFFIX, "")
    )
    return with_global_row_number(normalized, ["plain", "file_uri"], output_col).drop(
        "plain"
    )


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the raw lines quarantined by :func:`ingest_log`."""
    rejected = _read_output_table(spark, output_dir, "quarantine")
    return rejected.select(F.col("seq").alias("line_id"), "file_name", "line")


def validate_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate every line and write three data quality tables under ``output_dir``.

    ``faults`` contains all lines that failed validation, ``quarantine`` the unusable subset, and
    ``file_counts`` the line count and the count of each fault type per file.

    Returns:
        The ``faults`` table.
    """
    invalid_lines = diagnose_lines(lines).filter(F.col("fault").isNotNull())
    faults = write_table(invalid_lines, f"{output_dir}/faults")
    write_table(
        faults.filter("quarantined").drop("quarantined"), f"{output_dir}/quarantine"
    )

    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    fault_counts = faults.groupBy("file_name").agg(
        F.count("*").alias("faults"),
        F.count_if("quarantined").alias("quarantined"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
    )
    file_counts = line_counts.join(fault_counts, "file_name", "left").fillna(0)
    write_table(file_counts, f"{output_dir}/file_counts")
    return faults


def _read_output_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    df = spark.read.schema(f"{INGESTED_SCHEMA}, line string, table string").parquet(
        output_dir
    )
    return df.filter(F.col("table") == table)
