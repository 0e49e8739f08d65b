"""Shared streaming infrastructure: file sources and exactly-once store updates."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.files import SharedPath
from shoptrail.sources.log import (
    LINES_SCHEMA,
    validate_log_format,
    position_in_file,
    source_file_name,
    repartition_for_decoding,
)
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.store import Store
from shoptrail.sources.tables import FEED_SCHEMA, flatten_feed

CommitMetadata = dict[str, Any]


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the typed feed's Parquet files as a stream of events."""
    return flatten_feed(
        _stream_files(spark, path, "parquet", FEED_SCHEMA, files_per_batch)
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    log_format: str = "text",
) -> DataFrame:
    """Read log files as a stream of lines.

    Streaming DataFrames do not support row numbering, so text lines carry their ``file_uri`` and
    split offset (``split_start``) instead of a ``line_id``; see :func:`prepare_batch_lines`.
    """
    validate_log_format(log_format)
    if log_format == "parquet":
        return _stream_files(spark, path, "parquet", LINES_SCHEMA, files_per_batch)
    return _stream_files(spark, path, "text", "value string", files_per_batch).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        source_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )


def prepare_batch_lines(lines: DataFrame) -> DataFrame:
    """Repartition a micro-batch for decoding. Text lines get their position in the file as ID."""
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", position_in_file("split_start"))
    return repartition_for_decoding(lines, "line_id")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, kw_only=True)
class StreamJob:
    """A streaming job that maintains the tables of one store.

    Attributes:
        name: Uniquely identifies the job, including the parameters that affect its state.
        prepare: Transforms the stream before micro-batching, so that filters and column
            projections are pushed down to the scan.
        condense: Transforms a micro-batch without using state. The output is materialized once.
        apply: Writes the condensed batch's changes to the store and may return commit metadata.
        result: Reads the job's result from the store.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame] = _identity
    condense: Callable[[DataFrame], DataFrame] = _identity
    apply: Callable[[DataFrame, Store], CommitMetadata | None]
    result: Callable[[Store], DataFrame]

    def start(
        self, stream: DataFrame, state_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, polling at ``trigger_interval`` or, if unset, stopping once caught up.

        On restart, Spark replays the last micro-batch with the same batch ID. The ID is
        committed with the tables, so each batch is applied exactly once.
        """
        spark = stream.sparkSession
        store = Store(spark, state_dir)
        checkpoint = f"{state_dir}/checkpoint"
        store.claim(f"stream of {self.name}")
        if (
            store.note("batch_id") is not None
            and not SharedPath(spark, checkpoint).exists()
        ):
            raise ValueError(
                f"{checkpoint} is gone, so nothing tells which files have been read"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.note("batch_id", -1):
                with scratch_scope():
                    condensed_df = materialize(self.condense(batch_df), spark)
                    store.commit(
                        batch_id=batch_id, **(self.apply(condensed_df, store) or {})
                    )

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame, state_dir: str) -> DataFrame:
        """Process every file that has arrived since the last run, and return the result."""
        self.start(stream, state_dir).awaitTermination()
        return self.result(Store(stream.sparkSession, state_dir))


def get_max_event_time(events: DataFrame, store: Store) -> int | None:
    """Return the maximum event time across ``events`` and the stored ``clock``, in microseconds."""
    batch_max = events.select(F.max(F.unix_micros("received_at"))).first()[0]
    return max(
        (time for time in (batch_max, store.note("clock")) if time is not None),
        default=None,
    )


def expand_days(days: Collection[str], *offsets: int) -> set[str]:
    """Return the given ISO dates plus each date shifted by each offset, in days."""
    return {
        *days,
        *(str(np.datetime64(day) + offset) for day in days for offset in offsets),
    }


def _stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    source = SharedPath(spark, path)
    if source.is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, _, file_name = str(source).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # By default, Spark ignores files more than a week older than the newest file seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, schema)
