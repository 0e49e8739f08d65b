"""The three reporting jobs that run directly on the raw log, and their runner."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import render
from shoptrail.maintenance.ingest import read_ingested
from shoptrail.operators.decode import (
    COUNTER_KEYS,
    PATH_KEYS,
    STRICT,
    validate_error_mode,
    decode_events,
)
from shoptrail.operators.filters import filter_by_section, filter_timestamped
from shoptrail.operators.once import with_pushdown_barrier
from shoptrail.operators.paths import count_paths, count_view_led_paths, find_paths
from shoptrail.operators.touches import count_user_products, counter_total
from shoptrail.sources.log import LOG_FORMATS, read_log
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.sinks import (
    validate_target,
    is_complete,
    read_report,
    write_report,
    write_table,
)


def product_path_frequency(events: DataFrame, on_error: str = STRICT) -> DataFrame:
    """Count the occurrences of each path among events that have a page section.

    Each path is returned as structured ``steps``, a formatted ``path`` and a ``record`` that
    includes its count. In strict mode, an event with a section but no valid timestamp fails the job.
    """
    counts = count_paths(
        find_paths(_validate_event_times(filter_by_section(events), on_error))
    )
    return counts.select(
        render.format_path().alias("path"),
        "frequency",
        render.format_path_record().alias("record"),
        "steps",
    )


def user_product_counts(events: DataFrame) -> DataFrame:
    """Count impressions, views, cart adds and orders per user and product, ignoring timestamps."""
    return count_user_products(events).withColumn(
        "record", render.format_counts_record()
    )


def view_led_path_report(events: DataFrame, on_error: str = STRICT) -> DataFrame:
    """Return a report ``line`` for each path that starts with a view, ordered by first occurrence.

    Events are included whether or not they have a section. In strict mode, an event without a
    valid timestamp fails the job.
    """
    line = render.format_report_line(render.format_quoted_path())
    counts = count_view_led_paths(_validate_event_times(events, on_error))
    return counts.select(line.alias("line"), "frequency")


@dataclass(frozen=True)
class _TextFormat:
    """Expressions to format a result row as a text line and parse its count from that line."""

    line: Callable[[], Column]
    amount: Callable[[str], Column]


@dataclass(frozen=True, kw_only=True)
class _Job:
    """A job's transformation and output formats. ``amount`` is summed to total the Parquet rows."""

    compute: Callable[[DataFrame, str], DataFrame]
    needed_keys: tuple[str, ...] = ()
    amount: Callable[[], Column] = lambda: F.col("frequency")
    texts: Mapping[str, _TextFormat]


INGESTED = "ingested"
INPUT_FORMATS = (*LOG_FORMATS, INGESTED)
RESULT_FORMATS = ("parquet", "lines", "records")

JOBS = {
    "product_path_frequency": _Job(
        compute=product_path_frequency,
        needed_keys=PATH_KEYS,
        texts={
            "lines": _TextFormat(
                lambda: render.format_report_line("path"), render.reported_frequency
            ),
            "records": _TextFormat(lambda: F.col("record"), render.recorded_frequency),
        },
    ),
    "user_product_counts": _Job(
        compute=lambda events, on_error: user_product_counts(events),
        needed_keys=COUNTER_KEYS,
        amount=counter_total,
        texts=dict.fromkeys(
            ("lines", "records"),
            _TextFormat(lambda: F.col("record"), render.recorded_total),
        ),
    ),
    "view_led_path_report": _Job(
        compute=view_led_path_report,
        texts=dict.fromkeys(
            RESULT_FORMATS,
            _TextFormat(lambda: F.col("line"), render.reported_frequency),
        ),
    ),
}
DEFAULT_JOBS = ("product_path_frequency",)


def run_jobs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    jobs: Sequence[str] = DEFAULT_JOBS,
    on_error: str = STRICT,
    log_format: str = "text",
    result_format: str = "parquet",
) -> DataFrame:
    """Run jobs over a log and overwrite ``output_dir/<job>`` with each result.

    The log is decoded once and shared across jobs. If ``log_format`` is ``ingested``, the input is
    a previously decoded event table and the raw log is not needed.

    Results are written as ``parquet``, or as text in the report ``lines`` or ``records`` format.
    The view-led report is always written as report lines. A directory gets its ``_SUCCESS`` marker
    only after the write completes.

    Returns:
        One row per ``job``, with the number of ``result_rows`` read back from its output directory
        and the ``total`` of their counts.
    """
    unknown_jobs = [name for name in jobs if name not in JOBS]
    if unknown_jobs or not jobs:
        raise ValueError(
            f"Unknown jobs {unknown_jobs}; choose one or more of {', '.join(JOBS)}"
        )
    if result_format not in RESULT_FORMATS:
        raise ValueError(
            f"Unknown result format {result_format!r}; use one of {RESULT_FORMATS}"
        )
    validate_error_mode(on_error)
    targets = {name: f"{output_dir}/{name}" for name in jobs}
    for target in targets.values():
        validate_target(spark, target, input_path)

    summary = []
    with scratch_scope():
        if log_format == INGESTED:
            events = read_ingested(spark, input_path)
        else:
            lines = read_log(spark, input_path, log_format)
            if len(targets) > 1:
                events = materialize(decode_events(lines, on_error).drop("event"))
            else:
                events = decode_events(lines, on_error, JOBS[jobs[0]].needed_keys)
        for name, target in targets.items():
            job = JOBS[name]
            row_count, total = _write_result(
                job, job.compute(events, on_error), target, result_format
            )
            summary.append({"job": name, "result_rows": row_count, "total": total or 0})
    return spark.createDataFrame(pa.Table.from_pylist(summary))


def read_result(
    spark: SparkSession, output_dir: str, job: str, result_format: str = "parquet"
) -> DataFrame:
    """Read a job's output from :func:`run_jobs`, raising if it is missing or incomplete."""
    target = f"{output_dir}/{job}"
    if not is_complete(spark, target):
        raise FileNotFoundError(f"No complete result in {target}")
    is_text = result_format in JOBS[job].texts
    return read_report(spark, target) if is_text else spark.read.parquet(target)


def _validate_event_times(events: DataFrame, on_error: str) -> DataFrame:
    return filter_timestamped(
        with_pushdown_barrier(events, "received_at", F.col("received_at")), on_error
    )


def _write_result(
    job: _Job, result: DataFrame, target: str, result_format: str
) -> tuple[int, int | None]:
    if text_format := job.texts.get(result_format):
        written = write_report(result.withColumn("line", text_format.line()), target)
        amount = text_format.amount("line")
    else:
        written = write_table(result, target)
        amount = job.amount()
    return written.agg(F.count("*"), F.sum(amount)).first()
