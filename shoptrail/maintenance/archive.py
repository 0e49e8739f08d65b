"""Daily pipeline that ingests new files from a log directory and runs the three reporting jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.log_jobs import INGESTED, JOBS, read_result, run_jobs
from shoptrail.operators.decode import LENIENT
from shoptrail.sources.sinks import validate_target, read_numbered_report
from shoptrail.streaming.ingest import log_ingester
from shoptrail.streaming.job import stream_lines

_ORDERED_JOB = "view_led_path_report"


def report_on_archive(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new files from ``archive_dir`` into ``output_dir/events`` and rebuild the reports.

    Input files are JSON Lines, optionally compressed. Each is decoded exactly once across reruns
    and restarts, and arrival order does not affect the results. Each job overwrites
    ``output_dir/<job>``.

    Returns:
        Every ``line`` read back from each ``job``, with its ``position`` if the report is ordered.
    """
    validate_target(spark, output_dir, archive_dir)
    events_path = f"{output_dir}/events"
    log_ingester().start(
        stream_lines(spark, archive_dir), events_path
    ).awaitTermination()
    run_jobs(spark, events_path, output_dir, list(JOBS), LENIENT, INGESTED)

    def read_job_lines(job: str) -> DataFrame:
        if job == _ORDERED_JOB:
            lines = read_numbered_report(spark, f"{output_dir}/{job}")
        else:
            records = read_result(spark, output_dir, job)
            lines = records.selectExpr("bigint(NULL) AS position", "record AS line")
        return lines.select(F.lit(job).alias("job"), "position", "line")

    return reduce(DataFrame.union, map(read_job_lines, JOBS))
