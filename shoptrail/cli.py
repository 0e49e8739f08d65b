"""Command-line interface."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any, get_args

from pyspark.errors import PySparkException

from shoptrail import log_jobs
from shoptrail.maintenance.ingest import ingest_log, validate_log
from shoptrail.operators.decode import ERROR_MODES, STRICT
from shoptrail.plans.catalog import QUERIES
from shoptrail.session import build_session
from shoptrail.sources.log import LOG_FORMATS, read_log
from shoptrail.sources.sinks import validate_target, write_table
from shoptrail.sources.store import Store
from shoptrail.sources.tables import TABLES, table_path
from shoptrail.streaming import counters, ingest, paths, products, visits
from shoptrail.streaming.job import stream_events, stream_lines

LOG_STREAMS = {
    "ingest_log": ingest.log_ingester,
    "user_product_counts": counters.user_product_counter,
}
EVENT_STREAMS = {
    "path_frequency": paths.path_counter,
    "finished_paths": paths.path_publisher,
    "section_windows": counters.section_monitor,
    "trending_products": products.trend_tracker,
    "cart_outcomes": products.cart_tracker,
    "visitor_sessions": visits.session_tracker,
    "recently_viewed": visits.recent_view_tracker,
    "drop_resent_events": ingest.resend_filter,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (PySparkException, ValueError) as error:
        raise SystemExit(f"shoptrail: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    jobs_parser = add_command("jobs", _jobs)
    stream_parser = add_command("stream", _stream)
    for io_parser in (
        jobs_parser,
        stream_parser,
        add_command("ingest", _ingest),
        add_command("validate", _validate),
    ):
        io_parser.add_argument(
            "--input", required=True, help="a file, folder or pattern"
        )
        io_parser.add_argument("--output", required=True, help="the folder to write to")
        formats = log_jobs.INPUT_FORMATS if io_parser is jobs_parser else LOG_FORMATS
        io_parser.add_argument("--log-format", choices=formats, default="text")

    jobs_parser.add_argument(
        "--job", action="append", choices=[*log_jobs.JOBS, "all"], help="repeatable"
    )
    jobs_parser.add_argument("--on-error", choices=ERROR_MODES, default=STRICT)
    jobs_parser.add_argument(
        "--result-format", choices=log_jobs.RESULT_FORMATS, default="parquet"
    )

    stream_parser.add_argument("name", choices=[*LOG_STREAMS, *EVENT_STREAMS])
    stream_parser.add_argument(
        "--every", help="keep running and poll this often, like '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the tables, or a text log"
    )
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    for command_parser in (query_parser, stream_parser):
        command_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter; durations in minutes, dates and times in ISO form",
        )

    add_command("list", _list)
    add_command("unused", _unused).add_argument(
        "store", help="the folder of a stream or stored table"
    )
    return parser


def _jobs(options: argparse.Namespace) -> None:
    """Count paths and engagement in a raw log."""
    job_names = options.job or log_jobs.DEFAULT_JOBS
    summary = log_jobs.run_jobs(
        build_session(),
        options.input,
        options.output,
        list(log_jobs.JOBS) if "all" in job_names else job_names,
        options.on_error,
        options.log_format,
        options.result_format,
    )
    summary.show(truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Decode a raw log into an event table partitioned by day."""
    spark = build_session()
    validate_target(spark, options.output, options.input)
    events = ingest_log(
        read_log(spark, options.input, options.log_format), options.output
    )
    events.groupBy("kind").count().show()


def _validate(options: argparse.Namespace) -> None:
    """Find invalid lines in a raw log."""
    spark = build_session()
    validate_target(spark, options.output, options.input)
    lines = read_log(spark, options.input, options.log_format)
    validate_log(lines, options.output).groupBy("fault", "quarantined").count().show()


def _stream(options: argparse.Namespace) -> None:
    """Incrementally update a stored table as new files arrive."""
    job_factory = (LOG_STREAMS | EVENT_STREAMS)[options.name]
    job = job_factory(
        **dict(_parse_parameter(job_factory, setting) for setting in options.set)
    )
    spark = build_session()
    validate_target(spark, options.output, options.input)
    if options.name in LOG_STREAMS:
        source = stream_lines(
            spark, options.input, options.files_per_batch, options.log_format
        )
    else:
        source = stream_events(spark, options.input, options.files_per_batch)
    job.start(source, options.output, options.every).awaitTermination()
    job.result(Store(spark, options.output)).show()


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    query = QUERIES[options.name]
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    spark = build_session()
    for target in filter(None, (options.output, parameters.get("target"))):
        for table in TABLES:
            validate_target(spark, target, table_path(options.data, table))
    result = query(spark, options.data, **parameters)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=80)


def _list(options: argparse.Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name}({', '.join(_get_query_parameters(query))})\n    {inspect.getdoc(query)}"
        )


def _unused(options: argparse.Namespace) -> None:
    """List the folders of a store that are no longer needed."""
    for folder in Store(build_session(), options.store).unused_folders():
        print(folder)


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param for param in parameters if param.default is not param.empty
    }


def _parse_parameter(query: Callable, setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    parameters = _get_query_parameters(query)
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has {list(parameters)}"
        )
    annotation = parameters[name].annotation
    param_type = next(iter(get_args(annotation)), annotation)
    if param_type is timedelta:
        return name, timedelta(minutes=float(raw_value))
    if param_type is datetime:
        timestamp = datetime.fromisoformat(raw_value)
        return name, timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return name, (
        date.fromisoformat(raw_value) if param_type is date else param_type(raw_value)
    )
