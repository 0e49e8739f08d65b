"""End-to-end tests for the three log jobs. All log lines are synthetic test data."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoptrail import log_jobs
from shoptrail.cli import main
from shoptrail.maintenance.ingest import ingest_log
from shoptrail.operators.decode import LENIENT
from shoptrail.plans import raw_log_sql
from shoptrail.session import settings
from shoptrail.sources.sinks import read_numbered_report
from shoptrail.sources.tables import read_lines
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.shops import CARTED, LISTED, ORDERED, VIEWED

PATHS, COUNTS, REPORT = log_jobs.JOBS
JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
SHOE = ("p1", "shoe")
BAG = ("p2", "bag")
HAT = ("p3", "hat")
BOOT = ("p1", "boot")


def visit(
    anonymous_id, second, event_name, product=(), section="UserRecoPDP", hour="01T10"
):
    return {
        "anonymousId": anonymous_id,
        "receivedAt": f"2024-01-{hour}:00:{second:02}.000Z",
        "event": event_name,
        "properties": {
            **dict(zip(("product_id", "product_type"), product)),
            "section": section,
        },
    }


def make_product_event(user_id, event_name, product_id):
    return {
        "userId": user_id,
        "event": event_name,
        "properties": {"product_id": product_id, "quantity": 5},
    }


BROWSING_EVENTS = [
    visit("a1", 3, CARTED, BAG),
    visit("a1", 1, VIEWED, SHOE),
    visit("a2", 1, VIEWED, SHOE),
    visit("a1", 2, VIEWED, BAG),
    visit("a2", 2, VIEWED, BAG, hour="09T10"),
    visit("a2", 3, CARTED, BAG, hour="09T10"),
    visit("a2", 4, CARTED, HAT, hour="09T10"),
    visit("a3", 1, VIEWED, SHOE),
    visit("a3", 2, ORDERED, SHOE),
    visit("a3", 3, VIEWED, SHOE),
    visit("a4", 1, VIEWED, SHOE),
    visit("a4", 2, "search", section=None),
    visit("a4", 3, VIEWED, BAG),
    visit("a5", 1, VIEWED, SHOE, "Home"),
    visit("a5", 2, CARTED, BAG, "Home"),
    visit("a6", 1, VIEWED, SHOE, "", hour="01T09"),
    visit("a6", 2, VIEWED, BAG, "", hour="01T09"),
    visit("a7", 1, VIEWED, BOOT),
    visit("a7", 2, None),
    visit("a7", 3, VIEWED, HAT, section=None),
]

ENGAGEMENT_EVENTS = [
    make_product_event("u1", LISTED, ["p1", "p2", "p1"]),
    make_product_event("u1", VIEWED, "p1"),
    make_product_event("u1", VIEWED, "p1"),
    make_product_event("u1", CARTED, "p1"),
    make_product_event("u1", ORDERED, "p1"),
    make_product_event("u2", ORDERED, "p2"),
    make_product_event("u2", LISTED, []),
    make_product_event("u2", LISTED, ["", None]),
    make_product_event("u2", LISTED, "p1"),
    make_product_event("u2", VIEWED, ""),
    make_product_event("u2", VIEWED, None),
    make_product_event("u2", VIEWED, ["p1"]),
    make_product_event("u2", "Product_Viewed", "p1"),
    make_product_event("u2", None, "p1"),
    make_product_event(None, VIEWED, "p1"),
    make_product_event("", VIEWED, 7),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes a log and runs jobs on it, reusing one output directory."""

    def run_jobs_on_lines(lines, *jobs, **options):
        raw_lines = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (tmp_path / "log.txt").write_text("\n".join(raw_lines))
        summary_df = log_jobs.run_jobs(
            spark, f"{tmp_path}/log.txt", str(tmp_path), jobs, **options
        )
        return to_tuples(summary_df)

    return run_jobs_on_lines


def read_output_lines(output_dir):
    return "".join(
        part.read_text("utf-8") for part in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_paths_use_only_events_with_a_section(run, tmp_path):
    assert run(BROWSING_EVENTS, PATHS, result_format="lines") == [(PATHS, 6, 9)]
    assert sorted(read_output_lines(tmp_path / PATHS)) == [
        "[p1, boot] : 1",
        "[p1, shoe] -> [p2, bag, Cart] : 1",
        "[p1, shoe] -> [p2, bag] -> [p2, bag, Cart] : 2",
        "[p1, shoe] -> [p2, bag] : 2",
        "[p1, shoe] : 2",
        "[p3, hat, Cart] : 1",
    ]


def test_writes_paths_in_records_format(run, tmp_path):
    assert run(BROWSING_EVENTS, PATHS, result_format="records") == [(PATHS, 6, 9)]
    assert (
        "ProductSeqFrequency(List([p1, shoe], [p2, bag, Cart]),1)"
        in read_output_lines(tmp_path / PATHS)
    )


def test_view_led_report_preserves_first_seen_order_across_part_files(
    spark, run, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert run(BROWSING_EVENTS, REPORT) == [(REPORT, 6, 10)]
    assert len(list((tmp_path / REPORT).glob("part-*"))) > 1
    assert read_output_lines(tmp_path / REPORT) == [
        "['p1', 'shoe'] -> ['p2', 'bag'] -> ['p2', 'bag', 'in cart'] : 2",
        "['p1', 'shoe'] : 3",
        "['p2', 'bag'] : 1",
        "['p1', 'shoe'] -> ['p2', 'bag', 'in cart'] : 2",
        "['p1', 'boot'] : 1",
        "['p3', 'hat'] : 1",
    ]
    report_df = read_numbered_report(spark, str(tmp_path / REPORT))
    assert sorted(to_tuples(report_df)) == list(
        enumerate(read_output_lines(tmp_path / REPORT), 1)
    )


def test_counts_do_not_require_timestamps_in_strict_mode(run, tmp_path):
    assert run(ENGAGEMENT_EVENTS, COUNTS, result_format="records") == [(COUNTS, 5, 10)]
    template = (
        "UserProductCount({},ImpressionCount: {} ProductViewCount: {} ATCCount: {} "
    )
    template += "ProductOrderCount: {})"
    assert sorted(read_output_lines(tmp_path / COUNTS)) == [
        template.format(",7", 0, 1, 0, 0),
        template.format("u1,p1", 2, 2, 1, 1),
        template.format("u1,p2", 1, 0, 0, 0),
        template.format("u2,", 1, 0, 0, 0),
        template.format("u2,p2", 0, 0, 0, 1),
    ]


def test_keeps_identically_formatted_paths_distinct_and_groups_null_visitors(
    spark, run, tmp_path
):
    lines = [visit(None, 1, VIEWED), visit(None, 1, CARTED, BAG)]
    run(
        lines + [visit("a", 1, VIEWED, ("None", "None")), visit("a", 2, CARTED, BAG)],
        PATHS,
    )
    rows = log_jobs.read_result(spark, str(tmp_path), PATHS).collect()
    expected_record = "ProductSeqFrequency(List([None, None], [p2, bag, Cart]),1)"
    assert [row.record for row in rows] == [expected_record, expected_record]
    assert {row.steps[0].product_id for row in rows} == {None, "None"}


def test_report_quoting_matches_python_repr(run, tmp_path):
    values = ["kids' wear", 'the "best"', "5'10\"", "back\\slash", "two\r\nlines\t"]
    values += ["茶器", "", None]
    lines = [
        visit(f"a{index}", 1, VIEWED, ("p1", value))
        for index, value in enumerate(values)
    ]
    run(lines, REPORT)
    assert read_output_lines(tmp_path / REPORT) == [
        f"{['p1', value]} : 1" for value in values
    ]


def test_invalid_timestamp_fails_only_jobs_that_require_it(run):
    without_section = {
        **visit("a", 1, VIEWED, SHOE, section=None),
        "receivedAt": "yesterday",
    }
    with_section = {**visit("a", 1, "search"), "receivedAt": "yesterday"}
    assert run([*BROWSING_EVENTS, without_section], PATHS) == [(PATHS, 6, 9)]
    assert run([*BROWSING_EVENTS, with_section], PATHS, on_error=LENIENT) == [
        (PATHS, 6, 9)
    ]
    for line, job in [(with_section, PATHS), (without_section, REPORT)]:
        with pytest.raises(JOB_EXCEPTIONS, match="invalid receivedAt"):
            run([*BROWSING_EVENTS, line], job)


@pytest.mark.parametrize("job", log_jobs.JOBS)
def test_malformed_line_fails_strict_run_and_leaves_no_result(
    spark, run, tmp_path, job
):
    with pytest.raises(JOB_EXCEPTIONS, match="Not a JSON object"):
        run([*BROWSING_EVENTS, "{bad"], job)
    with pytest.raises(FileNotFoundError):
        log_jobs.read_result(spark, str(tmp_path), job)


def test_run_on_empty_log_overwrites_all_results(run, tmp_path):
    run(BROWSING_EVENTS + ENGAGEMENT_EVENTS, PATHS, COUNTS, REPORT, on_error=LENIENT)
    assert run([], PATHS, COUNTS, REPORT) == [
        (PATHS, 0, 0),
        (COUNTS, 0, 0),
        (REPORT, 0, 0),
    ]
    assert read_output_lines(tmp_path / REPORT) == []


def test_rejects_invalid_arguments_before_reading_input(spark, tmp_path):
    missing_path = f"{tmp_path}/missing"
    output_dir = str(tmp_path)
    with pytest.raises(ValueError, match="no_such_job"):
        log_jobs.run_jobs(spark, missing_path, output_dir, [PATHS, "no_such_job"])
    with pytest.raises(ValueError, match="error mode"):
        log_jobs.run_jobs(spark, missing_path, output_dir, on_error="ignore")
    with pytest.raises(ValueError, match="would replace the input"):
        log_jobs.run_jobs(spark, f"{output_dir}/{PATHS}/log.txt", output_dir)


def test_jobs_match_reference_sql_on_ingested_table(spark, odd_shop, tmp_path):
    events_df = ingest_log(read_lines(spark, odd_shop), str(tmp_path))
    paths_df = log_jobs.product_path_frequency(events_df, LENIENT).drop("steps")
    assert_matches_sql(paths_df, odd_shop, raw_log_sql.PRODUCT_PATH_FREQUENCY)
    counts_df = log_jobs.user_product_counts(events_df)
    assert_matches_sql(counts_df, odd_shop, raw_log_sql.USER_PRODUCT_COUNTS)


def test_cli_runs_path_frequency_job_by_default(spark, tmp_path, capsys):
    (tmp_path / "log.txt").write_text("\n".join(map(json.dumps, BROWSING_EVENTS)))
    main(["jobs", "--input", f"{tmp_path}/log.txt", "--output", f"{tmp_path}/out"])
    assert [job_dir.name for job_dir in (tmp_path / "out").iterdir()] == [PATHS]
    assert f"|{PATHS}|6" in capsys.readouterr().out
