"""Test that all ways of reading text logs give the same results. The log lines are synthetic."""

import gzip
import json

import pytest

from shoptrail.cli import main
from shoptrail.log_jobs import read_result
from shoptrail.maintenance.archive import report_on_archive
from shoptrail.maintenance.ingest import read_ingested
from shoptrail.operators.decode import LENIENT, decode_events
from shoptrail.plans import raw_log
from shoptrail.sources.log import read_log
from tests.support.compare import to_tuples
from tests.support.shops import CARTED, VIEWED

TIED_PATH = "[p9, t] -> [p5, t] -> [p1, t, Cart]"


def line(event_name, product_id=None, **properties):
    """Build a JSON log line with a fixed timestamp, so only log position determines event order."""
    properties |= {"product_id": product_id, "product_type": "t", "section": "Home"}
    record = {
        "anonymousId": "a",
        "receivedAt": "2025-03-03T10:00:00.0Z",
        "event": event_name,
    }
    return json.dumps({**record, "properties": properties}) + "\n"


def write_first_day(log_dir):
    lines = line(VIEWED, "p9") + line(VIEWED, "p5")
    (log_dir / "1.jsonl.gz").write_bytes(gzip.compress(lines.encode()))


@pytest.fixture
def log(tmp_path):
    """Create a log folder containing only the second day's file."""
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "2.jsonl").write_text(line(CARTED, "p1") + "not an object\n")
    return tmp_path / "log"


def test_named_queries_read_text_logs_from_folder_or_glob(spark, log):
    write_first_day(log)
    for path in (log, log / "*.jsonl*"):
        assert (
            raw_log.product_path_frequency(spark, str(path)).first().path == TIED_PATH
        )


def test_out_of_order_files_are_ingested_once_and_read_in_order(spark, log, tmp_path):
    output_dir = str(tmp_path / "out")
    report_on_archive(spark, str(log), output_dir)
    write_first_day(log)

    assert sorted(to_tuples(report_on_archive(spark, str(log), output_dir))) == [
        (
            "product_path_frequency",
            None,
            "ProductSeqFrequency(List([p9, t], [p5, t], [p1, t, Cart]),1)",
        ),
        (
            "view_led_path_report",
            1,
            "['p9', 't'] -> ['p5', 't'] -> ['p1', 't', 'in cart'] : 1",
        ),
    ]
    product_by_seq = dict(
        to_tuples(
            read_ingested(spark, f"{output_dir}/events").select("seq", "product_id")
        )
    )
    assert [product_by_seq[seq] for seq in sorted(product_by_seq)] == ["p9", "p5", "p1"]


@pytest.mark.parametrize("ingest", [["ingest"], ["stream", "ingest_log"]])
def test_cli_runs_jobs_from_ingested_table(spark, log, tmp_path, ingest):
    write_first_day(log)
    events_dir = str(tmp_path / "events")
    results_dir = str(tmp_path / "results")
    main([*ingest, "--input", str(log), "--output", events_dir])
    main(
        [
            "jobs",
            "--input",
            events_dir,
            "--log-format",
            "ingested",
            "--output",
            results_dir,
        ]
    )
    counts_df = read_result(spark, results_dir, "product_path_frequency")
    assert to_tuples(counts_df.select("path", "frequency")) == [(TIED_PATH, 1)]


def test_paths_are_attributed_to_latest_search(spark, tmp_path):
    def make_search(term):
        return line("search_submitted", query=term)

    view, cart = line(VIEWED), line(CARTED)
    lines = [
        cart,
        make_search("x"),
        view,
        view,
        cart,
        cart,
        make_search("x"),
        make_search([1]),
        view,
        make_search(7),
    ]
    (tmp_path / "log.jsonl").write_text("".join(lines))
    assert set(
        to_tuples(raw_log.search_term_paths(spark, str(tmp_path / "log.jsonl")))
    ) == {
        ("x", 2, 2, 2, 1),
        (None, 1, 1, 0, 0),
        ("7", 1, 0, 0, 0),
    }


def test_schema_profiling_does_not_affect_decoding(spark, tmp_path):
    lines = [
        '{"x":1,"x":2,"properties":{"product_id":["[a]"],"section":"[promo] top"}}',
        '{"properties":{"section":"\\u005Bb]","section":["[c]"]}}',
        '{"event":"a"},{"shoptrail_end_of_line":""}]} junk',
    ]
    (tmp_path / "log.jsonl").write_text("\n".join(lines))
    events_df = decode_events(read_log(spark, str(tmp_path)), LENIENT).orderBy("seq")
    expected = [(["[a]"], "[promo] top"), (None, None)]
    original_conf = spark.conf.getAll

    assert to_tuples(events_df.select("product_ids", "section")) == expected
    profile_df = raw_log.log_schema_profile(spark, str(tmp_path))
    assert ("x", "number", 1) in to_tuples(
        profile_df.select("field", "json_type", "line_count")
    )
    assert to_tuples(events_df.select("product_ids", "section")) == expected
    assert spark.conf.getAll == original_conf
