"""Tests for log line decoding and validation. The malformed lines are synthetic test data."""

import gzip
import json

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from shoptrail.analytics.log_quality import diagnose_lines, profile_schema
from shoptrail.maintenance.ingest import ingest_log, read_rejected, validate_log
from shoptrail.operators.decode import LENIENT, STRICT, decode_events
from shoptrail.session import settings
from shoptrail.sources.log import read_log
from tests.support.compare import to_tuples
from tests.support.shops import CARTED, LISTED, ORDERED, SCHEMAS, VIEWED

INVALID_JSON_OBJECT_LINES = [
    "{bad",
    "3",
    "null",
    '"text"',
    "[{}]",
    "{} trailing",
    "{}{}",
    "{},{}",
    "{},",
    "{}]}",
    '{}],"more":[{}',
    "{'event':'x'}",
    '{"event":NaN}',
    '{"event":"x",}',
    '{"unknown":[1,}',
    '{"properties":{"section":"x"}',
    '{"properties":"x"} trailing',
]

TIME = "2025-03-03T10:00:00.000Z"


def create_event_lines_df(spark, lines):
    raw_lines = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    rows = [
        {"line_id": i, "file_name": "log", "line": text}
        for i, text in enumerate(raw_lines)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["event_lines"]))


def decode_lines(spark, lines, *columns):
    return to_tuples(
        decode_events(create_event_lines_df(spark, lines), LENIENT)
        .orderBy("seq")
        .select(*columns)
    )


def test_decodes_only_lines_with_exactly_one_json_object(spark):
    valid_lines = [
        "{}",
        ' {"event":"x"}\t',
        '{"properties":"x"}',
        '{"properties":[1]}',
        '{"items":1}',
    ]
    actual = decode_lines(
        spark, valid_lines + INVALID_JSON_OBJECT_LINES + ["", "  "], "seq"
    )
    assert actual == [(index,) for index in range(len(valid_lines))]


def test_strict_mode_skips_blank_lines_and_reports_malformed_line(spark):
    assert (
        decode_events(create_event_lines_df(spark, ["{}", "", "  "]), STRICT).count()
        == 1
    )
    with pytest.raises(PySparkException, match="in log: {} trailing"):
        decode_events(
            create_event_lines_df(spark, ["{}", "{} trailing"]), STRICT
        ).count()


def test_required_key_filter_matches_escaped_keys_and_preserves_strict_errors(spark):
    lines_df = create_event_lines_df(
        spark, ['{"userId":"a"}', r'{"user\u0049d":"b"}', "{}", "{bad"]
    )
    assert set(
        to_tuples(decode_events(lines_df, LENIENT, ["userId"])[["user_id"]])
    ) == {("a",), ("b",)}
    with pytest.raises(PySparkException, match="Not a JSON object"):
        decode_events(lines_df, STRICT, ["userId"]).count()


def test_scalar_fields_decode_values_as_strings_and_arrays_as_null(spark):
    values = [7, -1.5, True, {"a": 1}, "", None, '["p1"]', ["p1", None, 7, ""], []]
    lines = [{"properties": {"product_id": value}} for value in values]
    lines.append(r'{"properties":{"product_id":"\u005b1]"}}')
    lines.append('{"properties":{"product_id":"first","product_id":"last"}}')
    assert decode_lines(spark, lines, "product_id", "product_ids") == [
        ("7", None),
        ("-1.5", None),
        ("true", None),
        ('{"a":1}', None),
        ("", None),
        (None, None),
        ('["p1"]', None),
        (None, ["p1", None, "7", ""]),
        (None, []),
        ("[1]", None),
        ("last", None),
    ]


def test_timestamps_require_valid_date_fractional_seconds_and_timezone(spark):
    expected = {
        "1970-01-01T00:00:00.5Z": 500_000,
        "1970-01-01T00:00:00.123456Z": 123_456,
        "1970-01-01T05:30:00.0+05:30": 0,
        "1969-12-31T23:59:59.9Z": -100_000,
        "2024-03-10T02:30:00.123Z": 1_710_037_800_123_000,
        "2025-03-03T10:00:00Z": None,
        "2025-03-03T10:00:00.1234567Z": None,
        "2025-03-03T10:00:00.000": None,
        "2025-03-03 10:00:00.000Z": None,
        "2025-02-30T10:00:00.000Z": None,
        "2025-03-03T24:00:00.000Z": None,
        "2025-03-03T10:00:00.000Z\n": None,
        1741000000: None,
    }
    actual = decode_lines(spark, [{"receivedAt": ts} for ts in expected], "received_at")
    assert actual == [(micros,) for micros in expected.values()]


def test_reports_first_validation_error_per_line(spark):
    def make_record(name, **properties):
        return {
            "anonymousId": "",
            "receivedAt": TIME,
            "event": name,
            "properties": properties,
        }

    cases = [
        ("  ", None, False),
        ("[]", "not_object", True),
        ({"receivedAt": None}, "missing_time", True),
        ({"receivedAt": [TIME]}, "bad_time", True),
        ({"receivedAt": TIME, "event": VIEWED}, "missing_visitor", False),
        (make_record(ORDERED, product_id=[]), "wrong_shape", False),
        (make_record(LISTED, product_id="[]"), "wrong_shape", False),
        (make_record(CARTED, product_id="p1"), "missing_product", False),
        (make_record(VIEWED, product_id="", product_type=[]), None, False),
        (make_record(ORDERED), None, False),
        (make_record(LISTED), None, False),
    ]
    diagnostics_df = diagnose_lines(
        create_event_lines_df(spark, [case[0] for case in cases])
    ).orderBy("line_id")
    assert to_tuples(diagnostics_df.select("fault", "quarantined")) == [
        case[1:] for case in cases
    ]


def test_schema_profile_distinguishes_json_types_one_level_deep(spark):
    lines = [
        {"event": 7, "properties": {"a": "7", "b": None, "c": {"deep": 1}}},
        '{"event":"x","event":"y","properties":[false]}',
        *INVALID_JSON_OBJECT_LINES,
    ]
    profile_df = profile_schema(create_event_lines_df(spark, lines))
    assert set(
        to_tuples(profile_df.select("event", "field", "json_type", "line_count"))
    ) == {
        (None, "event", "number", 1),
        (None, "properties", "object", 1),
        (None, "properties.a", "string", 1),
        (None, "properties.b", "null", 1),
        (None, "properties.c", "object", 1),
        ("y", "event", "string", 1),
        ("y", "properties", "array", 1),
    }


def test_line_ids_preserve_log_order_across_files_and_splits(spark, tmp_path):
    lines = [json.dumps({"number": number}) for number in range(1500)]
    log_dir = tmp_path / "the log"
    log_dir.mkdir()
    (log_dir / "day 1 100%.jsonl").write_text("\n".join(lines[:100]))
    (log_dir / "day 2.jsonl").write_text("\r\n".join(lines[100:1200]) + "\r\n")
    (log_dir / "day 3 é+.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[1200:]).encode())
    )

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        rows = sorted(to_tuples(read_log(spark, str(log_dir))))

    assert [line for _, _, line in rows] == lines
    assert len({line_id for line_id, _, _ in rows}) == len(lines)
    assert {name for _, name, _ in rows} == {path.name for path in log_dir.iterdir()}


def test_ingest_is_idempotent_and_quarantines_malformed_lines_verbatim(spark, tmp_path):
    lines_df = create_event_lines_df(
        spark,
        [
            {
                "receivedAt": TIME,
                "event": LISTED,
                "properties": {"product_id": ["a", None, "a"]},
            },
            {"event": VIEWED, "properties": {"product_id": "b"}},
            " cut} ",
            " ",
        ],
    )
    ingest_log(lines_df, str(tmp_path))
    events_df = ingest_log(lines_df, str(tmp_path))

    assert sorted(to_tuples(events_df.select("seq", "product_ids"))) == [
        (0, ["a", "a"]),
        (1, ["b"]),
    ]
    assert to_tuples(read_rejected(spark, str(tmp_path))) == [(2, "log", " cut} ")]
    assert (tmp_path / "table=events" / "event_day=2025-03-03").is_dir()


def test_validation_writes_quarantine_and_per_file_counts(spark, tmp_path):
    lines = ["oops", {"receivedAt": TIME}, {"receivedAt": TIME, "anonymousId": "a"}, ""]
    validate_log(create_event_lines_df(spark, lines), str(tmp_path))

    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_tuples(quarantine_df) == [(0, "log", "not_object", "oops")]
    counts = spark.read.parquet(f"{tmp_path}/file_counts").first()
    assert (
        counts.lines,
        counts.faults,
        counts.quarantined,
        counts.missing_visitor,
    ) == (4, 2, 1, 1)
