"""Synthetic shop datasets for tests. Malformed lines and edge-case values are intentional."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.sources.tables import flatten_feed

VIEWED = "product_viewed"
CARTED = "product_added_to_cart"
ORDERED = "product_ordered"
LISTED = "plp_scrolled"

START = datetime(2025, 3, 8, 23, tzinfo=timezone.utc)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PROPERTIES = pa.struct(
    {
        "product_id": _TEXT,
        "product_ids": pa.list_(_TEXT),
        "product_type": _TEXT,
        "section": _TEXT,
    }
)
_FEED_FIELDS = {
    "seq": pa.int64(),
    "anonymous_id": _TEXT,
    "user_id": _TEXT,
    "received_at": _TIME,
    "event": _TEXT,
    "properties": _PROPERTIES,
}
SCHEMAS = {
    "event_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": _TEXT, "line": _TEXT}
    ),
    "shop_events": pa.schema(_FEED_FIELDS),
    "shop_event_batches": pa.schema({**_FEED_FIELDS, "batch_day": pa.date32()}),
    "product_revisions": pa.schema(
        {
            "revision_id": pa.int64(),
            "product_id": _TEXT,
            "product_type": _TEXT,
            "valid_from": _TIME,
        }
    ),
    "visitor_labels": pa.schema(
        {"label_id": pa.int64(), "anonymous_id": _TEXT, "is_robot": pa.bool_()}
    ),
    "erasure_requests": pa.schema(
        {"request_id": pa.int64(), "user_id": _TEXT, "requested_at": _TIME}
    ),
}

_VISITORS = ["busy"] * 6 + ["a", "b", "c", "u1", "lone", "", None]
_USERS = [None] * 4 + ["u1", "u1", "u2", "u3", "U1", ""]
_PRODUCTS = ["p1"] * 4 + ["p2"] * 3 + ["p3", "p4", "P1", "None", "[p1]", "", None]
_TYPES = ["shoe"] * 6 + ["kids' wear", "a, b", "茶器", "None", "", None]
_SECTIONS = ["UserRecoPDP"] * 4 + ["Home"] * 3 + ["userrecopdp", "", None, None]
_EVENTS = (
    [VIEWED] * 10
    + [CARTED] * 3
    + [LISTED] * 3
    + [ORDERED] * 2
    + ["Product_Viewed", "", None]
)

# Gaps between events that fall on both sides of the jobs' time thresholds.
_ONE_MICROSECOND = timedelta(microseconds=1)
_EVENT_GAPS = [timedelta(0)] * 6 + [timedelta(seconds=1)] * 12 + [_ONE_MICROSECOND]
_EVENT_GAPS += [
    timedelta(minutes=30),
    timedelta(minutes=30) - _ONE_MICROSECOND,
    timedelta(hours=24),
]

_MALFORMED_LINES = ["", "   ", "null", "204", "[{}]", "timed out"]
_MALFORMED_LINES += ['{"event":', "{}{}", "{} x", "{'a':1}"]
_INVALID_TIMESTAMPS = [None, 17, "2025-02-30T10:00:00.000Z", "2025-03-09T10:00:00Z"]


def event(
    seq, name=VIEWED, product="p1", *, visitor="a", user=None, minute=None, **properties
):
    """Build a typed feed row. Its timestamp defaults to ``seq`` minutes after ``START``."""
    key = "product_ids" if isinstance(product, list) else "product_id"
    return {
        "seq": seq,
        "anonymous_id": visitor,
        "user_id": user,
        "received_at": START + timedelta(minutes=seq if minute is None else minute),
        "event": name,
        "properties": {
            key: product,
            "product_type": "shoe",
            "section": "Home",
            **properties,
        },
    }


def make_events_df(spark, rows):
    """Create a flattened events DataFrame from typed feed rows."""
    return flatten_feed(
        spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["shop_events"]))
    )


def write_rows(path, table_name, rows):
    """Write rows to a Parquet file using the given table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_shop(data_dir, **tables):
    """Write all shop tables to a data directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(data_dir, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def generate_edge_case_tables(seed, num_events=900):
    """Generate all shop tables with many ties, nulls, duplicates, late rows and corrections."""
    rng = random.Random(seed)
    rows = _generate_event_feed(rng, num_events)
    initial_rows = rows[: num_events * 3 // 4]
    incremental_rows = rows[num_events * 3 // 4 :]
    timestamps = [row["received_at"] for row in initial_rows]
    revision_timestamps = rng.sample(timestamps, 4) + [None]
    return {
        "shop_events": initial_rows,
        "shop_event_batches": _generate_deliveries(rng, initial_rows, incremental_rows),
        "event_lines": [
            {
                "line_id": row["seq"],
                "file_name": f"events-{index // 300}.jsonl",
                "line": _generate_json_line(rng, row),
            }
            for index, row in enumerate(rows)
        ],
        "product_revisions": [
            {
                "revision_id": revision_id,
                "product_id": rng.choice(["p1", "p1", "p2", "", "unseen"]),
                "product_type": rng.choice(["boot", "bag", "", None]),
                "valid_from": rng.choice(revision_timestamps),
            }
            for revision_id in rng.sample(range(5000), 25)
        ],
        "visitor_labels": [
            {
                "label_id": label_id,
                "anonymous_id": rng.choice(["busy", "a", "b", "unseen"]),
                "is_robot": rng.choice([True, False, None]),
            }
            for label_id in range(10)
        ],
        "erasure_requests": [
            {"request_id": request_id, "user_id": user}
            for request_id, user in enumerate(["u2", "u2", "U1", "u3 ", "", None])
        ],
    }


def _generate_event_feed(rng, num_events):
    rows = []
    while len(rows) < num_events:
        visitor = rng.choice(_VISITORS)
        user = None if visitor == "lone" else rng.choice(_USERS)
        timestamp = START + timedelta(hours=12 * rng.randrange(40))
        for _ in range(rng.randint(1, 20)):
            timestamp += rng.choice(_EVENT_GAPS)
            rows.append(_generate_event(rng, visitor, user, timestamp))
    rows[:40] = [_generate_event(rng, "fast", None, START) for _ in range(40)]
    rows = rows[: num_events - 40] + rng.choices(rows, k=40)

    def sample_arrival_time(row):
        delay = timedelta(days=rng.choice([0] * 8 + [2, 9]))
        return (row["received_at"] or START + timedelta(days=rng.randrange(20))) + delay

    return [
        {**row, "seq": 3 * index - 30}
        for index, row in enumerate(sorted(rows, key=sample_arrival_time))
    ]


def _generate_event(rng, visitor, user, timestamp):
    name = rng.choice(_EVENTS)
    has_product_list = (name == LISTED) != (rng.random() < 0.05)
    properties = {
        "product_id": None if has_product_list else rng.choice(_PRODUCTS),
        "product_ids": (
            rng.choices(_PRODUCTS, k=rng.randrange(5)) if has_product_list else None
        ),
        "product_type": rng.choice(_TYPES),
        "section": rng.choice(_SECTIONS),
    }
    return {
        "anonymous_id": visitor,
        "user_id": user,
        "received_at": None if rng.random() < 0.03 else timestamp,
        "event": name,
        "properties": None if rng.random() < 0.03 else properties,
    }


def _generate_deliveries(rng, initial_rows, incremental_rows, num_days=3):
    existing_rows, delivered_rows = rng.sample(initial_rows, 40), []
    for index in range(num_days):
        new_rows = incremental_rows[index::num_days]
        duplicates = {row["seq"]: row for row in rng.sample(existing_rows, 15)}
        corrections = {
            row["seq"]: rng.choice(initial_rows)
            for row in rng.sample(existing_rows, 20)
        }
        rows = new_rows + [
            {**row, "seq": seq} for seq, row in (duplicates | corrections).items()
        ]
        batch_day = date(2025, 3, 31) + timedelta(days=index)
        delivered_rows += [
            {**row, "batch_day": batch_day} for row in rows + rng.sample(rows, 10)
        ]
        existing_rows += rng.sample(new_rows, 20)
    return delivered_rows


def _generate_json_line(rng, row):
    if rng.random() < 0.04:
        return rng.choice(_MALFORMED_LINES)
    properties = dict(row["properties"] or {})
    product_ids = properties.pop("product_ids", None)
    if product_ids is not None:
        properties["product_id"] = product_ids + rng.choice([[], [], [7, True]])
    ts = row["received_at"]
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    iso_ts = ts and ts.astimezone(tz).isoformat(timespec="microseconds").replace(
        "+00:00", "Z"
    )
    record = {
        "anonymousId": row["anonymous_id"],
        "userId": row["user_id"],
        "receivedAt": iso_ts or rng.choice(_INVALID_TIMESTAMPS),
        "event": row["event"],
        "properties": properties or rng.choice([None, "none", [], 3]),
        "context": {"section": "unrelated"},
    }
    for json_object in filter(None, (record, properties)):
        key = rng.choice(list(json_object))
        if rng.random() < 0.06:
            json_object[key] = rng.choice([["p1"], '["p1"]', 7, True, {"id": 1}])
        elif rng.random() < 0.06:
            del json_object[key]
    return json.dumps(
        record, sort_keys=rng.random() < 0.5, ensure_ascii=rng.random() < 0.5
    )
