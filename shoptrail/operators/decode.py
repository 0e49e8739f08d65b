"""Decode raw JSON log lines into events."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import event_kind
from shoptrail.functions.times import parse_instant

STRICT = "strict"
LENIENT = "lenient"
ERROR_MODES = (STRICT, LENIENT)

# The tracker's JSON fields. All are read as strings to avoid type mismatches.
_ENVELOPE_FIELDS = (
    "anonymousId: string, userId: string, receivedAt: string, event: string"
)
_PROPERTIES = ("product_id", "product_type", "section")

# JSON keys a line must have to contribute to the path count and the counters, respectively.
PATH_KEYS = ("section",)
COUNTER_KEYS = ("userId", "product_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Randomized so that input data cannot collide with the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:16]}"

# Literal and Unicode-escaped prefixes of a JSON string that starts with "[".
_BRACKET_STRING_PREFIXES = ('"[', '"\\u005b', '"\\u005B')


def validate_error_mode(on_error: str) -> None:
    """Raise ``ValueError`` unless the error mode is ``strict`` or ``lenient``."""
    if on_error not in ERROR_MODES:
        raise ValueError(
            f"Unknown error mode {on_error!r}; use one of {', '.join(ERROR_MODES)}"
        )


def is_blank() -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim("line") == ""


def parse_lines(
    lines: DataFrame, on_error: str = LENIENT, extra_properties: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into ``record``, a struct of the known fields as strings.

    ``record`` is null unless the line is exactly one JSON object. In strict mode, any other
    non-blank line fails the job.

    Once parsed, a string that starts with a bracket is indistinguishable from an array. The rare
    lines that may contain one are parsed again into ``masked`` with those brackets replaced, so
    that :func:`is_array` can tell the two apart.
    """
    validate_error_mode(on_error)
    fields = ", ".join(f"{name}: string" for name in (*_PROPERTIES, *extra_properties))
    null_properties = F.lit(None).cast(f"struct<{fields}>")

    def parse_record(text: Column) -> Column:
        # The fallback parse runs only if the first fails, e.g. when `properties` is not an object.
        envelope = _parse_single_object(text, _ENVELOPE_FIELDS)
        return F.coalesce(
            _parse_single_object(
                text, f"{_ENVELOPE_FIELDS}, properties: struct<{fields}>"
            ),
            _evaluate_once(
                envelope, lambda parsed: parsed.withField("properties", null_properties)
            ),
        )

    line = masked_line = F.col("line")
    for prefix in _BRACKET_STRING_PREFIXES:
        masked_line = F.replace(masked_line, F.lit(prefix), F.lit('"_'))
    masked = F.when(
        line.contains('"[') | line.contains('"\\u005'), parse_record(masked_line)
    )
    record = parse_record(line)
    if on_error == STRICT:
        error_msg = F.format_string("Not a JSON object in %s: %s", "file_name", "line")
        record = F.coalesce(record, F.when(~is_blank(), F.raise_error(error_msg)))
    # The generator stops predicate pushdown from duplicating the parse in every filter.
    parse_results = F.struct(record.alias("record"), masked.alias("masked"))
    return lines.select("*", F.inline(F.array(parse_results)))


def raw_field(path: str) -> Column:
    """Return a parsed field as a string; null only if the field is missing or JSON null."""
    return F.col(f"record.{path}")


def is_array(path: str) -> Column:
    """Return whether a parsed field is a JSON array."""
    return F.expr(f"startswith(coalesce(masked.{path}, record.{path}), '[') IS TRUE")


def scalar_field(path: str) -> Column:
    """Return a parsed field as a string, or null if it is an array."""
    return F.when(~is_array(path), raw_field(path))


def event_columns() -> list[Column]:
    """Return the expressions that project a parsed line onto the event schema.

    Numbers, booleans and objects are read as strings. Arrays become null, except that an array of
    product ids populates ``product_ids``.
    """
    product_ids = F.from_json(raw_field("properties.product_id"), "array<string>")
    return [
        F.col("line_id").alias("seq"),
        scalar_field("anonymousId").alias("anonymous_id"),
        scalar_field("userId").alias("user_id"),
        parse_instant(raw_field("receivedAt")).alias("received_at"),
        scalar_field("event").alias("event"),
        scalar_field("properties.product_id").alias("product_id"),
        F.when(is_array("properties.product_id"), product_ids).alias("product_ids"),
        scalar_field("properties.product_type").alias("product_type"),
        scalar_field("properties.section").alias("section"),
        event_kind(raw_field("event")).alias("kind"),
    ]


def decode_events(
    lines: DataFrame, on_error: str = STRICT, required_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one event per line that is exactly one JSON object, with ``line_id`` as ``seq``.

    Unknown keys and blank lines are ignored. Malformed lines fail the job in strict mode and are
    dropped in lenient mode. A missing or invalid timestamp becomes null in both modes.

    Callers that only need events with certain JSON keys can pass them as ``required_keys``.
    Lenient mode then skips parsing lines that lack one of those keys, unless they contain Unicode
    escapes that could encode it.
    """
    if on_error == LENIENT:
        line = F.col("line")
        for key in required_keys:
            lines = lines.filter(line.contains(key) | line.contains("\\u"))
    return (
        parse_lines(lines, on_error)
        .filter(F.isnotnull("record"))
        .select(*event_columns())
    )


def parse_variant_object() -> Column:
    """Parse the line into a map of top-level keys to variants; null unless exactly one object.

    Spark rejects objects with duplicate keys unless ``spark.sql.variant.allowDuplicateKeys`` is
    set.
    """
    parsed = F.try_parse_json(_wrap_with_sentinel(F.col("line")))
    items = F.try_variant_get(parsed, "$.items", "array<map<string, variant>>")
    return _evaluate_once(
        items,
        lambda arr: F.when(F.map_contains_key(F.get(arr, 1), _END_SENTINEL), arr[0]),
    )


def _parse_single_object(line: Column, fields: str) -> Column:
    schema = (
        f"items array<struct<{_END_SENTINEL}: string, {fields}>>, unreadable string"
    )

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = F.isnull(parsed.unreadable) & F.isnotnull(
            F.get(items, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(items, 0))

    return _evaluate_once(
        F.from_json(_wrap_with_sentinel(line), schema, _STRICT_JSON_OPTIONS),
        extract_object,
    )


def _wrap_with_sentinel(line: Column) -> Column:
    """Wrap the line in a JSON array, followed by a sentinel that detects trailing content.

    Spark's parsers stop after the first value, so they would accept two concatenated lines. If
    anything follows the line's first value, the sentinel is no longer the second element.
    """
    return F.concat(F.lit('{"items":['), line, F.lit(f',{{"{_END_SENTINEL}":""}}]}}'))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however many times ``func`` references it."""
    return F.get(F.transform(F.array(expr), func), 0)
