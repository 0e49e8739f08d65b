"""Text formatting for paths and counters.

A path is an array of ``(product_id, product_type, in_cart)`` steps. Always group by that array
before formatting: nulls render as ``None``, so distinct paths can produce the same string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.events import as_column

# Report line formats, which downstream consumers parse.
NULL_TEXT = "None"
STEP_SEPARATOR = " -> "
COUNT_SEPARATOR = " : "
CART_LABEL = "Cart"
QUOTED_CART_LABEL = "'in cart'"
PATH_RECORD_TEMPLATE = "ProductSeqFrequency(List({}),{})"
COUNTS_RECORD_TEMPLATE = (
    "UserProductCount({},{},"
    "ImpressionCount: {} ProductViewCount: {} ATCCount: {} ProductOrderCount: {})"
)

_LINE_BREAK_ESCAPES = {"\n": "\\n", "\r": "\\r"}
_LITERAL_ESCAPES = {"\\": "\\\\", "\t": "\\t", **_LINE_BREAK_ESCAPES}


def step_text(step: Column) -> Column:
    """Format a step as ``[p1, shoe]`` for a view or ``[p2, bag, Cart]`` for a cart add."""
    return _format_step([step.product_id, step.product_type], step.in_cart, CART_LABEL)


def format_path(steps: Column | str = "steps") -> Column:
    """Format a path as ``[p1, shoe] -> [p2, bag, Cart]``."""
    return F.array_join(F.transform(steps, step_text), STEP_SEPARATOR)


def format_type_path(steps: Column | str = "steps") -> Column:
    """Format a path without product IDs, as ``[shoe] -> [bag, Cart]``."""
    formatted_steps = F.transform(
        steps, lambda step: _format_step([step.product_type], step.in_cart, CART_LABEL)
    )
    return F.array_join(formatted_steps, STEP_SEPARATOR)


def format_quoted_path(steps: Column | str = "steps") -> Column:
    """Format each step as a Python list literal: ``['p1', 'shoe'] -> ['p2', 'bag', 'in cart']``."""

    def format_quoted_step(step: Column) -> Column:
        values = [_string_literal(step.product_id), _string_literal(step.product_type)]
        return _format_step(values, step.in_cart, QUOTED_CART_LABEL)

    return F.array_join(F.transform(steps, format_quoted_step), STEP_SEPARATOR)


def format_report_line(
    path: Column | str, frequency: Column | str = "frequency"
) -> Column:
    """A printed path followed by its count: ``[p1, shoe] -> [p2, bag, Cart] : 2``."""
    return F.concat(path, F.lit(COUNT_SEPARATOR), as_column(frequency).cast("string"))


def reported_frequency(line: Column | str) -> Column:
    """Parse the frequency from :func:`format_report_line` output."""
    return F.substring_index(line, COUNT_SEPARATOR, -1).cast("long")


def format_path_record(
    steps: Column | str = "steps", frequency: Column | str = "frequency"
) -> Column:
    """Format a path and frequency as ``ProductSeqFrequency(List([p1, shoe], [p2, bag, Cart]),2)``."""
    return _fill_template(
        PATH_RECORD_TEMPLATE,
        F.array_join(F.transform(steps, step_text), ", "),
        frequency,
    )


def recorded_frequency(record: Column | str) -> Column:
    """Parse the frequency from :func:`format_path_record` output."""
    return F.btrim(F.substring_index(record, ",", -1), F.lit(")")).cast("long")


def format_counts_record() -> Column:
    """Format a user ID, a product ID and their four counters as one line of text."""
    counters = ["impression_count", "view_count", "cart_count", "order_count"]
    return _fill_template(COUNTS_RECORD_TEMPLATE, "user_id", "product_id", *counters)


def recorded_total(record: Column | str) -> Column:
    """Sum the counters (the last four numbers) in :func:`format_counts_record` output."""
    numbers = F.regexp_extract_all(record, F.lit(r"(\d+)"))
    return sum(F.element_at(numbers, -offset).cast("long") for offset in range(1, 5))


def escape_line_breaks(text: Column | str) -> Column:
    """Escape line breaks so that the text is written as a single line."""
    return _escape(as_column(text), _LINE_BREAK_ESCAPES)


def _format_step(values: list[Column], in_cart: Column, cart_label: str) -> Column:
    fields = [F.coalesce(value, F.lit(NULL_TEXT)) for value in values]
    body = F.concat_ws(", ", *fields, F.when(in_cart, cart_label))
    return F.concat(F.lit("["), body, F.lit("]"))


def _fill_template(template: str, *values: Column | str) -> Column:
    """Fill ``{}`` placeholders by concatenation, which is far cheaper than per-row formatting."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [as_column(value).cast("string"), F.lit(suffix)]
    return F.concat(*parts)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for character, escape in escapes.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _string_literal(text: Column) -> Column:
    """Wrap a string in single quotes, or in double quotes if that avoids escaping a quote."""
    body = _escape(text, _LITERAL_ESCAPES)
    return F.when(
        text.contains("'") & ~text.contains('"'), _fill_template('"{}"', body)
    ).otherwise(_fill_template("'{}'", _escape(body, {"'": "\\'"})))
