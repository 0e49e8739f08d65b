"""Per-row window measures for :meth:`shoptrail.operators.timeline.Timeline.scan`.

Each measure pairs a standard window function with the logic to carry its state across timeline
slices. "Before" and "after" always exclude the current row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import as_column


class WindowFrames:
    """Window specs that share the same partition and order columns."""

    def __init__(self, partition_cols: Sequence[str], order: Sequence[str]):
        window = Window.partitionBy(*partition_cols)
        self.ordered = window.orderBy(*order)
        self.before = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Spark recomputes an unbounded following frame per row; reversing the sort makes it linear.
        self.after = window.orderBy(*map(F.desc, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


@dataclass(frozen=True)
class Measure:
    """A window function that can be evaluated slice by slice.

    Attributes:
        value: The input expression, evaluated for each row.
        over: The window function, given a value and frames. It is applied to the rows of a
            slice, and again to the summaries of a key's slices.
        summary: The aggregate that summarizes a slice, given each row's sort key and its
            slice-local result.
        combine: Merges a row's slice-local result with the result over the other slices.
        finish: Transforms the merged result into the final value.
        sorts_to_sum_up: Whether ``summary`` uses the slice-local results, which requires a sort.
    """

    value: Column
    over: Callable[[Column, WindowFrames], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = as_column
    sorts_to_sum_up: bool = False

    def then(self, func: Callable[[Column], Column]) -> "Measure":
        """Return a copy of this measure with ``func`` applied to its result."""
        return replace(self, finish=lambda result: func(self.finish(result)))


def count_before(condition: Column | None = None) -> Measure:
    """Count the preceding rows that match the condition, or all preceding rows by default."""
    value = F.lit(1) if condition is None else F.when(condition, 1)
    return Measure(
        value,
        lambda counts, frames: F.coalesce(F.sum(counts).over(frames.before), F.lit(0)),
        lambda sort_key, local_result: F.sum(value),
        lambda local_result, offset: local_result + F.coalesce(offset, F.lit(0)),
    )


def max_before(value: Column | str) -> Measure:
    """Compute the maximum over all preceding rows."""
    return Measure(
        as_column(value),
        lambda values, frames: F.max(values).over(frames.before),
        lambda sort_key, local_result: F.max(value),
        F.greatest,
    )


def overall_min(value: Column | str) -> Measure:
    """Compute the minimum over all rows with the same key."""
    return Measure(
        as_column(value),
        lambda values, frames: F.min(values).over(frames.whole),
        lambda sort_key, local_result: F.min(value),
        F.least,
    )


def overall_max(value: Column | str) -> Measure:
    """Compute the maximum over all rows with the same key."""
    return Measure(
        as_column(value),
        lambda values, frames: F.max(values).over(frames.whole),
        lambda sort_key, local_result: F.max(value),
        F.greatest,
    )


def last_before(value: Column | str) -> Measure:
    """Get the last non-null value before the current row."""
    value = as_column(value)
    return Measure(
        value,
        lambda values, frames: F.last(values, ignorenulls=True).over(frames.before),
        lambda sort_key, local_result: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        F.coalesce,
    )


def first_after(value: Column | str) -> Measure:
    """Get the first non-null value after the current row."""
    value = as_column(value)
    return Measure(
        value,
        lambda values, frames: F.last(values, ignorenulls=True).over(frames.after),
        lambda sort_key, local_result: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        F.coalesce,
    )


def previous_row(*columns: Column | str) -> Measure:
    """Get the previous row's columns as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return Measure(
        row,
        lambda rows, frames: F.lag(rows).over(frames.ordered),
        lambda sort_key, local_result: F.max_by(row, sort_key),
        F.coalesce,
    )


def next_row(*columns: Column | str) -> Measure:
    """Get the next row's columns as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return Measure(
        row,
        lambda rows, frames: F.lead(rows).over(frames.ordered),
        lambda sort_key, local_result: F.min_by(row, sort_key),
        F.coalesce,
    )


def next_rows(n: int, *columns: Column | str) -> Measure:
    """Collect the columns of up to ``n`` following rows into an array of structs, nearest first."""
    row = F.array(F.struct(*columns))

    def collect_following(rows: Column, frames: WindowFrames) -> Column:
        arrays = F.collect_list(rows).over(frames.ordered.rowsBetween(1, n))
        return F.slice(F.flatten(arrays), 1, n)

    def concat_and_limit(head: Column, tail: Column) -> Column:
        return F.slice(F.concat(head, F.coalesce(tail, F.array())), 1, n)

    def summarize_slice(sort_key: Column, local_result: Column) -> Column:
        return F.min_by(concat_and_limit(row, local_result), sort_key)

    return Measure(
        row, collect_following, summarize_slice, concat_and_limit, sorts_to_sum_up=True
    )
