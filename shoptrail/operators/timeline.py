"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task, which adaptive query execution cannot split.
A :class:`Timeline` splits each hot key's rows into contiguous *slices* at sampled split points and
partitions by key and slice. Split points follow the row distribution, so bursts and rows sharing a
timestamp are split as evenly as steady traffic.

State is carried across slices through one summary row per slice. The number of slices is at most
twice the bounded sample size, so the summaries are broadcast. Other keys are never sliced, and with
no hot keys the plan is a standard window.

The sample also estimates the row count, so a larger table gets more tasks, not larger ones.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.measures import WindowFrames, Measure
from shoptrail.operators.once import with_pushdown_barrier
from shoptrail.operators.skew import MAX_SAMPLES, HotKeys, partitioned, sample_hot_keys

TIME_ORDER = ("received_at", "seq")

# This many consecutive samples represent about half of one task's rows.
_LONG_GAP = 32

_timeline_id_counter = itertools.count()


class Timeline:
    """A per-key row ordering, together with the split points for hot keys.

    Construction runs a small sampling job. :meth:`scan` results do not depend on the split points,
    so a timeline can be built from a table that is cheap to read and applied to derived DataFrames.

    Args:
        df: The DataFrame to sample.
        keys: The partition key columns. Null is treated as a regular key value.
            If empty, all rows form one timeline.
        order: The columns to order by, ascending.
        row_id: A column that uniquely identifies rows within a key, used for sampling.
        cut_after: If given, slices end at rows matching this condition, unless matches are so rare
            that a slice would exceed half of one task's rows.

    Attributes:
        slice_column: The name of the slice ID column, which is null for keys that are not hot.
        cuts_cleanly: Whether every split point is a row matching ``cut_after``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = TIME_ORDER,
        *,
        row_id: str = "seq",
        cut_after: Column | None = None,
    ):
        suffix = next(_timeline_id_counter)
        self._everything = f"_everything_{suffix}"
        self.slice_column = f"_slice_{suffix}"
        self.keys = list(keys) or [self._everything]
        self._order = list(order)
        self._row_id = row_id

        df = self._keyed(df)
        if cut_after is None:
            sample_df = sample_hot_keys(df, self.keys, row_id, self._place)
            sample_df = sample_df.withColumn("clean", F.lit(False))
        else:
            split_point = F.struct(
                self._place.alias("place"), cut_after.alias("preferred")
            )
            sample_df = _select_preferred_split_points(
                sample_hot_keys(df, self.keys, row_id, split_point)
            )
        self.hot_keys = HotKeys(sample_df, self.keys)
        self.cuts_cleanly = all(self.hot_keys.values("clean"))

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice. Grouping by a superset needs no extra shuffle."""
        return [*self.keys, self.slice_column] if self.hot_keys else self.keys

    @property
    def frames(self) -> WindowFrames:
        """The per-slice window frames for the output of :meth:`sliced`."""
        return WindowFrames(self.partition, self._order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`partition` columns if they are missing."""
        num_tasks = self.hot_keys.tasks
        if not (self.hot_keys or num_tasks) or self.slice_column in df.columns:
            return self._keyed(df)
        df = self._with_slice(df) if self.hot_keys else self._keyed(df)
        # Repartition explicitly: existing partitioning by key alone would also satisfy the window.
        return partitioned(df, num_tasks, *self.partition)

    def unsliced(self, df: DataFrame) -> DataFrame:
        """Drop the columns that :meth:`sliced` added."""
        return df.drop(self._everything, self.slice_column)

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column for each measure, computed over each key's full timeline.

        The result stays sliced, so subsequent scans share one shuffle. If there are hot keys, the
        input is read a second time to compute the slice summaries.
        """
        if not self.hot_keys:
            return self._scan_slices(df, measures)
        local_exprs = self._within_slices(measures)
        carry_cols = {name: f"_carried_{name}" for name in measures}
        hot_df = self._with_slice(df, only_hot=True)
        if self.hot_keys.tasks and any(m.sorts_to_sum_up for m in measures.values()):
            hot_df = partitioned(hot_df, self.hot_keys.tasks, *self.partition)
        carry_df = self._carries(hot_df.withColumns(local_exprs), measures).select(
            self.slice_column,
            *(F.col(name).alias(carry_cols[name]) for name in measures),
        )
        combined_exprs = {
            name: m.combine(F.col(name), F.col(carry_cols[name]))
            for name, m in measures.items()
        }
        measured_df = (
            self.sliced(df)
            .withColumns(local_exprs)
            .join(F.broadcast(carry_df), self.slice_column, "left")
            .withColumns(combined_exprs)
        )
        return _finalize_measures(measured_df.drop(*carry_cols.values()), measures)

    def scan_stretches(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Like :meth:`scan`, for measures that never look past a row matching ``cut_after``.

        If :attr:`cuts_cleanly` is true, slices are independent and the input is read only once.
        """
        if self.cuts_cleanly:
            return self._scan_slices(df, measures)
        return self.scan(df, **measures)

    def _scan_slices(self, df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        return _finalize_measures(
            self.sliced(df).withColumns(self._within_slices(measures)), measures
        )

    @property
    def _place(self) -> Column:
        return F.struct(*self._order)

    def _within_slices(self, measures: dict[str, Measure]) -> dict[str, Column]:
        frames = self.frames
        return {name: m.over(m.value, frames) for name, m in measures.items()}

    def _keyed(self, df: DataFrame) -> DataFrame:
        if self._everything not in self.keys or self._everything in df.columns:
            return df
        # Always 0, but not a literal: constant folding would remove the join key.
        return df.withColumn(self._everything, F.pmod(F.hash(self._row_id), F.lit(1)))

    def _with_slice(self, df: DataFrame, only_hot: bool = False) -> DataFrame:
        """Assign slice IDs, counting a key's preceding split points by unrolled binary search."""
        if self.slice_column in df.columns:
            return df.filter(F.isnotnull(self.slice_column)) if only_hot else df
        df = self.hot_keys.attach(
            self._keyed(df),
            _cuts=F.col("marks"),
            _first=F.col("hot_key") * (MAX_SAMPLES + 1),
        )
        if only_hot:
            df = df.filter(F.isnotnull("_first"))
        df = df.withColumns({"_place": self._place, "_passed": F.lit(0)})
        slice_index = F.col("_passed")
        for bit in reversed(range(self.hot_keys.most_marks.bit_length())):
            candidate = slice_index + (1 << bit)
            is_after_split = F.get("_cuts", candidate - 1) < F.col("_place")
            df = df.withColumn(
                "_passed", F.when(is_after_split, candidate).otherwise(slice_index)
            )
        # A predicate pushed down through the search would triple in size at each iteration.
        sliced_df = with_pushdown_barrier(
            df, self.slice_column, F.col("_first") + slice_index
        )
        return sliced_df.drop("_cuts", "_first", "_place", "_passed")

    def _carries(self, hot_df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Return one row per slice, with each measure computed over the key's other slices."""
        summary_df = hot_df.groupBy(*self.partition).agg(
            *(
                m.summary(self._place, F.col(name)).alias(name)
                for name, m in measures.items()
            )
        )
        cross_slice_frames = WindowFrames(self.keys, [self.slice_column])
        return summary_df.withColumns(
            {
                name: m.over(F.col(name), cross_slice_frames)
                for name, m in measures.items()
            }
        )


def scan(df: DataFrame, keys: Sequence[str], **measures: Measure) -> DataFrame:
    """Add measures over each key's events in time order, using a one-off :class:`Timeline`."""
    timeline = Timeline(df, keys)
    return timeline.unsliced(timeline.scan(df, **measures))


def _finalize_measures(df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    return df.withColumns({name: m.finish(F.col(name)) for name, m in measures.items()})


def _select_preferred_split_points(sample_df: DataFrame) -> DataFrame:
    """Keep only a key's preferred split points and flag it ``clean`` if they leave no long gap."""
    flags = F.array_join(
        F.col("marks.preferred").cast("array<int>").cast("array<string>"), ""
    )
    is_clean = flags.contains("1") & ~flags.contains("0" * _LONG_GAP)
    split_points = F.filter("marks", lambda point: point.preferred | ~F.col("clean"))
    return sample_df.withColumn("clean", is_clean).withColumn(
        "marks", split_points["place"]
    )
