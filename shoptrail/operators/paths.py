"""Operators that build and aggregate complete product paths.

A *path* is a maximal run of views on a visitor's timeline, plus the next event if it is a cart
add. Any other cart add forms a single-step path, and any other event only ends a run. A path's
``steps`` column is an array of ``(product_id, product_type, in_cart)``.

Use these operators when the output contains complete paths. Jobs that only analyze the steps
within paths use :mod:`shoptrail.operators.steps`, which avoids building them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, is_kind
from shoptrail.functions.render import format_path
from shoptrail.functions.times import to_micros, micros_between
from shoptrail.operators.measures import count_before
from shoptrail.operators.skew import HotKeys, join_null_safe
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.scratch import materialize

VISITOR_KEY = ("anonymous_id",)
PATH_INPUT_COLUMNS = (
    "seq",
    "anonymous_id",
    "received_at",
    "kind",
    "product_id",
    "product_type",
)
PATH_COLUMNS = (
    "steps",
    "views",
    "carted",
    "interrupted",
    "first_seq",
    "started_at",
    "ended_at",
)
STEPS_TYPE = "array<struct<product_id: string, product_type: string, in_cart: boolean>>"


def path_step() -> Column:
    """Build a ``steps`` element from a view or cart add."""
    return F.struct("product_id", "product_type", is_kind(CART).alias("in_cart"))


def clear_cart_flags(steps: Column | str = "steps") -> Column:
    """Set ``in_cart`` to false on every step."""
    return F.transform(steps, lambda step: step.withField("in_cart", F.lit(False)))


def has_view() -> Column:
    """Return whether the path has at least one view, i.e. is not a standalone cart add."""
    return F.col("views") > 0


def step_count() -> Column:
    """Return the number of views and cart adds in a path. Cheaper to filter on than ``steps``."""
    return F.col("views") + F.col("carted").cast("int")


def build_path_timeline(
    events: DataFrame, keys: Sequence[str] = VISITOR_KEY
) -> Timeline:
    """Build a timeline that splits hot keys at path boundaries where possible."""
    return Timeline(events, keys, cut_after=~is_kind(VIEW))


def find_paths(
    events: DataFrame,
    keys: Sequence[str] = VISITOR_KEY,
    timeout: timedelta | None = None,
    merge_repeats: bool = False,
) -> DataFrame:
    """Group ``events`` into one row per path. Every event must have a timestamp.

    With ``timeout``, an inactivity gap of at least that length also ends a path. With
    ``merge_repeats``, consecutive duplicate views collapse into one step, but ``views`` still
    counts all of them.

    Returns:
        The ``keys`` and ``PATH_COLUMNS``, where ``interrupted`` indicates that an event other than
        a cart add ended the path.
    """
    paths = _assemble_paths(
        events, build_path_timeline(events, keys), timeout, merge_repeats
    )
    return paths.select(*keys, *PATH_COLUMNS)


def find_numbered_paths(events: DataFrame) -> DataFrame:
    """Like :func:`find_paths`, but add ``path_no``, numbering each visitor's paths from 1."""
    timeline = build_path_timeline(events)
    paths = _assemble_paths(events, timeline).withColumns(
        {"received_at": F.col("started_at"), "seq": F.col("first_seq")}
    )
    numbered = timeline.scan(
        paths, path_no=count_before().then(lambda count: count + 1)
    )
    return numbered.select(*VISITOR_KEY, "path_no", *PATH_COLUMNS)


def find_view_led_paths(events: DataFrame) -> DataFrame:
    """Like :func:`find_paths`, but exclude standalone cart adds."""
    return find_paths(events).filter(has_view())


def count_paths(paths: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``frequency`` of each distinct ``steps``, optionally grouped by extra keys."""
    return paths.groupBy(*keys, "steps").agg(F.count("*").alias("frequency"))


def count_view_led_paths(events: DataFrame) -> DataFrame:
    """Count paths that start with a view, grouped by product sequence, in first-seen order.

    Paths that differ only in whether the last step is a cart add are grouped together, and
    ``steps`` comes from the first occurrence. Its cart flag therefore applies to that occurrence
    only, not to every path in ``frequency``. Rows are sorted by first occurrence: by the arrival
    order of each visitor's first event, then by timestamp.
    """
    timeline = build_path_timeline(events)
    paths = _assemble_paths(events, timeline).filter(has_view())

    first_seen = F.struct("arrival", "started_at", "first_seq", "carted")
    path_counts = (
        _with_visitor_arrival(paths, events, timeline.hot_keys)
        .withColumn("steps", clear_cart_flags())
        # This is a sort-based aggregation; a leading hash key avoids most array comparisons.
        .groupBy(F.xxhash64("steps"), "steps")
        .agg(F.count("*").alias("frequency"), F.min(first_seen).alias("first"))
        .select("steps", "frequency", "first.*")
        .orderBy("arrival", "started_at", "first_seq")
    )
    cart_index = F.when(F.col("carted"), F.size("steps") - 1).otherwise(-1)
    first_seen_steps = F.transform(
        "steps", lambda step, index: step.withField("in_cart", index == cart_index)
    )
    return path_counts.select(first_seen_steps.alias("steps"), "frequency")


def format_paths(paths: DataFrame, output_col: str = "path") -> DataFrame:
    """Replace ``steps`` with a formatted string column named ``output_col``."""
    return paths.withColumn("steps", format_path()).withColumnRenamed(
        "steps", output_col
    )


def _assemble_paths(
    events: DataFrame,
    timeline: Timeline,
    timeout: timedelta | None = None,
    merge_repeats: bool = False,
) -> DataFrame:
    """Build paths, keeping the slice column. ``arrival`` is the minimum ``seq`` in their slices."""
    paths = _build_segments(events, timeline, timeout, merge_repeats)
    if not timeline.cuts_cleanly:
        paths = _merge_boundary_segments(
            materialize(paths), timeline, timeout, merge_repeats
        )
    return paths.filter(step_count() > 0)


def _build_segments(
    events: DataFrame,
    timeline: Timeline,
    timeout: timedelta | None,
    merge_repeats: bool,
) -> DataFrame:
    """Split each slice after every non-view event, and collect the steps of each segment.

    Requires a single shuffle. ``at_edge`` flags the first and last segment of a slice.
    """
    frames = timeline.frames
    # `step` is null for events other than views and cart adds, so only their keys are shuffled.
    df = timeline.sliced(
        events.withColumn("step", F.when(is_kind(VIEW, CART), path_step()))
    )
    step = F.col("step")
    is_view = step.in_cart.eqNullSafe(False)
    is_step = step.isNotNull()

    segment_id = F.count_if(~is_view).over(frames.before)
    is_repeat = (
        step.eqNullSafe(F.lag(step).over(frames.ordered))
        & is_view
        & F.lit(merge_repeats)
    )
    if timeout is not None:
        gap = micros_between(F.lag("received_at").over(frames.ordered), "received_at")
        df = df.withColumn("paused", (gap >= to_micros(timeout)).eqNullSafe(True))
        segment_id += F.count_if("paused").over(frames.before) + F.col("paused").cast(
            "int"
        )
        is_repeat &= ~F.col("paused")
    adjacent_seqs = (
        F.lag("seq").over(frames.ordered),
        F.lead("seq").over(frames.ordered),
    )
    # A non-step event is only needed if it ends a run of views, possibly from the previous slice.
    df = df.withColumns(
        {
            "segment": segment_id,
            "repeats": is_repeat,
            "follows_view": F.lag(is_view, 1, not timeline.cuts_cleanly).over(
                frames.ordered
            ),
            "at_edge": adjacent_seqs[0].isNull() | adjacent_seqs[1].isNull(),
            "arrival": F.min("seq").over(frames.whole),
        }
    )
    sortable_step = F.when(
        is_step & ~F.col("repeats"), F.struct("received_at", "seq", "step")
    )
    return (
        df.filter(is_step | F.col("follows_view"))
        .groupBy(*timeline.partition, "segment")
        .agg(
            F.sort_array(F.collect_list(sortable_step)).alias("placed"),
            F.count_if(is_view).alias("views"),
            F.bool_or(is_step & ~is_view).alias("carted"),
            F.bool_or(~is_step).alias("interrupted"),
            F.min("received_at").alias("started_at"),
            F.max(F.when(is_step, F.col("received_at"))).alias("ended_at"),
            F.bool_or("at_edge").alias("at_edge"),
            F.min("arrival").alias("arrival"),
        )
        .withColumns(
            {"steps": F.col("placed.step"), "first_seq": F.get("placed", 0).seq}
        )
        .drop("placed")
    )


def _merge_boundary_segments(
    segments: DataFrame,
    timeline: Timeline,
    timeout: timedelta | None,
    merge_repeats: bool,
) -> DataFrame:
    """Merge long runs of views that were split across slices.

    Only the first and last segment of each slice are involved, so the mapping to path ids is
    small enough to broadcast.
    """
    segment_keys = [timeline.slice_column, "segment"]
    is_boundary = F.col("at_edge") & F.isnotnull(timeline.slice_column)
    boundary_segments = segments.filter(is_boundary)

    window = Window.partitionBy(*timeline.keys).orderBy(*segment_keys)
    is_open = ~F.col("carted") & ~F.col("interrupted")
    is_continuation = F.lag(is_open, 1, False).over(window) & (F.col("segment") == 0)
    if timeout is not None:
        gap = micros_between(F.lag("ended_at").over(window), "started_at")
        is_continuation &= gap < to_micros(timeout)
    path_ids = boundary_segments.withColumn("opens", ~is_continuation).select(
        *segment_keys, F.count_if("opens").over(window).alias("path")
    )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct(timeline.slice_column, "steps"))
    )
    merged = (
        boundary_segments.join(F.broadcast(path_ids), segment_keys)
        .groupBy(*timeline.keys, "path")
        .agg(
            F.flatten(sorted_segments["steps"]).alias("steps"),
            F.sum("views").alias("views"),
            F.min_by("first_seq", timeline.slice_column).alias("first_seq"),
            *(
                F.min(name).alias(name)
                for name in (timeline.slice_column, "started_at", "arrival")
            ),
            *(
                F.max(name).alias(name)
                for name in ("carted", "interrupted", "ended_at")
            ),
        )
    )
    if merge_repeats:
        deduped = F.filter(
            "steps", lambda step, index: ~step.eqNullSafe(F.get("steps", index - 1))
        )
        merged = merged.withColumn("steps", deduped)
    columns = [*timeline.partition, *PATH_COLUMNS, "arrival"]
    return (
        segments.filter(~is_boundary)
        .select(*columns)
        .unionByName(merged.select(*columns))
    )


def _with_visitor_arrival(
    paths: DataFrame, events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Set ``arrival`` to the visitor's minimum ``seq`` across all slices.

    The sampled minimum is an upper bound on the true minimum, so usually only the start of the
    log has to be decoded again.
    """
    if not hot_keys:
        return paths
    early_events = events.filter(F.col("seq") <= max(hot_keys.values("first_id")))
    arrivals = (
        hot_keys.attach(early_events, is_hot=F.lit(True))
        .filter("is_hot")
        .groupBy(*VISITOR_KEY)
        .agg(F.min("seq").alias("first_arrival"))
    )
    joined = join_null_safe(paths, F.broadcast(arrivals), VISITOR_KEY, "left")
    return joined.withColumn("arrival", F.least("arrival", "first_arrival")).drop(
        "first_arrival"
    )
