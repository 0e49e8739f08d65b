"""Approximate analytics using bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_kind
from shoptrail.functions.times import seconds_between, utc_day
from shoptrail.operators.filters import (
    filter_browsing_events,
    filter_nonempty_ids,
    filter_timestamped,
)
from shoptrail.operators.paths import find_paths, format_paths
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.operators.steps import summarize_paths
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# Sketches with 2^14 entries have a standard error under 1%.
SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition path sketches are pre-merged into this many groups, so no task reads them all.
_MERGE_GROUPS = 128


def find_heavy_hitter_paths(events: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return all formatted paths with at least ``min_share`` of occurrences, none below half that.

    Each task keeps a fixed-size frequent-items sketch, so the long tail is never grouped or
    shuffled. ``estimate`` never undercounts, and overcounts by less than ``min_share / 2`` of
    ``total_paths``: a sketch that tracks n items has an error below 3 / n of all occurrences.
    """
    max_items_tracked = ceil(3 / (min_share / 2))
    merged = (
        format_paths(find_paths(filter_browsing_events(events)))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(path, {max_items_tracked}) AS sketch"),
            F.count("*").alias("paths"),
        )
        # Group by a constant: without a key, an empty partition emits an unmergeable empty sketch.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("paths").alias("total_paths"),
        )
    )
    items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})"))
    estimates = merged.select(items.alias("path", "estimate"), "total_paths")
    return estimates.filter(F.col("estimate") / F.col("total_paths") >= min_share)


def build_daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct viewers per product type and UTC day."""
    return (
        filter_nonempty_ids(filter_timestamped(events), "anonymous_id")
        .filter(is_kind(VIEW))
        .groupBy("product_type", utc_day("received_at").alias("event_day"))
        .agg(F.hll_sketch_agg("anonymous_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct viewers per product type from the daily sketches.

    The rolling window spans ``days`` days, up to and including ``event_day``.
    """
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", day_offset)
        .groupBy("product_type", F.date_add("event_day", "age").alias("event_day"))
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_visitors"),
        )
        .filter(F.col("day_visitors").isNotNull())
        .withColumn("week_visitors", F.greatest("week_visitors", "day_visitors"))
    )


@leaves_only_its_result
def audience_overlap(events: DataFrame, types_per_block: int = 32) -> DataFrame:
    """Estimate audience union and intersection sizes per product type pair with theta sketches.

    Only product types are paired, never individual visitors. Sketches are grouped into blocks of
    types, shuffled once per block pair, and expanded into type pairs within each task.
    """
    audiences = materialize(
        filter_nonempty_ids(events, "anonymous_id", "product_type")
        .filter(is_kind(VIEW))
        .groupBy("product_type")
        .agg(F.theta_sketch_agg("anonymous_id", SKETCH_BITS).alias("sketch"))
    )
    blocks = materialize(
        with_global_row_number(audiences, ["product_type"], "number")
        .groupBy(F.ceil(F.col("number") / types_per_block).alias("block"))
        .agg(F.collect_list(F.struct("product_type", "sketch")).alias("types"))
    )
    block_pairs = blocks.selectExpr(
        "explode(sequence(1, block)) AS block_a", "block AS block_b"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        block_pairs.join(blocks.toDF("block_a", "types_a"), "block_a")
        .join(blocks.toDF("block_b", "types_b"), "block_b")
        .select("types_b", F.inline("types_a").alias("type_a", "sketch_a"))
        .select("type_a", "sketch_a", F.inline("types_b").alias("type_b", "sketch_b"))
        .filter("type_a < type_b")
        .select(
            "type_a",
            "type_b",
            union_size.alias("either_visitors"),
            intersection_size.alias("both_visitors"),
        )
        .withColumn("both_visitors", F.least("both_visitors", "either_visitors"))
    )


def time_to_cart(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from first view to cart add, per carted product type."""
    seconds = seconds_between("started_at", "ended_at")
    quantiles = F.percentile_approx(
        seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        summarize_paths(filter_browsing_events(events))
        .filter(F.col("carted") & (F.col("views") > 0))
        .groupBy(F.col("cart_type").alias("product_type"))
        .agg(
            F.count("*").alias("paths"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
