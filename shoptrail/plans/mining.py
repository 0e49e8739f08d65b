"""Queries that mine patterns or approximate metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import patterns, sketches
from shoptrail.analytics.similar_users import similar_users
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_events


def sequential_patterns(
    spark: SparkSession, data_dir: str, min_paths: int = 5, min_support: float = 0.0002
) -> DataFrame:
    """Mine frequent product sequences from paths, allowing gaps between products."""
    return patterns.sequential_patterns(
        read_events(spark, data_dir), min_paths, min_support
    )


def ordered_together_rules(
    spark: SparkSession, data_dir: str, min_users: int = 2, min_support: float = 0.0001
) -> DataFrame:
    """Mine association rules between products ordered by the same user."""
    return patterns.association_rules(
        read_events(spark, data_dir), min_users, min_support
    )


def approx_heavy_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.0002
) -> DataFrame:
    """Find heavy-hitter paths without counting every distinct path."""
    return sketches.find_heavy_hitter_paths(read_events(spark, data_dir), min_share)


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily viewer sketches per product type, and estimate daily and weekly reach."""
    daily_df = sketches.build_daily_viewer_sketches(read_events(spark, data_dir))
    return sketches.estimate_rolling_reach(
        write_table(daily_df, target or scratch_path(spark, "sketches"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of product types."""
    return sketches.audience_overlap(read_events(spark, data_dir))


def approx_time_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of time from first view to cart add, per product type."""
    return sketches.time_to_cart(read_events(spark, data_dir))


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    min_products: int = 3,
    min_jaccard: float = 0.4,
    crowd: int = 256,
    orders: int = 12,
) -> DataFrame:
    """Find up to five similar users for each user, by Jaccard similarity of viewed products."""
    events = read_events(spark, data_dir)
    return similar_users(events, min_products, min_jaccard, crowd=crowd, orders=orders)
