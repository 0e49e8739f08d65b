"""Engagement queries over impressions, views, cart adds and orders."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import engagement
from shoptrail.operators.filters import filter_signed_in
from shoptrail.operators.touches import explode_interactions
from shoptrail.sources.tables import read_events, read_revisions


def product_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode signed-in users' events into one row per product shown, viewed, carted or ordered."""
    interactions = explode_interactions(filter_signed_in(read_events(spark, data_dir)))
    return interactions.select(
        "seq", "slot", "user_id", "received_at", "product_id", "kind"
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reach and conversion rates."""
    return engagement.product_funnel(read_events(spark, data_dir))


def sequential_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reached each of the four funnel stages in order, per product."""
    return engagement.build_ordered_funnel(read_events(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of interaction counts by day, product type and section for dashboards."""
    return engagement.engagement_cube(read_events(spark, data_dir))


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity in one row for audience segmentation."""
    return engagement.build_user_profiles(read_events(spark, data_dir))


def user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five products by engagement, excluding those they have ordered."""
    return engagement.top_interests(read_events(spark, data_dir))


def stitched_user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-product interactions, including signed-out activity via identity stitching."""
    return engagement.stitched_counts(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that users added to their cart and have not ordered since."""
    return engagement.find_open_carts(read_events(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts, with cohorts defined by first active week."""
    return engagement.weekly_retention(read_events(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the catalog has interactions, and count products missing from it."""
    events = read_events(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    return engagement.catalog_coverage(events, revisions)
