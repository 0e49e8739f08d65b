"""Queries for path transitions and conversion attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import conversion, navigation
from shoptrail.sources.tables import read_events


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-to-product transition graph, with counts and probabilities."""
    return navigation.transitions(read_events(spark, data_dir))


def frequent_subpaths(
    spark: SparkSession, data_dir: str, min_paths: int = 5
) -> DataFrame:
    """Find short contiguous product sequences that recur across paths."""
    return navigation.frequent_subpaths(read_events(spark, data_dir), min_paths)


def path_step_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between product types at each path depth, for a flow diagram."""
    return navigation.count_step_transitions(read_events(spark, data_dir))


def path_end_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs of views by end reason and product type."""
    return navigation.count_path_end_reasons(read_events(spark, data_dir))


def product_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count path entries and exits per product."""
    return navigation.count_entries_and_exits(read_events(spark, data_dir))


def co_viewed_products(
    spark: SparkSession, data_dir: str, max_distance: int = 5
) -> DataFrame:
    """List the ten products most often viewed within ``max_distance`` steps of each product."""
    return navigation.top_co_viewed_products(read_events(spark, data_dir), max_distance)


def compared_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that visitors switch between, and which one they add to the cart."""
    return navigation.find_compared_pairs(read_events(spark, data_dir))


def path_length_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the add-to-cart rate by number of views in the path."""
    return conversion.conversion_by_path_length(read_events(spark, data_dir))


def section_path_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path counts and add-to-cart conversion by entry section."""
    return conversion.conversion_by_section(read_events(spark, data_dir))


def cart_assist_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cart adds to products viewed earlier in the path, with three attribution models."""
    return conversion.attribute_cart_adds(read_events(spark, data_dir))


def viewed_then_carted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five alternatives that each product's viewers most often add to the cart."""
    return conversion.top_carted_alternatives(read_events(spark, data_dir))


def list_position_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of listed products by section and list position."""
    return conversion.click_through_rates(read_events(spark, data_dir))


def order_section_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Attribute orders to the section where the buyer last viewed the product, on any device."""
    return conversion.attribute_orders(read_events(spark, data_dir), lookback)


def cart_order_delay(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Measure the delay from cart add to order, to help choose a cart abandonment threshold."""
    return conversion.cart_to_order_delays(read_events(spark, data_dir), horizon)
