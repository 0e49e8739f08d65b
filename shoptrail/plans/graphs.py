"""Queries over the navigation and identity graphs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.graph.communities import find_communities
from shoptrail.graph.depth import click_depth
from shoptrail.graph.edges import NavigationGraph
from shoptrail.graph.identities import identity_groups
from shoptrail.graph.removal import removal_effects
from shoptrail.graph.walks import cart_reach, page_rank
from shoptrail.sources.tables import read_events


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of visitors and users linked by events."""
    return identity_groups(read_events(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the navigation graph."""
    return page_rank(_build_navigation_graph(spark, data_dir))


def cart_reach_probability(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Compute the probability of a cart add within ``steps`` steps of each product page."""
    return cart_reach(_build_navigation_graph(spark, data_dir), steps)


def section_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page section's removal effect: the cart adds that would be lost without it."""
    return removal_effects(read_events(spark, data_dir))


def product_click_depth(
    spark: SparkSession, data_dir: str, sources: int = 10
) -> DataFrame:
    """Compute click depth from the top entry products to identify hard-to-reach products."""
    return click_depth(_build_navigation_graph(spark, data_dir), sources)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, using only the navigation graph."""
    return find_communities(_build_navigation_graph(spark, data_dir))


def _build_navigation_graph(spark: SparkSession, data_dir: str) -> NavigationGraph:
    return NavigationGraph(read_events(spark, data_dir))
