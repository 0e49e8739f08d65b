"""Shortest click distance from the top entry products to each product."""

import itertools
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.edges import NavigationGraph
from shoptrail.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_iteration,
)

# A search that has not converged after this many iterations is traversing a long chain.
_PASSES_BEFORE_SHORTCUTS = 12

# Compact the per-iteration results into one table once this many have accumulated.
_MAX_LAYERS = 8

# No shortest path is longer than 2 to this power. The limit stops shortcut growth on cycles.
_MAX_DOUBLINGS = 40


@leaves_only_its_result
def click_depth(graph: NavigationGraph, sources: int = 10) -> DataFrame:
    """Compute each product's ``depth`` from the top entry products, with no depth limit.

    ``source_product`` is the smallest source at that distance. Both columns are null for
    unreachable products.

    Each iteration relaxes the outgoing edges of the frontier (the products whose depth just
    improved) and writes only the improvements, until the frontier is empty. Crawlers can produce
    chains of thousands of products, so long-running searches add shortcut edges, which traverse
    a chain in a logarithmic number of iterations.
    """
    nodes = graph.nodes()
    entry_nodes = (
        nodes.filter(F.col("entries") > 0)
        .orderBy(F.desc("entries"), "node")
        .limit(sources)
    )
    frontier = materialize(
        _min_depth_candidates(entry_nodes, "node", F.lit(0).cast("long"), F.col("node"))
    )
    edges = graph.moves.filter(F.col("source") != F.col("target")).select(
        "source", "target", F.lit(1).cast("long").alias("length")
    )
    layers, shortcuts = [frontier], iter(())
    for iteration in itertools.count():
        if frontier.isEmpty():
            break
        visited = reduce(DataFrame.union, layers).toDF("target", "known")
        if iteration == _PASSES_BEFORE_SHORTCUTS:
            shortcuts = _build_shortcut_edges(
                edges.join(visited, "target", "left_anti")
            )
        if (shortcut_edges := next(shortcuts, None)) is not None:
            edges = edges.unionByName(shortcut_edges)

        frontier_edges = edges.join(frontier, F.col("source") == F.col("node"))
        depth = F.col("offer.depth") + F.col("length")
        candidates = _min_depth_candidates(
            frontier_edges, "target", depth, F.col("offer.source_product")
        )
        is_dominated = (F.col("target") == F.col("node")) & (
            F.col("known") <= F.col("offer")
        )
        frontier = materialize(candidates.join(visited, is_dominated, "left_anti"))
        if len(layers) == _MAX_LAYERS:
            layers = [materialize_iteration(_merge_depth_candidates(layers), *layers)]
        layers.append(frontier)

    return nodes.join(_merge_depth_candidates(layers), "node", "left").selectExpr(
        "node AS product_id", "offer.*"
    )


def _min_depth_candidates(
    df: DataFrame, node_col: str, depth: Column, source_product: Column
) -> DataFrame:
    candidate = F.struct(depth.alias("depth"), source_product.alias("source_product"))
    return _merge_depth_candidates(
        [df.select(F.col(node_col).alias("node"), candidate.alias("offer"))]
    )


def _merge_depth_candidates(layers: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, layers)
        .groupBy("node")
        .agg(F.min("offer").alias("offer"))
    )


def _build_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts for existing paths of length 3, 5, 9, ..., at most two per target each time.

    Up to two incoming edges are kept per product. Each is extended backwards by one edge that does
    not start at its own target. Paths never backtrack, so they cover a chain in both directions.
    """
    sources = F.array_distinct(F.array(F.min("source"), F.max("source")))
    in_edges = edges.groupBy("target").agg(sources.alias("sources"))
    in_edges = in_edges.select(F.explode("sources").alias("source"), "target")
    paths = (
        in_edges.join(in_edges.toDF("earlier", "source"), "source")
        .filter("earlier != target")
        .groupBy(F.struct("source", "target").alias("last"))
        .agg(F.expr("min(struct(earlier AS source, source AS target)) AS first"))
    )
    for doublings in range(1, _MAX_DOUBLINGS + 1):
        prefixes = paths.withColumnRenamed("last", "middle")
        joined = prefixes.join(paths.withColumnRenamed("first", "middle"), "middle")
        paths = materialize(joined.drop("middle").filter("first != last"))
        if paths.isEmpty():
            return
        yield paths.select(
            "first.source", "last.target", F.lit(2**doublings + 1).alias("length")
        )
