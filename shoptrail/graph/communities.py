"""Community detection for products that are browsed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.contraction import contract, find_tree_roots, relabel
from shoptrail.graph.edges import NavigationGraph, to_undirected
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def find_communities(graph: NavigationGraph, min_gain: float = 0.01) -> DataFrame:
    """Assign each non-isolated product to a community by greedy modularity optimization.

    ``community`` is the community's smallest product ID and ``members`` is its size.

    Products start as singletons. At each level, every community merges with the neighbour that
    gives the largest modularity gain. If those merges combined do not improve modularity, only
    mutual best neighbours are merged, which cannot reduce it. Iteration stops when a level gains
    less than ``min_gain``.

    Merges only follow edges, so every community is connected. The result is deterministic.
    """
    edges = materialize(to_undirected(graph.edges()))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    labels = edges.selectExpr("source AS product_id", "source AS group").distinct()
    modularity = _modularity(edges, total_weight)
    gain = min_gain
    while gain >= min_gain:
        parents = materialize(_best_neighbours(edges, total_weight))
        gain = 0
        for candidate_parents in (
            parents,
            parents.intersect(parents.select("parent", "node")),
        ):
            roots = find_tree_roots(candidate_parents)
            contracted = materialize(contract(edges, roots))
            new_modularity = _modularity(contracted, total_weight)
            if new_modularity > modularity:
                edges, modularity, gain = (
                    contracted,
                    new_modularity,
                    new_modularity - modularity,
                )
                labels = relabel(labels, "group", roots)
                break

    labels = materialize(labels)
    communities = labels.groupBy("group").agg(
        F.min("product_id").alias("community"), F.count("*").alias("members")
    )
    return join_skewed_lookup(labels, communities, "group").select(
        "product_id", "community", "members"
    )


def _modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute weighted modularity, treating each node of the contracted graph as a community."""
    internal_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    term = F.sum(internal_weight) / total_weight - (F.sum("weight") / total_weight) ** 2
    # Sum as decimals so that summation order cannot change the outcome of a comparison.
    terms = edges.groupBy("source").agg(term.cast("decimal(20, 18)").alias("term"))
    return float(terms.agg(F.sum("term")).first()[0] or 0)


def _best_neighbours(edges: DataFrame, total_weight: int) -> DataFrame:
    """Select the neighbour with the largest positive modularity gain as each node's ``parent``.

    Edge scores and tiebreakers are symmetric, so no cycle can have more than two nodes.
    """
    volumes = edges.groupBy("source").agg(F.sum("weight").cast("double"))
    for endpoint in ("source", "target"):
        edges = join_skewed_lookup(
            edges, volumes.toDF(endpoint, f"{endpoint}_volume"), endpoint
        )
    gain = (
        F.col("weight") - F.col("source_volume") * F.col("target_volume") / total_weight
    )
    edge_key = [F.least("source", "target"), F.greatest("source", "target")]
    return (
        edges.filter((F.col("source") != F.col("target")) & (gain > 0))
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.max_by("target", F.struct(gain, F.xxhash64(*edge_key), *edge_key)).alias(
                "parent"
            )
        )
    )
