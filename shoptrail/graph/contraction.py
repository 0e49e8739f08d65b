"""Graph contraction, shared by connected components and community detection.

Each node selects one neighbour as its ``parent``. The parent pointers form trees, and each tree is
contracted into one node of a smaller graph. Each round at least halves the number of participating
nodes, so few rounds are needed regardless of graph diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.edges import merge_parallel_edges
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize_iteration

# Each pointer-jumping pass multiplies the distance a parent pointer spans by (this value + 1).
_HOPS_PER_PASS = 3


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its tree using pointer jumping.

    Only two-node cycles are allowed; the smaller node becomes the root.
    """
    is_root = (F.col("grandparent") == F.col("node")) & (
        F.col("node") < F.col("parent")
    )
    forest = _with_grandparent(parents, parents).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("parent"),
    )
    while True:
        ancestors = forest
        for _ in range(_HOPS_PER_PASS):
            ancestors = _with_grandparent(ancestors, forest).select(
                "node",
                F.col("grandparent").alias("parent"),
                (F.col("grandparent") != F.col("parent")).alias("moved"),
            )
        forest = materialize_iteration(ancestors, forest)
        if forest.filter("moved").isEmpty():
            return forest.select("node", F.col("parent").alias("root"))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    return (
        join_skewed_lookup(
            df, roots.withColumnRenamed("node", column), column, how="left"
        )
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )


def contract(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Contract each tree into a single node, summing its internal edges into a self-loop."""
    return merge_parallel_edges(
        relabel(relabel(edges, "source", roots), "target", roots)
    )


def _with_grandparent(df: DataFrame, parents: DataFrame) -> DataFrame:
    grandparents = parents.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    return df.join(grandparents, "parent")
