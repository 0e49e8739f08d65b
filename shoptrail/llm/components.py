"""Incremental connected components.

In each iteration, a component takes the smallest of its smaller neighbours as its parent, and each
resulting tree is contracted into one component. A component with neither a parent nor children has
a smaller neighbour afterwards, so the number of components with remaining edges at least halves
every two iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.contraction import relabel
from shoptrail.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_iteration,
)

# Pointer jumps per materialization. Each write multiplies the distance covered by this plus one.
_HOPS_PER_WRITE = 3


@leaves_only_its_result
def merge_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Args:
        links: Undirected ``source``/``target`` edges. Duplicates, self-loops and nulls are ignored.
        known: A previous result to update. Only edges between its components are processed.
    """
    if known is None:
        known = links.selectExpr("source AS node", "target AS root").filter(
            F.lit(False)
        )
    links = materialize(_cross_component_edges(links, known))
    labels = known.withColumnRenamed("root", "label")
    while not links.isEmpty():
        parents = links.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = _resolve_roots(materialize(parents))
        labels = relabel(labels, "label", roots).unionByName(
            roots.toDF("node", "label")
        )
        links = materialize_iteration(_cross_component_edges(links, roots), links)
    return labels.withColumnRenamed("label", "root")


def _cross_component_edges(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the edges between components, directed from the larger root to the smaller."""
    return (
        relabel(relabel(links, "source", roots), "target", roots)
        .filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` (the ancestor with no parent) by pointer jumping."""
    while True:
        ancestors = parents
        parent_lookup = parents.selectExpr("node", "parent AS root")
        for _ in range(_HOPS_PER_WRITE):
            ancestors = relabel(
                ancestors.withColumn("before", F.col("parent")), "parent", parent_lookup
            )
        parents = materialize_iteration(ancestors, parents)
        if parents.filter("parent != before").isEmpty():
            return parents.selectExpr("node", "parent AS root")
