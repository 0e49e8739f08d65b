"""Product navigation graph built from browsing paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.filters import filter_product_browsing_events
from shoptrail.operators.steps import is_entry, next_step, path_steps
from shoptrail.sources.scratch import materialize


class NavigationGraph:
    """Materialized transition counts for path steps that have a product ID.

    Attributes:
        moves: The number of ``steps``, and of ``entries`` among them, grouped by ``source``
            product, step ``kind``, ``next_kind`` and next product (``target``). ``next_kind`` and
            ``target`` are null at the end of a path; ``target`` is also null if the next step has
            no product.
    """

    def __init__(self, events: DataFrame):
        steps = path_steps(
            filter_product_browsing_events(events),
            entry=is_entry(),
            next=next_step("product_id"),
        )
        self.moves = materialize(
            steps.filter(F.col("product_id").isNotNull())
            .groupBy(
                F.col("product_id").alias("source"),
                "kind",
                F.col("next.kind").alias("next_kind"),
                F.col("next.product_id").alias("target"),
            )
            .agg(F.count("*").alias("steps"), F.count_if("entry").alias("entries"))
        )

    def nodes(self) -> DataFrame:
        """Return one ``node`` per product, with its total ``steps`` and ``entries``."""
        return self.moves.groupBy(F.col("source").alias("node")).agg(
            F.sum("steps").alias("steps"), F.sum("entries").alias("entries")
        )

    def edges(self) -> DataFrame:
        """Return ``source``, ``target`` and transition count (``weight``), excluding self-loops."""
        product_transitions = self.moves.filter(F.col("source") != F.col("target"))
        return merge_parallel_edges(
            product_transitions.withColumnRenamed("steps", "weight")
        )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, summing the weights of the two directions."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return merge_parallel_edges(edges.select(endpoints, "weight"))


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge edges with the same ``source`` and ``target``, summing their weights."""
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
