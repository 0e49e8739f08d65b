"""Product embeddings learned from the navigation graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.edges import NavigationGraph, to_undirected
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def embed_products(
    graph: NavigationGraph,
    min_steps: int = 5,
    dimensions: int = 32,
    iterations: int = 3,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each product with at least ``min_steps`` path steps.

    Each vector is initialized from a hash of the product id, then iteratively replaced by the
    weighted mean of itself and its neighbours. This is a random projection of the graph's random
    walk probabilities (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
    Projection", 2019), so products with similar walk distributions get similar vectors. Popular
    neighbours are down-weighted so that bestsellers do not collapse all vectors to one point.

    Vectors stay in a DataFrame throughout, so the catalog need not fit on a single machine.
    """
    nodes = materialize(graph.nodes())
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "sqrt(steps) AS weight"
    )
    edges = materialize(to_undirected(graph.edges()).unionByName(self_loops))
    axes = [f"x{index}" for index in range(dimensions)]
    l2_norm = F.sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in axes)))

    def build_axis_columns(template: str) -> list[Column]:
        return [F.expr(f"{template.format(axis=axis)} AS {axis}") for axis in axes]

    vectors = nodes.select(
        "node", "steps", *build_axis_columns("xxhash64(node, '{axis}') / pow(2, 63)")
    )
    node_steps = F.max(
        F.when(F.col("source") == F.col("target"), F.col("steps"))
    ).alias("steps")
    for _ in range(iterations):
        source_vectors = vectors.withColumnRenamed("node", "source").withColumn(
            "scale", 1 / (l2_norm * F.sqrt("steps"))
        )
        vectors = (
            join_skewed_lookup(edges, source_vectors, "source")
            .groupBy(F.col("target").alias("node"))
            .agg(node_steps, *build_axis_columns("sum(weight * scale * {axis})"))
        )

    eligible_vectors = vectors.filter(F.col("steps") >= min_steps).withColumn(
        "length", l2_norm
    )
    return eligible_vectors.select(
        F.col("node").alias("product_id"),
        F.col("steps").alias("step_count"),
        F.array(*build_axis_columns("float({axis} / length)")).alias("embedding"),
    )
