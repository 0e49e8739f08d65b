"""Random walks over the navigation graph: PageRank and cart-add probability."""

from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, is_kind
from shoptrail.graph.edges import NavigationGraph
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_iteration,
)

# Maximum number of steps chained into one query, which shuffles the edges only once.
STEPS_PER_PASS = 8


@leaves_only_its_result
def page_rank(
    graph: NavigationGraph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each product's weighted PageRank ``score`` to a relative error of ``tolerance``.

    Dangling nodes distribute their rank uniformly, as teleportation does. The scores are therefore
    proportional to the solution of ``x = base + damping * edges * x`` for any positive base, and no
    step needs a global sum. The base is reset between passes to keep the total stable, which speeds
    up convergence. Products get numeric surrogate keys first, as these join faster than their IDs.
    """
    out_weight = F.when(F.col("source") != F.col("target"), F.col("steps"))
    # Odd IDs mark products with successors. A separate column would shuffle the edges twice.
    node_id = 2 * F.monotonically_increasing_id() + F.isnotnull("outgoing").cast("long")
    products = materialize(
        graph.moves.groupBy(F.col("source").alias("product_id"))
        .agg(F.sum(out_weight).alias("outgoing"))
        .withColumn("node", node_id)
    )
    weighted_edges = (
        graph.moves.filter(out_weight.isNotNull())
        .join(products.toDF("source", "outgoing", "source_node"), "source")
        .join(products.selectExpr("product_id AS target", "node"), "target")
        .groupBy(F.col("source_node").alias("source"), F.col("node").alias("target"))
        .agg(F.sum(damping * F.col("steps") / F.col("outgoing")).alias("weight"))
    )
    nodes = products.select("node")
    edges = _with_self_loops(weighted_edges, nodes)

    value = F.col("value")
    avg_teleport = F.avg(
        value * F.when(F.col("node") % 2 == 1, 1 - damping).otherwise(1)
    )
    scores = nodes.withColumn("value", F.lit(1.0))
    total, base = scores.agg(F.sum(value), avg_teleport).first()
    num_nodes, error = total, inf
    # Roughly halve the tolerance, since the final normalization can double the error.
    while num_nodes and error > tolerance / (2 + 2 * tolerance):
        scores = _propagate_values(scores, edges, F.lit(base), STEPS_PER_PASS)
        bound = _error_bound(base, num_nodes, damping)
        total, base, error = scores.agg(F.sum(value), avg_teleport, bound).first()
    return scores.join(products, "node").select(
        "product_id", (value / total).alias("score")
    )


@leaves_only_its_result
def cart_reach(graph: NavigationGraph, steps: int = 10) -> DataFrame:
    """Compute each viewed product's ``probability`` of a cart add within ``steps`` further steps.

    The walk follows the transitions observed after a product's views: to the cart (with
    probability ``direct``), to a product view, or to an exit.
    """
    views = graph.moves.filter(is_kind(VIEW))
    cart_steps = F.when(F.col("next_kind") == CART, F.col("steps")).otherwise(0)
    nodes = views.groupBy(F.col("source").alias("node")).agg(
        F.sum("steps").alias("views"),
        (F.sum(cart_steps) / F.sum("steps")).alias("direct"),
    )
    view_edges = views.filter(
        (F.col("next_kind") == VIEW) & F.col("target").isNotNull()
    )
    # Reverse the edges so that each product's value propagates to its predecessors.
    reversed_edges = join_skewed_lookup(
        view_edges.withColumnRenamed("source", "node"), nodes, "node"
    ).selectExpr("target AS source", "node AS target", "steps / views AS weight")
    edges = _with_self_loops(reversed_edges, nodes)
    cart_probs = nodes.withColumn("value", F.col("direct") if steps else F.lit(0.0))
    for step in range(1, steps, STEPS_PER_PASS):
        cart_probs = _propagate_values(
            cart_probs, edges, F.col("direct"), min(STEPS_PER_PASS, steps - step)
        )
    return cart_probs.select(
        F.col("node").alias("product_id"),
        "views",
        "direct",
        F.col("value").alias("probability"),
    )


def _error_bound(base: float, num_nodes: float, damping: float) -> Column:
    """Build an aggregate that bounds the relative error of every PageRank ``value``.

    The error is what the last step's deltas (``value - before``) would add if propagated further.
    A delta of ``base`` at every node would add each node's value once more. Deltas as large as the
    values would add them at most ``horizon`` times, after which damping makes the rest negligible.
    The second bound avoids requiring a hub's delta to fall below the base.
    """
    horizon = 2 + log((1 - damping) ** 2 / num_nodes) / log(damping)
    delta = F.abs(F.col("value") - F.col("before"))
    return F.least(
        F.max(delta / base), F.max(2 * delta / (base + F.col("value") / horizon))
    )


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a null-weight self-loop to each node to carry the node's attribute columns.

    Each step then needs only one join and one aggregation, and retains nodes with no incoming edge.
    """
    self_loops = nodes.withColumn("source", F.col("node")).withColumnRenamed(
        "node", "target"
    )
    return materialize(edges.unionByName(self_loops, allowMissingColumns=True))


def _propagate_values(
    state: DataFrame, edges: DataFrame, base: Column, steps: int
) -> DataFrame:
    """Set each ``value`` to ``base`` plus the weighted sum of incoming values, ``steps`` times."""
    node_columns = [
        name for name in edges.columns if name not in ("source", "target", "weight")
    ]
    previous_state = state
    for _ in range(steps):
        state = (
            join_skewed_lookup(
                edges, state.select(F.col("node").alias("source"), "value"), "source"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum(F.col("value") * F.coalesce("weight", F.lit(0.0))).alias("value"),
                F.max(F.when(F.isnull("weight"), F.col("value"))).alias("before"),
                *(F.max(name).alias(name) for name in node_columns),
            )
            .withColumn("value", base + F.col("value"))
        )
    return materialize_iteration(state, previous_state)
