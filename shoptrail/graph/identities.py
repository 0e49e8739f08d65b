"""Identity resolution across visitors and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import empty_as_null
from shoptrail.graph.contraction import contract, find_tree_roots, relabel
from shoptrail.graph.edges import to_undirected
from shoptrail.operators.filters import filter_nonempty_ids
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def identity_groups(events: DataFrame) -> DataFrame:
    """Assign each visitor to a group of visitors and users transitively linked by events.

    ``group_id`` is the group's smallest user ID, or null for a visitor that never signed in. Each
    visitor is initialized with its own smallest user ID, so only users who share a device take
    part in the connected components iterations.
    """
    identity_pairs = materialize(
        filter_nonempty_ids(events, "anonymous_id")
        .select("anonymous_id", empty_as_null("user_id").alias("user_id"))
        .distinct()
    )
    visitors = identity_pairs.groupBy("anonymous_id").agg(
        F.min("user_id").alias("group_id")
    )
    users = (
        identity_pairs.select(F.col("user_id").alias("group_id")).dropna().distinct()
    )
    shared_device_edges = join_skewed_lookup(
        identity_pairs, visitors, "anonymous_id"
    ).selectExpr("user_id AS source", "group_id AS target", "1 AS weight")

    roots = connected_components(shared_device_edges)
    visitors = materialize(relabel(visitors, "group_id", roots))
    users = relabel(users, "group_id", roots)
    group_sizes = _count_members(visitors, "visitors").join(
        _count_members(users, "users"), "group_id"
    )
    identified_visitors = join_skewed_lookup(visitors.dropna(), group_sizes, "group_id")
    anonymous_visitors = visitors.filter(F.isnull("group_id")).selectExpr(
        "*", "1 AS visitors", "0 AS users"
    )
    return identified_visitors.unionByName(anonymous_visitors)


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its component's smallest node as ``root``."""
    is_not_self_loop = F.col("source") != F.col("target")
    edges = materialize(to_undirected(edges.filter(is_not_self_loop)))
    labels = edges.select(
        F.col("source").alias("node"), F.col("source").alias("label")
    ).distinct()
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = find_tree_roots(materialize(parents))
        labels = relabel(labels, "label", roots)
        edges = materialize(contract(edges, roots).filter(is_not_self_loop))
    return materialize(labels.select("node", F.col("label").alias("root")))


def _count_members(members: DataFrame, count_col: str) -> DataFrame:
    return members.groupBy("group_id").agg(F.count("*").alias(count_col))
