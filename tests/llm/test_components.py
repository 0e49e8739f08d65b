"""Test connected component merging against an in-memory reference implementation."""

import random
from itertools import pairwise

from shoptrail.llm.components import merge_components


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source long, target long")


def expected_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_new_edges_merge_existing_components(spark):
    rng = random.Random(1)
    shuffled_chain = list(pairwise(rng.sample(range(200), 200)))
    star_with_max_id_center = [(299, leaf) for leaf in range(200, 299)]
    edges = shuffled_chain + star_with_max_id_center
    rng.shuffle(edges)
    initial_edges = [*edges[:150], *pairwise(range(300, 400))]
    new_edges = [*edges[150:], (399, 250)]
    components = merge_components(make_edges_df(spark, initial_edges))
    assert sorted(components.collect()) == expected_roots(initial_edges)
    merged = merge_components(make_edges_df(spark, new_edges), components)
    assert sorted(merged.collect()) == expected_roots(initial_edges + new_edges)


def test_ignores_duplicate_edges_self_loops_nulls_and_empty_input(spark):
    components = merge_components(
        make_edges_df(spark, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None)])
    )
    assert components.collect() == [(2, 1)]
    assert merge_components(make_edges_df(spark, []), components).collect() == [(2, 1)]
    assert not merge_components(make_edges_df(spark, [])).collect()
