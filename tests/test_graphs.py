"""Test graph jobs against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.graph import depth
from shoptrail.graph.edges import NavigationGraph
from shoptrail.graph.identities import identity_groups
from shoptrail.graph.removal import removal_effects
from shoptrail.plans import graphs
from shoptrail.session import settings
from tests.support.brute_force import edge_weights, load_paths
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.shops import CARTED, event, make_events_df, write_shop
from tests.support.spark import plans_written


def solve_page_rank(data_dir):
    product_ids = {step.product_id for path in load_paths(data_dir) for step in path}
    products = sorted(filter(None, product_ids))
    index_by_product = {product: index for index, product in enumerate(products)}
    n = len(products)
    transitions = np.zeros((n, n))
    for (source, target), weight in edge_weights(data_dir).items():
        transitions[index_by_product[source], index_by_product[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
    return list(zip(products, scores.tolist()))


def solve_removal_effects(data_dir):
    """Compute removal effects by re-solving the full Markov chain with each section removed."""
    paths = load_paths(data_dir)
    sections = sorted({step.section for path in paths for step in path})
    start, success, failure = range(len(sections), len(sections) + 3)
    transitions = np.zeros((failure + 1, failure + 1))
    for path in paths:
        end = success if path[-1].event == CARTED else failure
        for edge in pairwise(
            [start, *(sections.index(step.section) for step in path), end]
        ):
            transitions[edge] += 1
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)

    def solve_conversion_prob(removed_state):
        pruned = transitions.copy()
        pruned[removed_state] = 0
        return float(np.linalg.inv(np.eye(len(pruned)) - pruned)[start, success])

    effects = [
        1 - solve_conversion_prob(state) / solve_conversion_prob(failure)
        for state in range(start)
    ]
    return [
        (section, effect, effect / sum(effects))
        for section, effect in zip(sections, effects)
    ]


def compute_modularity(weights, community_by_node):
    total_weight = weights.total()
    internal_weight = 0
    volumes = Counter()
    for (source, target), weight in weights.items():
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        volumes.update({community_by_node[source]: weight})
        volumes.update({community_by_node[target]: weight})
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_page_rank_matches_exact_solution_within_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    scores = to_tuples(graphs.product_rank(spark, data_dir))
    assert_same_rows(scores, solve_page_rank(data_dir), tolerance=1e-3)
    assert sum(score for _, score in scores) == pytest.approx(1)


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_removal_effects_match_markov_chain_reference(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    effects = to_tuples(graphs.section_removal_effect(spark, data_dir))
    assert_same_rows(effects, solve_removal_effects(data_dir))


def test_removal_effects_converge_in_few_iterations_on_long_cyclic_path(
    spark, tmp_path
):
    rows = [event(seq, section=f"s{seq % 12}") for seq in range(6000)] + [
        event(6000, CARTED)
    ]
    rows += [
        event(seq, section=f"s{seq % 5}", visitor=f"v{seq}")
        for seq in range(7000, 7003)
    ]
    data_dir = write_shop(tmp_path, shop_events=rows)
    with plans_written() as plans:
        effects = to_tuples(graphs.section_removal_effect(spark, data_dir))
    assert_same_rows(effects, solve_removal_effects(data_dir))
    assert len(plans) < 25


def test_removal_effects_are_null_without_cart_adds(spark):
    assert to_tuples(removal_effects(make_events_df(spark, [event(1)]))) == [
        ("Home", None, None)
    ]


def test_long_chain_of_shared_devices_forms_one_identity_group(spark):
    rows = [
        event(
            2 * device + offset,
            visitor=f"v{device}",
            user=f"u{(device + offset) * 37 % 301:03}",
        )
        for device in range(300)
        for offset in (0, 1)
    ]
    rows += [event(1000, visitor="u000"), event(1001, visitor="", user="u000")]
    groups = Counter(
        row[1:] for row in to_tuples(identity_groups(make_events_df(spark, rows)))
    )
    assert groups == {("u000", 300, 301): 300, (None, 1, 0): 1}


def test_click_depth_matches_bfs_in_few_iterations_on_long_chain(spark):
    rng = random.Random(6)
    edges = [(node, node + 1) for node in range(1500)] + [
        (1500, 1400),
        (2000, 40),
        (3000, 7),
    ]
    edges += [
        (node, node + rng.randint(-9, 9)) for node in rng.sample(range(9, 1400), 5)
    ]
    edges += [(0, 0), (2000, 2000)] * 3
    rows = [
        event(
            2 * index + endpoint, product=f"p{edge[endpoint]:04}", visitor=f"v{index}"
        )
        for index, edge in enumerate(edges)
        for endpoint in (0, 1)
    ]
    expected = {0: (0, "p0000"), 2000: (0, "p2000"), 3000: (None, None)}
    queue = [0, 2000]
    for product in queue:
        for source, target in edges:
            if source == product and target not in expected:
                expected[target] = (expected[source][0] + 1, expected[source][1])
                queue.append(target)

    with plans_written() as plans:
        depths_df = depth.click_depth(
            NavigationGraph(make_events_df(spark, rows)), sources=2
        )

    assert_same_rows(
        to_tuples(depths_df),
        [(f"p{key:04}", *value) for key, value in expected.items()],
    )
    assert len(plans) < 60


def test_click_depth_converges_in_few_iterations_on_shuffled_bidirectional_chain(spark):
    chain = [f"p{number}" for number in random.Random(7).sample(range(1500), 1500)]
    rows = [
        event(seq, product=product) for seq, product in enumerate(chain + chain[::-1])
    ]
    with plans_written() as plans:
        depths_df = depth.click_depth(NavigationGraph(make_events_df(spark, rows)))
    assert_same_rows(
        to_tuples(depths_df),
        [(product, n, chain[0]) for n, product in enumerate(chain)],
    )
    assert len(plans) < 60


def test_communities_are_connected_and_deterministic_with_high_modularity(
    spark, small_shop
):
    rows = to_tuples(graphs.product_communities(spark, small_shop))
    community_by_product = {product: community for product, community, _ in rows}
    weights = edge_weights(small_shop)
    assert set(community_by_product) == {
        product for edge in weights for product in edge
    }

    components = {product: {product} for product in community_by_product}
    for source, target in weights:
        if community_by_product[source] == community_by_product[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        rows,
        [
            (product, min(members), len(members))
            for product, members in components.items()
        ],
    )

    type_counts = defaultdict(Counter)
    for path in load_paths(small_shop):
        for step in path:
            type_counts[step.product_id][step.product_type] += 1
    type_by_product = {
        product: counts.most_common(1)[0][0] for product, counts in type_counts.items()
    }
    assert (
        compute_modularity(weights, community_by_product)
        >= 0.9 * compute_modularity(weights, type_by_product)
        > 0
    )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(to_tuples(graphs.product_communities(spark, small_shop)), rows)
