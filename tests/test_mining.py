"""Test pattern mining and approximate queries against exact brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoptrail.analytics import patterns
from shoptrail.analytics import similar_users as look_alikes
from shoptrail.analytics.similar_users import similar_users
from shoptrail.analytics.sketches import audience_overlap
from shoptrail.plans import mining
from shoptrail.plans.paths_sql import PATH_FREQUENCY
from tests.support.brute_force import load_events, load_paths, collect_sets_by_key
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.shops import (
    CARTED,
    ORDERED,
    VIEWED,
    event,
    make_events_df,
    write_shop,
)
from tests.support.spark import plans_written


def grow_patterns(prefix, suffixes, min_support):
    """Yield each frequent extension of ``prefix`` and its support, given its projected suffixes."""
    for product, count in Counter(
        item for suffix in suffixes for item in set(suffix)
    ).items():
        if count >= min_support:
            pattern = (*prefix, product)
            yield pattern, count
            if len(pattern) < 4:
                projected = [
                    suffix[suffix.index(product) + 1 :]
                    for suffix in suffixes
                    if product in suffix
                ]
                yield from grow_patterns(pattern, projected, min_support)


def assert_close(estimate, exact, scale):
    assert abs(estimate - exact) <= max(0.05 * scale, 2)


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_shop", "odd_shop"])
def sketched_shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crawled_shop(tmp_path, sliced):
    """Create short paths over a few products, plus two crawlers that generate most of the steps."""
    rng = random.Random(7)
    visits = [rng.choices("abcdef", k=rng.randint(1, 6)) for _ in range(150)]
    visits += [sorted(rng.choices("abcd", k=3000)), ["f", "a", *"ed" * 1500, "a", "b"]]
    steps = [
        (f"v{index}", product)
        for index, visit in enumerate(visits)
        for product in visit
    ]
    rows = [
        event(seq, VIEWED, product, visitor=visitor)
        for seq, (visitor, product) in enumerate(steps)
    ]
    return write_shop(tmp_path, shop_events=rows)


@pytest.mark.parametrize(
    ("name", "needed"), [("medium_shop", 5), ("odd_shop", 5), ("crawled_shop", 9)]
)
def test_sequential_patterns(spark, request, name, needed):
    shop = request.getfixturevalue(name)
    paths = [
        [step.product_id for step in path if step.product_id]
        for path in load_paths(shop)
    ]
    expected = [
        (*pattern, *[None] * (4 - len(pattern)), count, count / len(paths))
        for pattern, count in grow_patterns((), paths, needed)
        if len(pattern) > 1
    ]
    assert expected
    assert_same_rows(
        to_tuples(mining.sequential_patterns(spark, shop, needed)), expected
    )


def brute_force_association_rules(shop, min_support):
    baskets = collect_sets_by_key(shop, ORDERED, "user_id", "product_id").values()
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = []
    for itemset, support in counts.items():
        for consequent in (
            itemset if support >= min_support and len(itemset) > 1 else ()
        ):
            antecedent = tuple(product for product in itemset if product != consequent)
            confidence = support / counts[antecedent]
            lift = confidence * len(baskets) / counts[(consequent,)]
            expected.append(
                (*(*antecedent, None)[:2], consequent, support, confidence, lift)
            )
    assert expected
    return expected


def test_association_rules(spark, shop):
    assert_same_rows(
        to_tuples(mining.ordered_together_rules(spark, shop)),
        brute_force_association_rules(shop, 2),
    )


def test_large_baskets_are_fully_counted_without_collecting_to_arrays(
    spark, tmp_path, monkeypatch
):
    rng, products = random.Random(3), "abcdefghij"
    baskets = [rng.sample(products, rng.randint(1, 4)) for _ in range(500)]
    baskets += [products, products[2:]]
    orders = [
        (f"u{index}", product)
        for index, basket in enumerate(baskets)
        for product in basket
    ]
    rows = [
        event(seq, ORDERED, product, user=user)
        for seq, (user, product) in enumerate(orders)
    ]
    max_array_sizes = []
    original_fn = patterns.frequent_subsequences

    def spy(sequences_df, *limits):
        max_array_sizes.append(sequences_df.agg(F.max(F.size("items"))).first()[0])
        return original_fn(sequences_df, *limits)

    monkeypatch.setattr(patterns, "frequent_subsequences", spy)
    rules_df = patterns.association_rules(
        make_events_df(spark, rows), min_users=8, long_basket=4
    )

    assert_same_rows(
        to_tuples(rules_df),
        brute_force_association_rules(write_shop(tmp_path, shop_events=rows), 8),
    )
    assert max_array_sizes == [4]


def test_similar_users_returns_up_to_five_true_matches_per_user(spark, shop, sliced):
    viewed = collect_sets_by_key(shop, VIEWED, "user_id", "product_id")
    matches = defaultdict(dict)
    for user_a, user_b in combinations(
        [user for user in viewed if len(viewed[user]) >= 3], 2
    ):
        jaccard = len(viewed[user_a] & viewed[user_b]) / len(
            viewed[user_a] | viewed[user_b]
        )
        if jaccard >= 0.2:
            matches[user_a][user_b] = matches[user_b][user_a] = jaccard

    rows = to_tuples(mining.approx_similar_users(spark, shop, min_jaccard=0.2))

    assert len(set(rows)) == len(rows) > 0
    assert all(matches[user][other] == jaccard for user, other, jaccard in rows)
    expected_counts = {
        user: min(len(neighbors), 5) for user, neighbors in matches.items()
    }
    assert Counter(user for user, _, _ in rows) == expected_counts


def test_similar_users_handles_many_identical_users_and_match_at_threshold(spark):
    viewed = {f"copy{index}": "abc" for index in range(200)} | {
        "near": "abxy",
        "far": "abxzw",
    }
    views = [
        (user, product) for user, products in viewed.items() for product in products
    ]
    rows = [
        event(seq, product=product, user=user)
        for seq, (user, product) in enumerate(views)
    ]

    matches = to_tuples(similar_users(make_events_df(spark, rows)))

    assert Counter(user for user, _, _ in matches) == dict.fromkeys(viewed, 5) | {
        "far": 1
    }
    assert {jaccard for user, _, jaccard in matches if user == "near"} <= {0.4, 0.5}


@pytest.mark.parametrize("crowd", [256, 8])
def test_similar_users_recall_is_at_least_90_percent(spark, large_shop, crowd):
    viewed = collect_sets_by_key(large_shop, VIEWED, "user_id", "product_id")
    viewers = collect_sets_by_key(large_shop, VIEWED, "product_id", "user_id")
    matches = {}
    for user, products in viewed.items():
        for other, overlap in Counter(
            u for product in products for u in viewers[product]
        ).items():
            jaccard = overlap / (len(products) + len(viewed[other]) - overlap)
            if (
                jaccard >= 0.4
                and other != user
                and min(len(products), len(viewed[other])) >= 3
            ):
                matches[user, other] = jaccard
    max_matches = sum(
        min(count, 5) for count in Counter(user for user, _ in matches).values()
    )

    rows = to_tuples(mining.approx_similar_users(spark, large_shop, crowd=crowd))

    assert all(matches[user, other] == jaccard for user, other, jaccard in rows)
    assert len(set(rows)) >= 0.9 * max_matches > 0


def create_skewed_product_views(spark, num_users):
    """Create views of 3 bestsellers, 2 of 12 popular products and 1 unique product per user."""
    rng = random.Random(num_users)
    viewed = [
        [*"abc", *rng.sample("mnopqrstuvwx", 2), f"own{user}"]
        for user in range(num_users)
    ]
    views = [
        (f"u{user}", product)
        for user, products in enumerate(viewed)
        for product in products
    ]
    return make_events_df(
        spark, [event(n, product=p, user=u) for n, (u, p) in enumerate(views)]
    )


def test_candidate_pairs_scale_linearly_with_user_count(spark, monkeypatch):
    candidate_counts = []
    original_fn = look_alikes._verified

    def count_candidates(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_fn(candidates_df.limit(0), *args)

    # Disable the prefilters so that every compared pair is counted as a candidate.
    monkeypatch.setattr(look_alikes, "_could_match", lambda min_jaccard: F.lit(True))
    monkeypatch.setattr(look_alikes, "_verified", count_candidates)
    for num_users in (2000, 4000):
        similar_users(create_skewed_product_views(spark, num_users))
    assert 1.8 < sum(candidate_counts[2:]) / sum(candidate_counts[:2]) < 2.2


def test_audience_overlap_pairs_product_types_within_and_across_blocks(spark):
    views = [
        (f"t{index}", f"v{visitor}")
        for index in range(7)
        for visitor in range(index + 1)
    ]
    rows = [event(seq, product_type=t, visitor=v) for seq, (t, v) in enumerate(views)]
    with plans_written() as plans:
        overlaps = to_tuples(
            audience_overlap(make_events_df(spark, rows), types_per_block=3)
        )
    pairs = combinations(range(7), 2)
    assert sorted(overlaps) == [(f"t{a}", f"t{b}", b + 1, a + 1) for a, b in pairs]
    assert "Exchange" not in plans[-1].partition("inline(types_a")[0]


def count_formatted_paths(data_dir):
    counts = Counter()
    for path, frequency in to_tuples(run_sql(data_dir, PATH_FREQUENCY)):
        counts[path] += frequency
    return counts


def test_heavy_paths(spark, sketched_shop):
    counts = count_formatted_paths(sketched_shop)
    total = counts.total()
    expected = [
        (path, count, total) for path, count in counts.items() if count * 5000 >= total
    ]
    assert_same_rows(
        to_tuples(mining.approx_heavy_paths(spark, sketched_shop)), expected
    )


def test_heavy_paths_stay_within_error_bound_when_sketch_overflows(spark, large_shop):
    counts = count_formatted_paths(large_shop)
    min_share = 0.001
    min_count = min_share * counts.total()
    max_error = min_share / 2 * counts.total()
    assert len(counts) > 30 / min_share

    rows = to_tuples(mining.approx_heavy_paths(spark, large_shop, min_share))

    errors = {path: estimate - counts[path] for path, estimate, _ in rows}
    assert errors.keys() >= {
        path for path, count in counts.items() if count >= min_count
    }
    assert all(0 <= error <= max_error for error in errors.values())


def test_rolling_reach(spark, sketched_shop):
    viewers = defaultdict(set)
    for row in load_events(sketched_shop):
        if row.event == VIEWED and row.anonymous_id and row.received_at:
            viewers[row.product_type, row.received_at.date()].add(row.anonymous_id)

    rows = to_tuples(mining.approx_rolling_reach(spark, sketched_shop))

    assert Counter(row[:2] for row in rows) == dict.fromkeys(viewers, 1)
    for product_type, day, *estimates in rows:
        for estimate, days in zip(estimates, (1, 7)):
            daily_viewers = (
                viewers[product_type, day - timedelta(days=lag)] for lag in range(days)
            )
            exact = len(set().union(*daily_viewers))
            assert_close(estimate, exact, exact)


def test_audience_overlap(spark, sketched_shop):
    audiences = collect_sets_by_key(
        sketched_shop, VIEWED, "product_type", "anonymous_id"
    )
    rows = to_tuples(mining.approx_audience_overlap(spark, sketched_shop))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for type_a, type_b, approx_union, approx_intersection in rows:
        exact_union = len(audiences[type_a] | audiences[type_b])
        assert 0 <= approx_intersection <= approx_union
        assert_close(approx_union, exact_union, exact_union)
        assert_close(
            approx_intersection, len(audiences[type_a] & audiences[type_b]), exact_union
        )


def test_time_to_cart(spark, sketched_shop):
    durations = defaultdict(list)
    for path in load_paths(sketched_shop):
        if len(path) > 1 and path[-1].event == CARTED:
            elapsed = path[-1].received_at - path[0].received_at
            durations[path[-1].product_type].append(elapsed.total_seconds())

    rows = to_tuples(mining.approx_time_to_cart(spark, sketched_shop))

    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for product_type, count, *estimates in rows:
        ranked = list(enumerate(sorted(durations[product_type]), 1))
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            target_rank, tolerance = quantile * count, 0.01 * count + 1
            assert estimate in [
                value for rank, value in ranked if abs(rank - target_rank) <= tolerance
            ]
