"""Evaluate models on held-out data and check for look-ahead leakage."""

from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from shoptrail.models.uplift import section_uplift
from tests.support.brute_force import area_under_curve, load_events, load_paths
from tests.support.compare import assert_same_rows
from tests.support.shops import CARTED, VIEWED, event, make_events_df, write_shop


@pytest.fixture(params=["large_shop", "odd_shop"])
def shop(request):
    """Use ``odd_shop`` for row coverage; only ``large_shop`` is big enough to evaluate accuracy."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def flooded_shop(large_shop, tmp_path_factory):
    """Skew ``large_shop``: 25% of rows duplicate one view and up to 25% more share its product."""
    rows = pq.read_table(f"{large_shop}/shop_events.parquet").to_pylist()
    duplicate_view = event(0, VIEWED, "hit", visitor="stuck", section="UserRecoPDP")
    rows[::4] = [{**duplicate_view, "seq": row["seq"]} for row in rows[::4]]
    for row in rows[1::4]:
        if row["properties"] and row["properties"]["product_id"]:
            row["properties"]["product_id"] = "hit"
    return write_shop(tmp_path_factory.mktemp("flooded_shop"), shop_events=rows)


@pytest.fixture(params=["large_shop", "flooded_shop", "odd_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)


def load_timestamped_product_events(shop):
    return [row for row in load_events(shop) if row.product_id and row.received_at]


def load_product_steps(shop):
    return [step for path in load_paths(shop) for step in path if step.product_id]


def assert_prediction_quality(rows, expected_outcomes, check_accuracy, max_bias):
    assert_same_rows([row[:2] for row in rows], expected_outcomes)
    _, labels, probabilities = zip(*rows)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if check_accuracy:
        assert area_under_curve(labels, probabilities) >= 0.6
        assert abs(fmean(probabilities) - fmean(labels)) <= max_bias


def test_uplift_recovers_known_effect_despite_audience_selection_bias(spark):
    rng, rows = np.random.default_rng(5), []
    for index in range(8000):
        is_high_intent = rng.random() < 0.5
        is_treated = rng.random() < (0.8 if is_high_intent else 0.2)
        identity = {
            "visitor": f"v{index}",
            "user": f"u{index}" if is_high_intent else None,
        }
        product = f"p{index % 40}"
        section = "UserRecoPDP" if is_treated else "Home"
        rows.append(event(2 * index, VIEWED, product, section=section, **identity))
        if rng.random() < 0.1 + 0.4 * is_high_intent + 0.1 * is_treated:
            rows.append(event(2 * index + 1, CARTED, product, **identity))

    total = section_uplift(make_events_df(spark, rows)).filter("is_total").first()

    assert total.unadjusted_per_view > 0.3
    assert total.uplift_per_view == pytest.approx(0.1, abs=0.04)
    assert abs(total.extra_carts - 0.1 * total.section_views) < 3 * total.standard_error


@pytest.mark.parametrize("effect", [0, 0.1])
@pytest.mark.parametrize("seed", range(3))
def test_uplift_adjusts_for_product_confounding_with_sparse_views(spark, seed, effect):
    rng, rows = np.random.default_rng(seed), []
    for index in range(24_000):
        product = f"p{index // 8}"
        visitor = f"v{index}"
        is_high_converting = index // 8 % 2
        is_treated = rng.random() < (0.8 if is_high_converting else 0.2)
        section = "UserRecoPDP" if is_treated else "Home"
        rows.append(event(2 * index, VIEWED, product, section=section, visitor=visitor))
        if rng.random() < 0.1 + 0.4 * is_high_converting + effect * is_treated:
            rows.append(event(2 * index + 1, CARTED, product, visitor=visitor))

    total = section_uplift(make_events_df(spark, rows)).filter("is_total").first()

    compared_views = total.section_views - total.uncompared_views
    assert total.unadjusted_per_view > effect + 0.2
    assert total.uncompared_views == pytest.approx(12_000 * 0.8**8, rel=0.2)
    assert (
        abs(total.extra_carts - effect * compared_views)
        < 3 * total.standard_error
        < 0.04 * compared_views
    )
