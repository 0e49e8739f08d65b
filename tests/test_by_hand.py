"""Test reports on three small shop datasets against manually calculated results.

Unlike a reference SQL implementation, these cannot share a mistaken assumption with the code.
"""

from datetime import date, timedelta

import pytest

from shoptrail.analytics.log_quality import detect_hourly_anomalies
from shoptrail.plans.catalog import QUERIES
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.shops import (
    CARTED,
    LISTED,
    ORDERED,
    START,
    VIEWED,
    event,
    make_events_df,
    write_shop,
)

MINUTES_PER_DAY = 24 * 60
SATURDAY = date(2025, 3, 8)
MONDAY = date(2025, 3, 10)
RECOMMENDATION_SECTION = "UserRecoPDP"


def at(offset_minutes):
    """Return the time ``offset_minutes`` after ``START`` in epoch microseconds, as in results."""
    return int(START.timestamp() + 60 * offset_minutes) * 10**6


@pytest.fixture(scope="module")
def browsing_shop(tmp_path_factory):
    """Write a dataset with the browsing paths of visitors a, b and c.

    Saturday: a has x, y, x, Y and b has x, y, a search, Y. Monday: c has x and, later, Y.
    Lowercase letters are views and uppercase letters are cart adds. x is a shoe and y is a bag.
    """

    def make_step(seq, visitor, letter, **kwargs):
        name = CARTED if letter.isupper() else VIEWED
        product_type = "shoe" if letter == "x" else "bag"
        return event(
            seq,
            name,
            letter.lower(),
            visitor=visitor,
            product_type=product_type,
            **kwargs,
        )

    rows = [
        *(make_step(seq, "a", letter) for seq, letter in enumerate("xyxY", 1)),
        make_step(5, "b", "x", section=RECOMMENDATION_SECTION),
        make_step(6, "b", "y"),
        event(7, "search", None, visitor="b"),
        make_step(8, "b", "Y", section=RECOMMENDATION_SECTION),
        make_step(9, "c", "x", minute=2 * MINUTES_PER_DAY),
        make_step(10, "c", "Y", minute=2 * MINUTES_PER_DAY + 40),
    ]
    revision = {"revision_id": 1, "product_id": "x", "product_type": "boot"}
    revisions = [{**revision, "valid_from": START + timedelta(minutes=5)}]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_shop(data_dir, shop_events=rows, product_revisions=revisions)


X = "[x, shoe]"
Y = "[y, bag]"
CART = "[y, bag, Cart]"
LONG = f"{X} -> {Y} -> {X} -> {CART}"
SHORT = f"{X} -> {CART}"
UNCARTED = f"{X} -> {Y}"
PARAMETERS = {"frequent_subpaths": [2], "cart_reach_probability": [3]}


@pytest.fixture(scope="module")
def buying_shop(tmp_path_factory):
    """Write a dataset: a user orders x from a list, views y signed out, and re-adds x on Monday."""
    rows = [
        event(1, LISTED, ["y", None, "x"], user="u"),
        event(2, VIEWED, "x", user="u"),
        event(3, CARTED, "x", user="u"),
        event(4, ORDERED, "x", user="u", minute=9),
        event(5, VIEWED, "y", minute=50),
        event(6, CARTED, "x", user="u", visitor="phone", minute=2 * MINUTES_PER_DAY),
    ]
    revisions = [
        {"revision_id": ord(p), "product_id": p, "product_type": "shoe"} for p in "xz"
    ]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_shop(data_dir, shop_events=rows, product_revisions=revisions)


EXPECTED_PURCHASE_RESULTS = {
    "list_position_click_through": [("Home", 1, 1, 0, 0.0), ("Home", 3, 1, 1, 1.0)],
    "order_section_attribution": [(4, "u", "x", 2, "Home", 7 * 60 * 10**6)],
    "cart_order_delay": [(0, 2, 1, 0.5)],
    "product_touches": [
        (1, 1, "u", at(1), "y", "impression"),
        (1, 3, "u", at(1), "x", "impression"),
        (2, 1, "u", at(2), "x", "view"),
        (3, 1, "u", at(3), "x", "cart"),
        (4, 1, "u", at(9), "x", "order"),
        (6, 1, "u", at(2 * MINUTES_PER_DAY), "x", "cart"),
    ],
    "product_funnel": [
        ("x", 1, 1, 2, 1, 1, 1, 1.0, 2.0, 0.5),
        ("y", 1, 0, 0, 0, 0, 0, 0.0, None, None),
    ],
    "sequential_funnel": [("x", 1, 1, 1, 1), ("y", 1, 0, 0, 0)],
    "engagement_cube": [
        (day_grouping_id + dims_grouping_id, day, *dims, *counts, 1)
        for dims_grouping_id, dims in enumerate(
            [("shoe", "Home"), ("shoe", None), (None, "Home"), (None, None)]
        )
        for day_grouping_id, day, counts in [
            (0, SATURDAY, (2, 2, 1, 1)),
            (0, MONDAY, (0, 0, 1, 0)),
            (4, None, (2, 2, 2, 1)),
        ]
    ],
    "user_engagement_profile": [
        ("u", 2, 1, 2, 1, 2, 2, at(2 * MINUTES_PER_DAY), "shoe")
    ],
    "user_top_products": [],
    "stitched_user_product_counts": [
        ("u", "x", 1, 1, 2, 1, 0),
        ("u", "y", 1, 1, 0, 0, 1),
    ],
    "cross_device_path_frequency": [
        ("[x, shoe] -> [x, shoe, Cart]", 1),
        ("[y, shoe] -> [x, shoe, Cart]", 1),
    ],
    "abandoned_carts": [
        ("u", "x", 1, at(2 * MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY), 0, True)
    ],
    "weekly_user_retention": [
        (date(2025, 3, 3), 0, 1, 1, 1.0),
        (date(2025, 3, 3), 1, 1, 0, 1.0),
    ],
    "catalog_coverage": [
        (True, "shoe", 2, 1, 1, 1, 1, 1),
        (False, None, 1, 1, 1, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_PURCHASE_RESULTS)
def test_engagement_reports(spark, buying_shop, name):
    assert_same_rows(
        to_tuples(QUERIES[name](spark, buying_shop)), EXPECTED_PURCHASE_RESULTS[name]
    )


@pytest.fixture(scope="module")
def noisy_shop(tmp_path_factory):
    """Write a dataset with 30 duplicate bot views followed by two late-arriving shopper events."""
    rows = [event(seq, visitor="robot", user="u", minute=50) for seq in range(30)]
    rows.append(event(30, VIEWED, "x", user="u", minute=49))
    rows.append(event(31, CARTED, "y", user="u", minute=0))
    return write_shop(tmp_path_factory.mktemp("shop"), shop_events=rows)


EXPECTED_NOISY_RESULTS = {
    "path_frequency_without_robots": [("[y, shoe, Cart]", 1), (X, 1)],
    "arrival_lateness": [(SATURDAY, 32, 1, 0, 0, 50 * 60 * 10**6, 1)],
    "drop_resent_events": [
        (0, "robot", at(50), VIEWED, "p1", 30),
        (30, "a", at(49), VIEWED, "x", 1),
        (31, "a", at(0), CARTED, "y", 1),
    ],
    "user_top_products": [
        ("u", 1, "y", 0, 0, 1),
        ("u", 2, "p1", 0, 30, 0),
        ("u", 3, "x", 0, 1, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_NOISY_RESULTS)
def test_reports_handle_bots_and_late_events(spark, noisy_shop, name):
    assert_same_rows(
        to_tuples(QUERIES[name](spark, noisy_shop)), EXPECTED_NOISY_RESULTS[name]
    )


def test_flags_empty_hours_only_within_log_or_requested_range(spark):
    outage_hours = range(49, 73)
    end_hour = 6 * 24 + 12
    active_hours = [hour for hour in range(1, end_hour + 1) if hour not in outage_hours]
    rows = [
        event(hour * 25 + n, minute=60 * hour)
        for hour in active_hours
        for n in range(25)
    ]

    def get_anomalous_hours(**time_range):
        anomalies = to_tuples(
            detect_hourly_anomalies(make_events_df(spark, rows), **time_range)
        )
        assert {row[1:] for row in anomalies} == {("view", 0, 25, -5)}
        return sorted(row[0] for row in anomalies)

    assert get_anomalous_hours() == [at(60 * hour) for hour in outage_hours]
    first, last = (START + timedelta(hours=hour) for hour in (72, end_hour + 1))
    assert get_anomalous_hours(first_hour=first, last_hour=last) == [
        at(60 * 72),
        at(60 * (end_hour + 1)),
    ]
