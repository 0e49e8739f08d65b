"""Propensity models for the next step in the purchase funnel.

Each model is trained as if the log ended at the cutoff, and scores the events from then on.

Every earlier event is a training example. Sample weights decay after a visitor's first
``full_weight_events`` events, so that a bot cannot dominate training. A value above the longest
visitor history gives uniform weights.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, ORDER, VIEW, is_kind
from shoptrail.functions.times import DAY, add_duration
from shoptrail.models.features import (
    HISTORY_CATEGORIES,
    HISTORY_NUMBERS,
    HUMAN_EVENTS,
    fading_weight,
    with_history,
)
from shoptrail.models.learners import learn_chance
from shoptrail.operators.enrich import carts_with_order_time
from shoptrail.operators.filters import (
    filter_browsing_events,
    filter_nonempty_ids,
    filter_timestamped,
)
from shoptrail.operators.measures import next_row
from shoptrail.sources.scratch import leaves_only_its_result, materialize

_CATEGORICAL_FEATURES = ("section", "product_type", *HISTORY_CATEGORIES)
_EXAMPLE_COLUMNS = ("seq", "received_at", *HISTORY_NUMBERS, *_CATEGORICAL_FEATURES)


@leaves_only_its_result
def cart_propensity(
    events: DataFrame, cutoff: datetime, full_weight_events: int = HUMAN_EVENTS
) -> DataFrame:
    """Predict the ``probability`` that a cart add directly follows each view from the cutoff on.

    ``carted`` holds the observed outcome.
    """
    features = with_history(
        filter_browsing_events(events), following=next_row("kind", "received_at")
    )
    carted_at = F.when(F.col("following.kind") == CART, F.col("following.received_at"))
    views = materialize(
        features.filter(is_kind(VIEW)).select(
            *_EXAMPLE_COLUMNS, carted_at.alias("carted_at")
        )
    )

    is_before_cutoff = F.col("received_at") < cutoff
    carted_before_cutoff = (F.col("carted_at") < cutoff).eqNullSafe(True)
    train_df = views.filter(is_before_cutoff).withColumn("carted", carted_before_cutoff)
    test_df = views.filter(~is_before_cutoff).withColumn(
        "carted", F.isnotnull("carted_at")
    )
    sample_weight = fading_weight(full_weight_events)
    probability = learn_chance(
        train_df, "carted", HISTORY_NUMBERS, _CATEGORICAL_FEATURES, sample_weight
    )
    return test_df.select("seq", "carted", probability.alias("probability"))


@leaves_only_its_result
def order_propensity(
    events: DataFrame,
    cutoff: datetime,
    within: timedelta = DAY,
    full_weight_events: int = HUMAN_EVENTS,
) -> DataFrame:
    """Predict the ``probability`` that each cart add from the cutoff on converts to an order.

    ``ordered`` is true if the visitor orders the product ``within`` the conversion window. Cart
    adds whose window was still open at the cutoff are excluded from training, as their labels were
    not final.
    """
    purchase_events = filter_nonempty_ids(
        with_history(filter_nonempty_ids(filter_timestamped(events), "anonymous_id")),
        "product_id",
    )
    purchase_events = purchase_events.filter(is_kind(CART, ORDER)).select(
        "anonymous_id", "product_id", "kind", *_EXAMPLE_COLUMNS
    )
    carts = carts_with_order_time(materialize(purchase_events), "anonymous_id", within)
    carts = materialize(
        carts.select(*_EXAMPLE_COLUMNS, F.isnotnull("ordered_at").alias("ordered"))
    )

    train_df = carts.filter(add_duration("received_at", within) < cutoff)
    test_df = carts.filter(F.col("received_at") >= cutoff)
    sample_weight = fading_weight(full_weight_events)
    probability = learn_chance(
        train_df, "ordered", HISTORY_NUMBERS, _CATEGORICAL_FEATURES, sample_weight
    )
    return test_df.select("seq", "ordered", probability.alias("probability"))
