"""Uplift estimation: the incremental cart adds caused by a page section."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, RECOMMENDATION_SECTION, VIEW, is_kind
from shoptrail.models.features import (
    HISTORY_CATEGORIES,
    HISTORY_NUMBERS,
    flag,
    with_history,
)
from shoptrail.models.learners import learn_chance
from shoptrail.operators.filters import filter_browsing_events
from shoptrail.operators.measures import next_row
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import leaves_only_its_result, materialize

_CATEGORICAL_FEATURES = ("product_type", *HISTORY_CATEGORIES)
_PRODUCT_COLUMNS = ("product_id", "product_type")


@leaves_only_its_result
def section_uplift(
    events: DataFrame, section: str = RECOMMENDATION_SECTION
) -> DataFrame:
    """Estimate the section's effect on cart adds, per product type and overall (``is_total``).

    The outcome of a view is whether a cart add comes next. A baseline model, trained on views
    outside the section, predicts it from the visitor's history. Residuals inside and outside the
    section are then compared per product, which controls for a product's appeal even if it has only
    two views. Like any observational estimate, it cannot adjust for unobserved confounders.

    ``uncompared_views`` counts the section's views of products that were never viewed elsewhere.
    For its remaining views, ``expected_carts`` is the counterfactual number of cart adds outside
    the section, and ``extra_carts`` is the increment over that. ``standard_error`` is clustered by
    visitor.
    """
    views = _build_view_features(events, section)
    in_section = F.col("inside")
    product_odds = views.groupBy(*_PRODUCT_COLUMNS).agg(
        F.try_divide(F.count_if(in_section), F.count_if(~in_section)).alias("odds")
    )
    baseline_prob = learn_chance(
        views.filter(~in_section), "carted", HISTORY_NUMBERS, _CATEGORICAL_FEATURES
    )
    scored_views = join_skewed_lookup(
        views.withColumn("elsewhere", baseline_prob), product_odds, *_PRODUCT_COLUMNS
    )

    is_comparable = in_section & F.isnotnull("odds")
    weight = F.when(is_comparable, 1.0).otherwise(-F.col("odds"))
    residual = flag(F.col("carted")) - F.col("elsewhere")
    visitor_stats = scored_views.groupingSets(
        [["anonymous_id", "product_type"], ["anonymous_id"]],
        "anonymous_id",
        "product_type",
    ).agg(
        (F.grouping("product_type") == 1).alias("is_total"),
        F.count_if(in_section).alias("views"),
        F.count_if(in_section & F.col("carted")).alias("carts"),
        F.count_if(~in_section).alias("other_views"),
        F.count_if(~in_section & F.col("carted")).alias("other_carts"),
        F.count_if(is_comparable).alias("compared_views"),
        F.count_if(is_comparable & F.col("carted")).alias("compared_carts"),
        F.sum(weight * residual).alias("extra"),
    )
    return (
        visitor_stats.groupBy("is_total", "product_type")
        .agg(*_uplift_aggregates())
        .filter(F.col("section_views") > 0)
    )


def _build_view_features(events: DataFrame, section: str) -> DataFrame:
    views = with_history(
        filter_browsing_events(events), following=next_row("kind")
    ).filter(is_kind(VIEW))
    return materialize(
        views.select(
            "anonymous_id",
            "product_id",
            *HISTORY_NUMBERS,
            *_CATEGORICAL_FEATURES,
            (F.col("section") == section).alias("inside"),
            F.col("following.kind").eqNullSafe(CART).alias("carted"),
        )
    )


def _uplift_aggregates() -> list[Column]:
    views = F.col("compared_views").cast("double")
    extra = F.col("extra")
    extra_carts = F.when(F.sum(views) > 0, F.sum(extra))
    uplift = F.try_divide(extra_carts, F.sum(views))
    # Expanded form of sum((extra - uplift * views) ** 2) over visitors.
    sum_of_squares = (
        F.sum(extra**2)
        - 2 * uplift * F.sum(extra * views)
        + uplift**2 * F.sum(views**2)
    )
    unadjusted_uplift = F.try_divide(F.sum("carts"), F.sum("views")) - F.try_divide(
        F.sum("other_carts"), F.sum("other_views")
    )
    return [
        F.sum("views").alias("section_views"),
        F.sum("carts").alias("section_carts"),
        (F.sum("views") - F.sum("compared_views")).alias("uncompared_views"),
        (F.sum("compared_carts") - extra_carts).alias("expected_carts"),
        extra_carts.alias("extra_carts"),
        F.sqrt(F.abs(sum_of_squares)).alias("standard_error"),
        uplift.alias("uplift_per_view"),
        unadjusted_uplift.alias("unadjusted_per_view"),
    ]
