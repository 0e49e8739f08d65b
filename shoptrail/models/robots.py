"""Bot detection from behavioural features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, IMPRESSION, ORDER, VIEW, is_kind, non_empty
from shoptrail.functions.times import VISIT_TIMEOUT, seconds_between
from shoptrail.models.features import MACHINE_SPEED_SECONDS, flag
from shoptrail.models.learners import learn_chance
from shoptrail.operators.filters import filter_nonempty_ids
from shoptrail.operators.measures import previous_row
from shoptrail.operators.paths import VISITOR_KEY
from shoptrail.operators.timeline import scan
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# Visitors whose id starts with one of these prefixes are held out of training for evaluation.
HOLDOUT_PREFIXES = ("0", "1", "2", "3")


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_robot`` label for each labelled visitor."""
    non_null_labels = labels.dropna(subset=["is_robot"])
    return non_null_labels.groupBy("anonymous_id").agg(
        F.max_by("is_robot", "label_id").alias("is_robot")
    )


@leaves_only_its_result
def score_robots(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each visitor's latest ``is_robot`` label and a ``score`` from 0 (human) to 1 (bot).

    The score depends only on the visitor's events and on labels that are not ``held_out``.
    """
    features = _feature_aggregates()
    previous = previous_row("received_at", "product_type")
    visitors = materialize(
        scan(
            filter_nonempty_ids(events, "anonymous_id"), VISITOR_KEY, previous=previous
        )
        .groupBy("anonymous_id")
        .agg(
            *(
                F.coalesce(feature, F.lit(0.0)).alias(name)
                for name, feature in features.items()
            )
        )
        .join(get_latest_labels(labels), "anonymous_id", "left")
        .withColumn(
            "held_out", F.substring("anonymous_id", 1, 1).isin(*HOLDOUT_PREFIXES)
        )
    )
    train_df = visitors.filter(F.col("is_robot").isNotNull() & ~F.col("held_out"))
    score = learn_chance(train_df, "is_robot", list(features))
    return visitors.select("anonymous_id", "is_robot", "held_out", score.alias("score"))


def _feature_aggregates() -> dict[str, Column]:
    """Build per-visitor feature aggregates for event volume, speed, regularity and event mix."""
    gap_seconds = seconds_between("previous.received_at", "received_at")
    within_visit = (gap_seconds > 0) & (gap_seconds < VISIT_TIMEOUT.total_seconds())
    log_gap = F.when(within_visit, F.log(gap_seconds))
    type_changed = (F.col("product_type") != F.col("previous.product_type")).cast(
        "double"
    )
    return {
        "log_events": F.log(F.count("*")),
        "log_visits": F.log1p(F.count_if(gap_seconds >= VISIT_TIMEOUT.total_seconds())),
        "has_pauses": F.max(flag(within_visit)),
        "mean_log_pause": F.avg(log_gap),
        "pause_spread": F.stddev_pop(log_gap),
        "machine_speed_share": F.avg(
            F.when(within_visit, flag(gap_seconds < MACHINE_SPEED_SECONDS))
        ),
        "type_change_share": F.avg(type_changed),
        "signed_in_share": F.avg(flag(non_empty("user_id"))),
        "sectionless_share": F.avg(flag(F.isnull("section"))),
        **{
            f"{kind}_share": F.avg(flag(is_kind(kind)))
            for kind in (IMPRESSION, VIEW, CART, ORDER)
        },
    }
