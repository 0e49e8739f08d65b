"""Day-by-day backtesting of baseline recommendation rules.

A *transition* goes from a viewed product (the source) directly to a view or cart add of another
(the target). Each rule groups transitions by a key and recommends the group's most frequent targets
from earlier days. All days are evaluated in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_day
from shoptrail.operators.filters import filter_product_browsing_events
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.operators.steps import next_step, path_steps
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# The SQL expression by which each rule groups transitions.
BASELINE_RULES = {"popular": "''", "same_type": "product_type", "successor": "source"}

_RANKING_KEYS = ("rule", "key", "event_day")


@leaves_only_its_result
def backtest_rules(events: DataFrame, count: int = 10) -> DataFrame:
    """Compute recommendation metrics per ``rule`` and ``event_day``.

    ``moves`` counts all transitions, ``served`` those with recommendations, and ``hits`` those
    whose target was recommended. Each list has up to ``count`` targets, excludes the transition's
    source, and breaks ties by smallest id. ``reciprocal_rank`` is the mean reciprocal rank (MRR) of
    the target, with misses counted as 0.
    """
    rule_keys = F.stack(
        F.lit(len(BASELINE_RULES)),
        *(
            arg
            for rule in BASELINE_RULES
            for arg in (F.lit(rule), F.expr(BASELINE_RULES[rule]))
        )
    )
    transitions = materialize(_count_transitions(events)).select(
        "*", rule_keys.alias("rule", "key")
    )
    recommendations = F.slice(F.array_remove("leaders", F.col("source")), 1, count)
    rank = F.array_position("listed", F.col("target"))

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("moves") * value)

    return (
        join_skewed_lookup(
            transitions, _daily_top_targets(transitions, count + 1), *_RANKING_KEYS
        )
        .withColumn("listed", recommendations)
        .groupBy("rule", "event_day")
        .agg(
            F.sum("moves").alias("moves"),
            weighted_sum((F.size("listed") > 0).cast("int")).alias("served"),
            weighted_sum((rank > 0).cast("int")).alias("hits"),
            (
                weighted_sum(F.when(rank > 0, 1 / rank).otherwise(0)) / F.sum("moves")
            ).alias("reciprocal_rank"),
        )
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    steps = path_steps(
        filter_product_browsing_events(events),
        next=next_step("product_id", "received_at"),
    )
    return (
        steps.filter(F.col("product_id") != F.col("next.product_id"))
        .groupBy(
            utc_day("next.received_at").alias("event_day"),
            F.col("product_id").alias("source"),
            F.col("next.product_id").alias("target"),
            "product_type",
        )
        .agg(F.count("*").alias("moves"))
    )


def _daily_top_targets(transitions: DataFrame, count: int) -> DataFrame:
    """For each group and day with transitions, return the top targets as of the previous day.

    Cumulative counts only grow, so each day's top targets come from the previous top targets and
    the best of those updated that day. A group of any size thus needs only ``count`` rows per day.
    """
    cumulative_window = Window.partitionBy("rule", "key", "target").orderBy("event_day")
    running_totals = (
        transitions.groupBy(*_RANKING_KEYS, "target")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("most_first", -F.sum("moves").over(cumulative_window))
    )

    def append_daily_ranking(acc: Column, day: Column) -> Column:
        updated = day["gainers"]
        carried_over = F.filter(
            F.element_at(acc, -1),
            lambda entry: ~F.array_contains(updated["target"], entry["target"]),
        )
        return F.array_append(
            acc, F.slice(F.sort_array(F.concat(updated, carried_over)), 1, count)
        )

    initial_rankings = F.array(F.array()).cast(
        "array<array<struct<most_first: long, target: string>>>"
    )
    return (
        top_n_per_group(running_totals, _RANKING_KEYS, ["most_first", "target"], count)
        .groupBy(*_RANKING_KEYS)
        .agg(F.collect_list(F.struct("most_first", "target")).alias("gainers"))
        .groupBy("rule", "key")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_day", "gainers"))).alias("days")
        )
        .withColumn(
            "lists",
            F.slice(
                F.aggregate("days", initial_rankings, append_daily_ranking),
                1,
                F.size("days"),
            ),
        )
        .select("rule", "key", F.inline(F.arrays_zip("days", "lists")))
        .select("rule", "key", "days.event_day", F.col("lists.target").alias("leaders"))
    )
