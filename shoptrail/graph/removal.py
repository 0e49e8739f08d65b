"""Markov attribution of cart adds to page sections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, is_kind
from shoptrail.operators.filters import filter_browsing_events
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.operators.steps import next_step, path_steps
from shoptrail.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_iteration,
)

# Stop iterating once the remaining probability mass is at most this, i.e. rounding error.
_PROBABILITY_EPSILON = 1e-15


@leaves_only_its_result
def removal_effects(events: DataFrame) -> DataFrame:
    """Compute, per section, the fraction of cart adds lost if entering it ended the path.

    Paths define a first-order Markov chain over sections. The loss from removing a section is the
    probability of reaching it times the probability of a cart add from there. Both are derived for
    all sections at once from the expected visit counts between each pair of sections. The effects,
    and their ``share`` of the total, are null if there are no cart adds.
    """
    steps = path_steps(filter_browsing_events(events), next=next_step("section"))
    # Self-transitions only affect the length of a walk, not where it ends.
    exit_steps = steps.filter(~F.col("next.section").eqNullSafe(F.col("section")))
    transition_counts = materialize(
        exit_steps.groupBy("section", F.col("next.section").alias("target")).agg(
            F.count("*").alias("moves"), F.count_if(is_kind(CART)).alias("carts")
        )
    )
    sections = transition_counts.groupBy("section").agg(
        F.sum("moves").alias("steps"), (F.sum("carts") / F.sum("moves")).alias("direct")
    )
    transition_probs = join_skewed_lookup(
        transition_counts.dropna(), sections, "section"
    ).select("section", "target", (F.col("moves") / F.col("steps")).alias("chance"))
    total_cart_adds = transition_counts.agg(F.sum("carts")).first()[0]
    is_origin = F.col("origin") == F.col("section")
    walk_stats = (
        join_skewed_lookup(
            _expected_visits(sections, transition_probs), sections, "section"
        )
        .groupBy("origin")
        .agg(
            F.max(F.when(is_origin, F.col("steps"))).alias("steps"),
            F.max(F.when(is_origin, F.col("visits"))).alias("own_visits"),
            F.sum(F.col("visits") * F.col("direct")).alias("success"),
        )
    )

    # The fitted chain reproduces the observed counts, so a section's expected visits equal `steps`.
    reaching_paths = F.col("steps") / F.col("own_visits")
    effect = F.try_divide(
        reaching_paths * F.col("success"), F.lit(total_cart_adds or 0)
    )
    effects = walk_stats.select(
        F.col("origin").alias("section"), effect.alias("removal_effect")
    )
    total_effect = effects.select(F.sum("removal_effect")).scalar()
    return effects.withColumn("share", F.col("removal_effect") / total_effect)


def _expected_visits(sections: DataFrame, transition_probs: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` from each ``origin`` to each reachable ``section``.

    The table holds the expected visits within the first n steps and the n-step transition
    probability (``chance``). Each self-join doubles n, so even long walks need few iterations.
    """
    initial_state = sections.selectExpr(
        "section AS origin", "section", "0D AS chance", "1D AS visits"
    )
    walks = materialize(
        initial_state.union(
            transition_probs.selectExpr("section", "target", "chance", "0D")
        )
    )
    while (walks.agg(F.sum("chance")).first()[0] or 0) > _PROBABILITY_EPSILON:
        prefixes = walks.filter("chance > 0").selectExpr(
            "origin", "section AS via", "chance AS weight"
        )
        extended = prefixes.join(
            walks.withColumnRenamed("origin", "via"), "via"
        ).selectExpr(
            "origin",
            "section",
            "weight * chance AS chance",
            "weight * visits AS visits",
        )
        doubled = (
            extended.unionByName(walks.withColumn("chance", F.lit(0.0)))
            .groupBy("origin", "section")
            .agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits"))
        )
        walks = materialize_iteration(doubled, walks)
    return walks
