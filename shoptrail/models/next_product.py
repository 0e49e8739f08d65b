"""Next-product prediction for path steps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW
from shoptrail.operators.filters import filter_product_browsing_events
from shoptrail.operators.measures import previous_row
from shoptrail.operators.skew import HotKeys, salted_join
from shoptrail.operators.steps import next_step, path_steps
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# Absolute discount subtracted from a successor's count, since successors seen once rarely recur.
DISCOUNT = 0.75

# Weight of the global prior, in transitions, when smoothing per-product rates. It also caps each
# product's weight in the global rates, so that a bestseller cannot dominate them.
PRIOR_TRANSITIONS = 50


@leaves_only_its_result
def predict_next_products(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``actual`` and ``predicted`` next product for each transition from the cutoff on.

    A visitor stays on the product, returns to the previous one, moves to its most frequent
    successor, or moves to the most popular product overall. Each probability is estimated from the
    steps before the cutoff. The prediction is the product seen in training with the highest total
    probability.
    """
    examples = materialize(_build_examples(events, cutoff))
    train_df = examples.filter("starts_before").withColumn(
        "actual", F.when(F.col("ends_before"), F.col("actual"))
    )
    product_stats = materialize(_product_transition_stats(train_df))
    global_stats = product_stats.agg(
        _pooled_rate("stays", "transitions").alias("stay_rate"),
        _pooled_rate("returns", "could_return").alias("return_rate"),
        _most_frequent_product("product_id", F.col("arrivals")).alias("favourite"),
        F.try_divide(F.max("arrivals"), F.sum("arrivals")).alias("favourite_share"),
    ).first()

    smoothed_stays = F.col("stays") + PRIOR_TRANSITIONS * global_stats.stay_rate
    stay_prob = smoothed_stays / (F.col("transitions") + PRIOR_TRANSITIONS)
    lookups = {
        "product_id": product_stats.withColumn("stay_chance", stay_prob),
        "came_from": product_stats.select(
            F.col("product_id").alias("came_from"),
            F.lit(global_stats.return_rate).alias("return_chance"),
        ),
    }
    enriched_df = test_df = examples.filter(
        ~F.col("starts_before") & F.isnotnull("actual")
    )
    for join_key, lookup_df in lookups.items():
        enriched_df = salted_join(
            enriched_df, lookup_df, HotKeys.sample(test_df, [join_key]), "left"
        )

    move_prob = 1 - F.zeroifnull("stay_chance") - F.zeroifnull("return_chance")
    top_product_share = F.coalesce("unseen_share", F.lit(1.0)) * F.lit(
        global_stats.favourite_share
    )
    predicted = _most_likely_product(
        (F.col("product_id"), F.col("stay_chance")),
        (F.col("came_from"), F.col("return_chance")),
        (F.col("successor"), move_prob * F.col("successor_share")),
        (
            F.lit(global_stats.favourite).cast("string"),
            F.zeroifnull(move_prob * top_product_share),
        ),
    )
    return enriched_df.select("seq", "actual", predicted.alias("predicted"))


def _build_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    previous_product = previous_row("kind", "product_id").then(
        lambda previous: F.when(previous.kind == VIEW, previous.product_id)
    )
    steps = path_steps(
        filter_product_browsing_events(events),
        came_from=previous_product,
        next=next_step("product_id", "received_at"),
    )
    return steps.filter(F.isnotnull("product_id")).select(
        "seq",
        "product_id",
        "came_from",
        F.col("next.product_id").alias("actual"),
        (F.col("received_at") < cutoff).alias("starts_before"),
        (F.col("next.received_at") < cutoff).alias("ends_before"),
    )


def _product_transition_stats(train_df: DataFrame) -> DataFrame:
    """Compute outgoing transition statistics and incoming ``arrivals`` for each training product.

    Given a move to another product, ``successor_share`` is the probability of the most frequent
    ``successor``, and ``unseen_share`` is the probability of a successor not seen in training.
    """
    actual = F.col("actual")
    is_stay = actual == F.col("product_id")
    is_return = ~is_stay & actual.eqNullSafe(F.col("came_from"))
    count_conditions = {
        "transitions": actual.isNotNull(),
        "stays": is_stay,
        "could_return": actual.isNotNull() & F.isnotnull("came_from"),
        "returns": is_return,
        "moves": ~is_stay & ~is_return,
    }
    pair_counts = train_df.groupBy(
        "product_id", F.when(count_conditions["moves"], actual).alias("successor")
    ).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    smoothed_moves = F.sum("moves") + 1
    outgoing_stats = pair_counts.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        _most_frequent_product("successor", F.col("moves")).alias("successor"),
        ((F.nullifzero(F.max("moves")) - DISCOUNT) / smoothed_moves).alias(
            "successor_share"
        ),
        ((F.count("successor") * DISCOUNT + 1) / smoothed_moves).alias("unseen_share"),
    )
    incoming_counts = (
        train_df.filter(count_conditions["moves"]).groupBy("actual").count()
    )
    return outgoing_stats.join(
        incoming_counts.toDF("product_id", "arrivals"), "product_id", "left"
    ).fillna({"arrivals": 0})


def _pooled_rate(successes_col: str, trials_col: str) -> Column:
    """Aggregate a rate over all products, capping each product's weight at that of the prior."""
    damping = F.col(trials_col) + PRIOR_TRANSITIONS
    rate = F.try_divide(
        F.sum(F.col(successes_col) / damping), F.sum(F.col(trials_col) / damping)
    )
    return F.zeroifnull(rate)


def _most_frequent_product(product_col: str, count: Column) -> Column:
    """Aggregate to the product with the highest count, breaking ties by smallest id."""
    return F.min(F.struct(-count, product_col))[product_col]


def _most_likely_product(*candidates: tuple[Column, Column]) -> Column:
    """Return the product with the highest summed probability, ignoring null probabilities."""

    def sum_probabilities(product: Column) -> Column:
        return sum(
            F.zeroifnull(F.when(other == product, prob)) for other, prob in candidates
        )

    scored_candidates = (
        F.when(
            prob.isNotNull(),
            F.struct(sum_probabilities(product).alias("chance"), product.alias("id")),
        )
        for product, prob in candidates
    )
    return F.greatest(*scored_candidates).id
