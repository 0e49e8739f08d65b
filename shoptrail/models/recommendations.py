"""Recommendations of products that a user has not interacted with yet.

A product's score is a weighted mixture of three next-product probabilities: co-occurrence with the
user's products, popularity within their product types, and overall popularity. Every product and
type the user has interacted with is a *seed*, weighted by the user's interest in it.

Each seed has a ranking of related products. For a user who has seen n products, the top
n + ``count`` entries of each ranking are enough to provide ``count`` unseen ones, so users are
never scored against the whole catalog.

These candidates far outnumber the events, so they are shuffled in pages. Each row holds a user's
preference weight (``taste``) and an array of products and probabilities (``offered``), which is
exploded only in the task that scores the user.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, ORDER, VIEW, is_kind, event_order_key
from shoptrail.operators.filters import filter_nonempty_ids
from shoptrail.operators.measures import count_before, next_rows
from shoptrail.operators.ranking import (
    with_global_row_number,
    top_n_per_group,
    with_share,
)
from shoptrail.operators.skew import (
    HotKeys,
    join_skewed_lookup,
    partitioned,
    estimate_task_count,
)
from shoptrail.operators.timeline import Timeline, scan
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# Implicit feedback weight for each event kind.
INTEREST_WEIGHTS = {VIEW: 1, CART: 3, ORDER: 5}

# Mixture weights of the three score components.
NEIGHBOUR_WEIGHT = 0.3
TYPE_WEIGHT = 0.4
POPULARITY_WEIGHT = 0.3

# Scores are summed as fixed-point integers, so that near ties rank deterministically across runs.
_FIXED_POINT_SCALE = 1e15

# Maximum number of ranked candidates packed into one row.
_PAGE_SIZE = 64


@leaves_only_its_result
def recommend(
    events: DataFrame, cutoff: datetime, count: int = 10, distance: int = 3
) -> DataFrame:
    """Recommend ``count`` unseen products per user, based on interactions before the cutoff.

    A user gets fewer only if no more products are known. Two products are neighbours if they are
    at most ``distance`` positions apart in users' sequences of first interactions.
    """
    interactions = materialize(_user_product_interest(events, cutoff, distance))
    products = materialize(
        interactions.groupBy("product_id").agg(
            F.count("*").alias("users"),
            F.mode("product_type", True).alias("product_type"),
        )
    )
    probabilities = _neighbour_probabilities(interactions).unionByName(
        _type_probabilities(products)
    )
    probabilities = materialize(probabilities)
    limits = materialize(_candidate_limits(interactions, probabilities, count))
    candidates = _candidates_from_rankings(limits, probabilities).unionByName(
        _candidates_from_popularity(interactions, products, count)
    )
    estimated_rows = (
        limits.agg(F.sum("places")).first()[0] or 0
    ) + interactions.count()
    scores = _score_unseen_products(
        candidates,
        interactions,
        estimate_task_count(events.sparkSession, estimated_rows),
    )
    sort_order = [F.desc("score"), "product_id"]
    partial_top_n = top_n_per_group(
        scores, ["user_id", "part"], sort_order, count
    ).drop("part", "rank")
    ranked = top_n_per_group(partial_top_n, ["user_id"], sort_order, count)
    return ranked.select("user_id", "rank", "product_id", "score")


def _user_product_interest(
    events: DataFrame, cutoff: datetime, distance: int
) -> DataFrame:
    """Compute ``interest`` and first-interaction position (``place``) per user and product."""
    weight = F.coalesce(
        *(F.when(is_kind(kind), value) for kind, value in INTEREST_WEIGHTS.items())
    )
    interactions = materialize(
        filter_nonempty_ids(events, "user_id", "product_id")
        .filter(is_kind(*INTEREST_WEIGHTS) & (F.col("received_at") < cutoff))
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(weight).alias("interest"),
            F.max("product_type").alias("product_type"),
            F.min(event_order_key()).alias("first"),
        )
        .select("user_id", "product_id", "interest", "product_type", "first.*")
    )
    return scan(
        interactions,
        ["user_id"],
        place=count_before(),
        ahead=next_rows(distance, "product_id"),
    )


def _neighbour_probabilities(interactions: DataFrame) -> DataFrame:
    pairs = interactions.select(
        "product_id", F.explode("ahead.product_id").alias("other")
    )
    symmetric_pairs = F.stack(F.lit(2), "product_id", "other", "other", "product_id")
    cooccurrences = (
        pairs.select(symmetric_pairs.alias("from", "to")).groupBy("from", "to").count()
    )
    # Discount each count by one user, since a single co-occurrence is mostly noise.
    probability = (
        NEIGHBOUR_WEIGHT * F.col("share") * (F.col("count") - 1) / F.col("count")
    )
    return (
        with_share(cooccurrences, ["from"], "count", "share")
        .filter(probability > 0)
        .select(
            _seed_key("from", False),
            F.col("to").alias("product_id"),
            probability.alias("chance"),
        )
    )


def _type_probabilities(products: DataFrame) -> DataFrame:
    return with_share(products, ["product_type"], "users", "share").select(
        _seed_key("product_type", True),
        "product_id",
        (TYPE_WEIGHT * F.col("share")).alias("chance"),
    )


def _seed_key(col_name: str, is_type: bool) -> Column:
    """Build the key that identifies the ranking for a product or product type."""
    return F.struct(
        F.col(col_name).alias("name"), F.lit(is_type).alias("is_type")
    ).alias("seed")


def _candidate_limits(
    interactions: DataFrame, probabilities: DataFrame, count: int
) -> DataFrame:
    """Compute the candidate limit (``places``) and weight (``taste``) per user and seed."""
    ranking_lengths = probabilities.groupBy("seed").agg(F.count("*").alias("length"))
    user_totals = interactions.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("interest").alias("total")
    )
    seeds = F.explode(
        F.array(_seed_key("product_id", False), _seed_key("product_type", True))
    )
    seed_interests = (
        interactions.select("user_id", "interest", seeds.alias("seed"))
        .filter(F.isnotnull("seed.name"))
        .groupBy("user_id", "seed")
        .agg(F.sum("interest").alias("interest"))
    )
    return join_skewed_lookup(
        join_skewed_lookup(seed_interests, user_totals, "user_id"),
        ranking_lengths,
        "seed",
    ).select(
        "user_id",
        "seed",
        F.least("length", F.col("n") + count).alias("places"),
        (F.col("interest") / F.col("total")).alias("taste"),
    )


def _candidates_from_rankings(limits: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Generate pages of top-ranked candidates for each user and seed, up to the candidate limit."""
    probabilities = probabilities.withColumn("likeliest_first", -F.col("chance"))
    timeline = Timeline(
        probabilities, ["seed"], ["likeliest_first", "product_id"], row_id="product_id"
    )
    rankings = timeline.unsliced(timeline.scan(probabilities, rank=count_before()))
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("rank", "product_id", "chance"))
    )
    pages = rankings.groupBy(
        "seed", F.floor(F.col("rank") / _PAGE_SIZE).alias("page")
    ).agg(
        F.transform(
            sorted_candidates, lambda candidate: candidate.dropFields("rank")
        ).alias("offered")
    )
    page_numbers = F.sequence(F.lit(0), F.floor((F.col("places") - 1) / _PAGE_SIZE))
    page_limit = F.least(
        F.col("places") - F.col("page") * _PAGE_SIZE, F.lit(_PAGE_SIZE)
    ).cast("int")
    page_requests = limits.withColumn("page", F.explode(page_numbers)).withColumn(
        "places", page_limit
    )
    return _join_preferences(page_requests, pages, ["seed", "page"])


def _candidates_from_popularity(
    interactions: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Generate the n + ``count`` most popular products as candidates for a user who has seen n.

    This leaves ``count`` unseen products. Each interaction row requests one rank, and the user's
    first row also requests the top ``count``.
    """
    ranked = with_global_row_number(
        products.withColumn("fewest_first", -F.col("users")),
        ["fewest_first", "product_id"],
        "rank",
    )
    last_rank = F.col("place") + 1 + count
    ranks = F.explode(
        F.sequence(F.when(F.col("place") == 0, 1).otherwise(last_rank), last_rank)
    )
    rank_requests = interactions.select(
        "user_id", ranks.alias("rank"), F.lit(POPULARITY_WEIGHT).alias("taste")
    )
    probability = F.col("users") / products.select(F.sum("users")).scalar()
    pages = ranked.select("rank", _single_candidate_page(probability))
    return _join_preferences(
        rank_requests.withColumn("places", F.lit(1)), pages, ["rank"]
    )


def _single_candidate_page(probability: Column) -> Column:
    return F.array(F.struct("product_id", probability.alias("chance"))).alias("offered")


def _join_preferences(
    preferences: DataFrame, pages: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join user preferences to candidate pages, keeping each page's first ``places`` entries."""
    truncated_page = F.slice("offered", 1, F.col("places")).alias("offered")
    return join_skewed_lookup(preferences, pages, *join_keys).select(
        "user_id", "taste", truncated_page
    )


def _score_unseen_products(
    candidates: DataFrame, interactions: DataFrame, num_tasks: int | None
) -> DataFrame:
    """Score each user's unseen products as the sum of preference weight times probability.

    Seen products are unioned in with a null probability, so one shuffle both sums the scores and
    excludes them. Hot users' candidates are salted by product, and each ``part`` is scored
    separately.
    """
    seen_products = interactions.select(
        "user_id", _single_candidate_page(F.lit(None).cast("double"))
    )
    candidates = candidates.unionByName(seen_products, allowMissingColumns=True)
    if hot_keys := HotKeys.sample(interactions, ["user_id"]):
        singleton_pages = F.transform("offered", lambda candidate: F.array(candidate))
        pages = F.when(F.isnull("parts"), F.array("offered")).otherwise(singleton_pages)
        salt = F.pmod(F.xxhash64(F.get("offered", 0).product_id), "parts")
        split_candidates = hot_keys.attach(
            candidates, parts=F.size("marks")
        ).withColumn("offered", F.explode(pages))
        candidates = partitioned(
            split_candidates.withColumn("part", salt), num_tasks, "user_id", "part"
        )
    else:
        candidates = partitioned(candidates, num_tasks, "user_id").withColumn(
            "part", F.lit(0)
        )
    scaled_score = (F.col("taste") * F.col("chance") * _FIXED_POINT_SCALE).cast("long")
    return (
        candidates.select("user_id", "part", "taste", F.inline("offered"))
        .groupBy("user_id", "part", "product_id")
        .agg(
            (F.sum(scaled_score) / _FIXED_POINT_SCALE).alias("score"),
            F.every(F.isnotnull("chance")).alias("new"),
        )
        .filter("new")
        .drop("new")
    )
