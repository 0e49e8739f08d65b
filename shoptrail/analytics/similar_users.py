"""Find similar users by the Jaccard similarity of their viewed products.

Prefix and positional filtering avoid an all-pairs comparison (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). With each set sorted by ascending product frequency,
two similar sets must share a product in their prefixes, so only prefix products are used as join
keys. A small bitmap of each set prunes most false positives within that join.

A large cluster of similar users would still make the join quadratic. A sorted-neighbourhood pass
therefore runs first and finds enough matches for nearly all users in such clusters. Users who need
more matches are compared exhaustively on their low-frequency products. On hot products, they are
compared with their neighbours in several MinHash orderings, which place users who share additional
products close together. This bounds the comparisons per user and product, regardless of the total
number of users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_kind
from shoptrail.operators.filters import filter_nonempty_ids
from shoptrail.operators.measures import count_before, max_before, next_rows
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.scratch import leaves_only_its_result, materialize

_BITMAP_WORDS = ("bits_0", "bits_1")
_USER = ("user_id", "size", "remaining", *_BITMAP_WORDS)

# Tolerance so that floating-point error does not filter out pairs exactly at the threshold.
_SLACK = 1e-9


@leaves_only_its_result
def similar_users(
    events: DataFrame,
    min_products: int = 3,
    min_jaccard: float = 0.4,
    count: int = 5,
    crowd: int = 256,
    orders: int = 12,
) -> DataFrame:
    """Return up to ``count`` matches per user, each with its exact ``jaccard`` similarity.

    Two users match if both viewed at least ``min_products`` products and their similarity is at
    least ``min_jaccard``. If a user has more than ``count`` matches, those returned are not
    necessarily the most similar.

    A match can be missed only if the pair's rarest shared product has more than ``crowd`` users.
    Each of the ``orders`` MinHash orderings then finds it with a probability of about 1/3.
    """
    views = filter_nonempty_ids(events, "user_id", "product_id").filter(is_kind(VIEW))
    viewed = materialize(views.select("user_id", "product_id").distinct())
    prefixes = materialize(
        _build_prefix_index(viewed, min_products, min_jaccard, orders)
    )

    candidates = _sorted_neighbour_candidates(
        prefixes, ["product_id"], [], min_jaccard, count
    )
    initial_matches = materialize(_verified(candidates, viewed, min_jaccard))
    completed_users = (
        initial_matches.groupBy("user_id").count().filter(F.col("count") >= count)
    )

    def exclude_completed_users(df: DataFrame) -> DataFrame:
        return join_skewed_lookup(df, completed_users, "user_id", how="left_anti")

    hot_products = materialize(
        prefixes.groupBy("product_id").count().filter(F.col("count") > crowd)
    )
    cold_prefixes = prefixes.join(hot_products, "product_id", "left_anti")
    hot_prefixes = (
        prefixes.join(hot_products, "product_id", "left_semi")
        .select("*", F.posexplode("signature").alias("order", "first"))
        .withColumn("second", F.get("signature", (F.col("order") + 1) % orders))
    )
    extra_candidates = _all_candidate_pairs(
        exclude_completed_users(cold_prefixes), cold_prefixes, min_jaccard
    ).unionByName(
        exclude_completed_users(
            _sorted_neighbour_candidates(
                hot_prefixes,
                ["product_id", "order"],
                ["first", "second"],
                min_jaccard,
                count,
            )
        )
    )
    matches = initial_matches.unionByName(
        _verified(extra_candidates, viewed, min_jaccard)
    ).distinct()
    similarity_order = [F.desc("jaccard"), "other_user"]
    return top_n_per_group(matches, ["user_id"], similarity_order, count).drop("rank")


def _build_prefix_index(
    viewed: DataFrame, min_products: int, min_jaccard: float, orders: int
) -> DataFrame:
    """Index each user's prefix: the products that could be the rarest one shared with a match.

    With products sorted by ascending frequency, ``remaining`` counts the current product and those
    after it. ``signature`` is a MinHash of the products after it.
    """
    bit = F.pmod(F.xxhash64("product_id"), F.lit(64 * len(_BITMAP_WORDS))).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    users = viewed.groupBy("user_id").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.when(F.floor(bit / 64) == index, mask).otherwise(0)).alias(word)
            for index, word in enumerate(_BITMAP_WORDS)
        ),
    )
    shared_products = (
        viewed.groupBy("product_id")
        .agg((-F.count("*")).alias("rarity"))
        .filter("rarity < -1")
    )
    with_rarity = materialize(join_skewed_lookup(viewed, shared_products, "product_id"))
    hashes = {
        f"hash_{n}": max_before(F.hash(F.lit(n), "product_id")) for n in range(orders)
    }
    by_frequency_desc = Timeline(
        with_rarity, ["user_id"], ["rarity", "product_id"], row_id="product_id"
    )
    ranked = by_frequency_desc.scan(with_rarity, commoner=count_before(), **hashes)
    return (
        join_skewed_lookup(
            ranked, users.filter(F.col("size") >= min_products), "user_id"
        )
        .withColumn("remaining", F.col("commoner") + 1)
        .filter(F.col("remaining") >= min_jaccard * F.col("size") - _SLACK)
        .select("product_id", *_USER, F.array(*hashes).alias("signature"))
    )


def _sorted_neighbour_candidates(
    prefixes: DataFrame,
    keys: list[str],
    leading_sort_cols: list[str],
    min_jaccard: float,
    count: int,
) -> DataFrame:
    """Pair each user with the next ``count`` users per key, sorted to group identical sets."""
    order = [*leading_sort_cols, "size", "remaining", *_BITMAP_WORDS, "user_id"]
    timeline = Timeline(prefixes, keys, order, row_id="user_id")
    symmetric_pairs = F.stack(
        F.lit(2), "user_id", "other.user_id", "other.user_id", "user_id"
    )
    return (
        timeline.scan(prefixes, others=next_rows(count, *_USER))
        .withColumn("other", F.explode("others"))
        .filter(_could_match(min_jaccard))
        .select(symmetric_pairs.alias("user_id", "other_user"))
    )


def _all_candidate_pairs(
    probe_prefixes: DataFrame, prefixes: DataFrame, min_jaccard: float
) -> DataFrame:
    other_users = prefixes.select("product_id", F.struct(*_USER).alias("other"))
    return (
        probe_prefixes.join(other_users, "product_id")
        .filter(_could_match(min_jaccard))
        .select("user_id", F.col("other.user_id").alias("other_user"))
    )


def _could_match(min_jaccard: float) -> Column:
    """Return a predicate that prunes candidate pairs using upper bounds on their overlap.

    The bounds hold at the pair's rarest shared product. Each differing bitmap bit implies a product
    that only one of the two users viewed.
    """
    combined_size = F.col("size") + F.col("other.size")
    min_overlap = combined_size * (min_jaccard / (1 + min_jaccard)) - _SLACK
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"other.{word}")))
        for word in _BITMAP_WORDS
    )
    return (
        (F.least("remaining", "other.remaining") >= min_overlap)
        & ((combined_size - hamming_distance) / 2 >= min_overlap)
        & (F.col("user_id") != F.col("other.user_id"))
    )


def _verified(
    candidates: DataFrame, viewed: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``min_jaccard``.

    Shared products are counted with joins, so no product set has to fit in a single row.
    """
    other_viewed = viewed.withColumnRenamed("user_id", "other_user").withColumn(
        "both", F.lit(1)
    )
    other_sizes = other_viewed.groupBy("other_user").agg(
        F.count("*").alias("other_size")
    )
    overlaps = (
        candidates.distinct()
        .join(viewed, "user_id")
        .join(other_viewed, ["other_user", "product_id"], "left")
        .groupBy("user_id", "other_user")
        .agg(F.count("*").alias("size"), F.count("both").alias("shared"))
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return (
        join_skewed_lookup(overlaps, other_sizes, "other_user")
        .select(
            "user_id", "other_user", (F.col("shared") / union_size).alias("jaccard")
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
