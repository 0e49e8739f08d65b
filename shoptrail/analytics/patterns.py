"""Frequent pattern mining over paths and orders.

Both jobs use PrefixSpan, which extends only frequent patterns and partitions the work by prefix.
It never enumerates the combinations within a path or basket. It does require each sequence in a
single row, so both jobs bound the length of those rows while keeping the results exact.
"""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.navigation import PATTERN_COLUMNS, pattern_columns
from shoptrail.functions.events import ORDER, is_kind
from shoptrail.operators.filters import (
    filter_product_browsing_events,
    filter_nonempty_ids,
)
from shoptrail.operators.measures import first_after
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.operators.steps import PATH_KEY, numbered_steps
from shoptrail.operators.timeline import Timeline
from shoptrail.session import shuffle_partitions
from shoptrail.sources.scratch import leaves_only_its_result, materialize

# A projected database with more items than this is processed across the cluster, not in one task.
_ITEMS_PER_TASK = 4_000_000

_SET_SIZE = 3

# Maximum share of a pattern's count that can come from long paths or baskets excluded from mining.
_LONG_SHARE = 0.25


@leaves_only_its_result
def sequential_patterns(
    events: DataFrame, min_paths: int = 5, min_support: float = 0.0002
) -> DataFrame:
    """Mine frequent sequences of two to four products from paths, allowing gaps.

    A pattern must occur in at least ``min_paths`` paths and a ``min_support`` fraction of all paths.

    The few very long paths, such as a crawler's, are never collected into arrays. The rest are mined
    with the threshold reduced by the number of long paths, and each candidate is then matched
    against the long paths.
    """
    steps = materialize(
        numbered_steps(filter_product_browsing_events(events)).select(
            F.struct(*PATH_KEY).alias("path"), "depth", "product_id"
        )
    )
    path_count, step_count = steps.agg(
        F.count_if(F.col("depth") == 1), F.count("*")
    ).first()
    min_count = _min_support_count(min_paths, min_support, path_count)
    long_paths = steps.filter(
        F.col("depth") == ceil(step_count / min_count / _LONG_SHARE)
    )
    long_count = long_paths.count()

    short_steps = product_steps = steps.dropna(subset=["product_id"])
    if long_count:
        long_paths = materialize(long_paths.select("path"))
        short_steps = product_steps.join(long_paths, "path", "left_anti")
    sorted_steps = F.sort_array(F.collect_list(F.struct("depth", "product_id")))
    sequences = short_steps.groupBy("path").agg(
        sorted_steps["product_id"].alias("items")
    )
    has_multiple_items = F.size("items") > 1
    patterns = frequent_subsequences(
        sequences.filter(has_multiple_items),
        min_count - long_count,
        len(PATTERN_COLUMNS),
    ).filter(has_multiple_items)
    if long_count:
        long_steps = materialize(product_steps.join(long_paths, "path", "left_semi"))
        patterns = _add_sequence_support(materialize(patterns), long_steps)

    return patterns.filter(F.col("count") >= min_count).select(
        *pattern_columns("items"),
        F.col("count").alias("paths"),
        (F.col("count") / path_count).alias("support"),
    )


@leaves_only_its_result
def association_rules(
    events: DataFrame,
    min_users: int = 2,
    min_support: float = 0.0001,
    long_basket: int = 1000,
) -> DataFrame:
    """Mine association rules with one or two antecedent products from users' orders.

    A user's basket is every product they ever ordered. An itemset must occur in at least
    ``min_users`` baskets and a ``min_support`` fraction of all baskets. The subsets of a basket are
    the subsequences of its sorted products; FP-growth would find them too, but cannot limit
    itemsets to three items.

    The longest baskets, such as a bot's, are never collected into arrays: those with more than
    ``long_basket`` frequent products, capped at a quarter of the minimum support count. The rest
    are mined with the threshold reduced by the number excluded, and each candidate is then matched
    against the long baskets, so the result does not depend on ``long_basket``.
    """
    orders = filter_nonempty_ids(events, "user_id", "product_id").filter(is_kind(ORDER))
    purchases = materialize(orders.select("user_id", "product_id").distinct())
    basket_count = purchases.select("user_id").distinct().count()
    min_count = _min_support_count(min_users, min_support, basket_count)

    # Dropping infrequent products bounds basket size at the mean size divided by `min_support`.
    frequent_products = (
        purchases.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    short_basket_items = basket_items = materialize(
        join_skewed_lookup(purchases, frequent_products, "product_id", how="left_semi")
    )
    basket_sizes = (
        basket_items.groupBy("user_id").count().filter(F.col("count") > long_basket)
    )
    longest_baskets = basket_sizes.orderBy(F.desc("count"), "user_id").limit(
        int(min_count * _LONG_SHARE)
    )
    long_count = longest_baskets.count()
    if long_count:
        longest_baskets = materialize(longest_baskets.select("user_id"))
        short_basket_items = basket_items.join(longest_baskets, "user_id", "left_anti")
    sorted_products = F.sort_array(F.collect_list("product_id"))
    baskets = short_basket_items.groupBy("user_id").agg(sorted_products.alias("items"))
    itemsets = materialize(
        frequent_subsequences(baskets, min_count - long_count, _SET_SIZE)
    )
    if long_count:
        long_basket_items = materialize(
            basket_items.join(longest_baskets, "user_id", "left_semi")
        )
        itemsets = materialize(
            _add_itemset_support(itemsets, long_basket_items).filter(
                F.col("count") >= min_count
            )
        )

    rules = (
        itemsets.filter(F.size("items") > 1)
        .select(
            "items",
            F.explode("items").alias("then_product"),
            F.col("count").alias("users"),
        )
        .withColumn("premise", F.array_except("items", F.array("then_product")))
        .join(itemsets.toDF("premise", "premise_users"), "premise")
    )
    confidence = F.col("users") / F.col("premise_users")
    return join_skewed_lookup(
        rules, frequent_products.toDF("then_product", "then_users"), "then_product"
    ).select(
        F.get("premise", 0).alias("if_product"),
        F.get("premise", 1).alias("and_product"),
        "then_product",
        "users",
        confidence.alias("confidence"),
        (confidence / (F.col("then_users") / basket_count)).alias("lift"),
    )


def frequent_subsequences(
    sequences: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Return the subsequences that occur in at least ``min_count`` of the ``items`` arrays."""
    input_sequences = sequences.select(
        F.transform("items", lambda item: F.array(item)).alias("sequence")
    )
    input_sequences = materialize(input_sequences)
    total = input_sequences.count()
    if total < min_count:
        return sequences.select("items", F.lit(0).cast("long").alias("count")).limit(0)
    prefix_span = PrefixSpan(
        # PrefixSpan converts the fraction back to a count; subtracting 0.5 avoids rounding errors.
        minSupport=(min_count - 0.5) / total,
        maxPatternLength=max_length,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    repartitioned = input_sequences.repartition(
        shuffle_partitions(input_sequences.sparkSession)
    )
    return prefix_span.findFrequentSequentialPatterns(repartitioned).select(
        F.flatten("sequence").alias("items"), F.col("freq").alias("count")
    )


def _add_sequence_support(patterns: DataFrame, steps: DataFrame) -> DataFrame:
    """Increment each pattern's ``count`` by the number of paths in ``steps`` that contain it.

    A probe starts at a path's first step with the pattern's first product, then uses an as-of
    lookup to advance to the next occurrence of each remaining product.
    """
    keys = ["path", "product_id"]
    steps = steps.withColumn("is_probe", F.lit(False))
    timeline = Timeline(steps, keys, ["depth", "is_probe"], row_id="depth")
    next_depth = first_after(F.when(~F.col("is_probe"), F.col("depth")))

    first_occurrences = steps.groupBy(*keys).agg(F.min("depth").alias("depth"))
    probes = patterns.join(first_occurrences, F.col("items")[0] == F.col("product_id"))
    for prefix_length in range(1, len(PATTERN_COLUMNS)):
        next_product = F.get("items", prefix_length).alias("product_id")
        active_probes = probes.filter(F.size("items") > prefix_length).select(
            "items", "path", "depth", next_product, F.lit(True).alias("is_probe")
        )
        merged = steps.unionByName(active_probes, allowMissingColumns=True)
        scanned = timeline.scan(merged, found=next_depth)
        probes = materialize(
            scanned.filter(F.col("is_probe") & F.isnotnull("found")).select(
                "items", "path", F.col("found").alias("depth")
            )
        )
        full_matches = probes.filter(F.size("items") == prefix_length + 1)
        patterns = patterns.unionByName(
            full_matches.select("items", F.lit(1).alias("count"))
        )
    return patterns.groupBy("items").agg(F.sum("count").alias("count"))


def _add_itemset_support(itemsets: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Increment each itemset's ``count`` by the users in ``basket_items`` with all its ``items``."""
    matches = itemsets.select("items", F.get("items", 0).alias("product_id"))
    matches = matches.join(basket_items, "product_id")
    for index in range(1, _SET_SIZE):
        candidates = matches.withColumn(
            "product_id", F.coalesce(F.get("items", index), "product_id")
        )
        matches = candidates.join(basket_items, ["user_id", "product_id"], "left_semi")
    partial_counts = itemsets.unionByName(
        matches.select("items", F.lit(1).alias("count"))
    )
    return partial_counts.groupBy("items").agg(F.sum("count").alias("count"))


def _min_support_count(min_count: int, min_support: float, total: int) -> int:
    return max(min_count, ceil(Fraction(str(min_support)) * total), 1)
