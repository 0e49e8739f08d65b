"""Reports on product-to-product navigation within visitor paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, count_distinct_visitors, is_kind
from shoptrail.operators.filters import (
    filter_browsing_events,
    filter_product_browsing_events,
)
from shoptrail.operators.measures import next_row
from shoptrail.operators.paths import build_path_timeline
from shoptrail.operators.ranking import top_n_per_group, with_share
from shoptrail.operators.skew import override_shuffle_partitions
from shoptrail.operators.steps import (
    PATH_KEY,
    closing_cart,
    is_entry,
    next_step,
    numbered_steps,
    path_steps,
    steps_with_lookahead,
)
from shoptrail.sources.scratch import materialize

PATTERN_COLUMNS = ("product_1", "product_2", "product_3", "product_4")


def pattern_columns(products: Column | str) -> list[Column]:
    """Expand an array of up to four product ids into columns, padded with nulls."""
    return [
        F.get(products, index).alias(name) for index, name in enumerate(PATTERN_COLUMNS)
    ]


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct visitors and probability of each product-to-product transition.

    A transition is two adjacent steps that both have a product id; a step without one is not
    skipped over.
    """
    step_pairs = path_steps(
        filter_product_browsing_events(events), next=next_step("product_id")
    ).select(
        "anonymous_id",
        F.col("product_id").alias("from_product"),
        F.col("next.product_id").alias("to_product"),
        (F.col("next.kind") == CART).alias("to_cart"),
    )
    counts = (
        step_pairs.dropna(subset=["from_product", "to_product"])
        .groupBy("from_product", "to_product", "to_cart")
        .agg(
            F.count("*").alias("transitions"),
            count_distinct_visitors().alias("visitors"),
        )
    )
    return with_share(counts, ["from_product"], "transitions", "probability")


def frequent_subpaths(events: DataFrame, min_paths: int = 5) -> DataFrame:
    """Find sequences of two to four consecutive products found in at least ``min_paths`` paths.

    ``occurrences`` counts every match, including overlaps, and ``carted`` counts the matching
    paths that end in a cart add.
    """
    max_length = len(PATTERN_COLUMNS)
    steps = steps_with_lookahead(
        filter_product_browsing_events(events), max_length - 1, cart=closing_cart()
    )
    lookaheads = steps.select(
        *PATH_KEY,
        F.col("cart").isNotNull().alias("carted"),
        F.concat(F.array("product_id"), "ahead.product_id").alias("onward"),
    )
    lengths = F.slice(F.sequence(F.lit(2), F.lit(max_length)), 1, F.size("onward") - 1)
    counts_per_path = (
        lookaheads.withColumn("length", F.explode(lengths))
        .withColumn("products", F.slice("onward", 1, F.col("length")))
        .filter(F.forall("products", lambda product: product.isNotNull()))
        .groupBy(*PATH_KEY, "carted", "products")
        .count()
    )
    return (
        counts_per_path.groupBy(*pattern_columns("products"))
        .agg(
            F.count("*").alias("paths"),
            F.sum("count").alias("occurrences"),
            F.count_if("carted").alias("carted"),
        )
        .filter(F.col("paths") >= min_paths)
    )


def count_step_transitions(events: DataFrame) -> DataFrame:
    """Count the paths going from each product type to a view, a cart add or an exit, per depth."""
    views = numbered_steps(
        filter_browsing_events(events), is_kind(VIEW), next=next_step("product_type")
    )
    return views.groupBy(
        "depth",
        F.col("product_type").alias("from_type"),
        F.coalesce("next.kind", F.lit("exit")).alias("outcome"),
        F.col("next.product_type").alias("to_type"),
    ).agg(F.count("*").alias("paths"))


def count_path_end_reasons(events: DataFrame) -> DataFrame:
    """Count runs of views by last viewed product type and the event, if any, that ended them."""
    steps = path_steps(
        filter_browsing_events(events), following=next_row("kind", "event")
    )
    counts = (
        steps.filter(is_kind(VIEW) & ~F.col("following.kind").eqNullSafe(VIEW))
        .groupBy(
            "product_type",
            F.col("following.event").alias("next_event"),
            F.isnull("following").alias("at_end"),
        )
        .agg(F.count("*").alias("runs"))
    )
    return with_share(counts, ["product_type"], "runs", "share")


def count_entries_and_exits(events: DataFrame) -> DataFrame:
    """Count each product's views that start a path (entries), end one (exits) or both (bounces)."""
    steps = path_steps(
        filter_product_browsing_events(events),
        entry=is_entry(),
        next=next_step(),
        cart=closing_cart(),
    )
    is_first_step = F.col("entry")
    is_last_step = F.isnull("next")
    return (
        steps.filter(is_kind(VIEW) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("views"),
            F.count_if(is_first_step).alias("entries"),
            F.count_if(is_last_step).alias("exits"),
            F.count_if(is_first_step & is_last_step).alias("bounces"),
            F.count_if(is_first_step & F.col("cart").isNotNull()).alias(
                "carted_entries"
            ),
        )
        .withColumn("exit_rate", F.col("exits") / F.col("views"))
    )


def top_co_viewed_products(
    events: DataFrame, max_distance: int = 5, count: int = 10
) -> DataFrame:
    """Rank each product's co-viewed products by the runs that view both within ``max_distance``.

    Each view is paired only with a bounded lookahead, so the cost is linear in the run length.
    For large inputs the result is materialized eagerly, with shuffle partitions sized to the input.
    """
    events = filter_product_browsing_events(events)
    timeline = build_path_timeline(events)
    steps = steps_with_lookahead(events, max_distance, timeline)
    step_pairs = steps.select(
        *PATH_KEY, "product_id", F.explode("ahead").alias("other")
    )
    pair_counts = (
        step_pairs.filter(
            (F.col("other.kind") == VIEW)
            & (F.col("other.product_id") != F.col("product_id"))
        )
        .select(*PATH_KEY, *_ordered_pair("product_id", "other.product_id"))
        .distinct()
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("runs"))
    )
    both_directions = F.stack(
        F.lit(2), "product_a", "product_b", "product_b", "product_a"
    )
    directed_pairs = pair_counts.select(
        both_directions.alias("product_id", "other_product"), "runs"
    )
    ranked = top_n_per_group(
        directed_pairs, ["product_id"], [F.desc("runs"), "other_product"], count
    )
    if num_partitions := timeline.hot_keys.tasks:
        with override_shuffle_partitions(events.sparkSession, num_partitions):
            ranked = materialize(ranked)
    return ranked.select("product_id", "rank", "other_product", "runs")


def find_compared_pairs(events: DataFrame) -> DataFrame:
    """Find product pairs viewed in an A-B-A pattern, and count how often each product is carted."""
    steps = steps_with_lookahead(
        filter_product_browsing_events(events), 2, cart=closing_cart()
    )
    product = F.col("product_id")
    second = F.get("ahead", 0)
    third = F.get("ahead", 1)
    comparisons = steps.filter(
        (third.kind == VIEW)
        & (third.product_id == product)
        & (second.product_id != product)
    ).select(
        *PATH_KEY,
        *_ordered_pair(product, second.product_id),
        F.col("cart.product_id").alias("carted_product"),
    )
    return (
        comparisons.distinct()
        .groupBy("product_a", "product_b")
        .agg(
            F.count("*").alias("paths"),
            F.count_if(F.col("carted_product") == F.col("product_a")).alias("a_carted"),
            F.count_if(F.col("carted_product") == F.col("product_b")).alias("b_carted"),
        )
    )


def _ordered_pair(left: Column | str, right: Column | str) -> list[Column]:
    return [
        F.least(left, right).alias("product_a"),
        F.greatest(left, right).alias("product_b"),
    ]
