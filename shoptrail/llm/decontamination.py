"""Benchmark decontamination using a size-partitioned MinHash containment search.

A document *contains* a benchmark item if it has a given fraction of the item's word shingles. Their
Jaccard similarity can still be near zero, so the search is asymmetric: the item's bottom-k MinHash
signature is matched against the document's shingle hashes.

Items are partitioned by size, in powers of two. In each partition, k is one more than the number of
shingles a containing document may lack, so there are no false negatives. A document probes only
with hashes within the bounds of the partitions it is long enough to match. Candidates are then
verified against the actual shingles. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    broadcast_if_small,
    to_keyed_rows,
    row_key,
    text_or_empty,
)
from shoptrail.operators.once import with_pushdown_barrier
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
) -> DataFrame:
    """Flag whether each row contains a benchmark item.

    See :func:`find_benchmark_matches` for arguments and edge cases.

    Returns:
        ``doc_id``, ``contaminated``, the match count ``n_items``, and the ``item_id`` and
        ``containment`` of the best match (null and 0 for clean rows). Ties use the smallest ID.
    """
    matches = materialize(
        find_benchmark_matches(documents, benchmark, percent, shingle_words)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias(
                "item_id"
            ),
            F.max("containment").alias("containment"),
        )
    )
    flagged = documents.select(row_key()).join(
        broadcast_if_small(matches), "key", "left"
    )
    return flagged.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    matches = find_benchmark_matches(documents, benchmark, percent, shingle_words)
    matches = materialize(matches[["key"]].distinct())
    return (
        to_keyed_rows(documents)
        .join(broadcast_if_small(matches), "key", "anti")
        .select("row.*")
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
) -> DataFrame:
    """Find document-item pairs where the document has at least ``percent`` of the item's shingles.

    Text is lowercased and split on whitespace. An item shorter than ``shingle_words`` words forms a
    single shingle and matches any document that has those words consecutively. Null and empty
    texts never match. Duplicate rows count once, and null IDs are treated like any other ID.

    Args:
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.

    Returns:
        The document's ``key``, ``item_id`` and ``containment`` (the fraction of shingles matched).
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("hash")).alias("item")
    item_shingles = materialize(
        _explode_shingles(benchmark.select(item_key, text_or_empty()), [shingle_words])
        .drop("length")
        .distinct()
    )
    widths = item_shingles.select(F.size(F.split("shingle", " "))).distinct().collect()
    widths = sorted(width for (width,) in widths) or [shingle_words]
    signatures = materialize(_build_signatures(item_shingles, percent))
    texts = documents.select(row_key(), text_or_empty())
    candidates = materialize(
        _explode_shingles(texts, widths)
        .filter(_matches_any_partition(signatures))
        .join(broadcast_if_small(signatures), "hash")
        .filter(F.col("length") >= F.col("needed"))
        .select("key", "item", "size", "needed")
        .distinct()
    )
    candidate_texts = texts.join(broadcast_if_small(candidates[["key"]]), "key", "semi")
    candidate_shingles = _explode_shingles(candidate_texts, widths).join(
        broadcast_if_small(item_shingles[["hash"]]), "hash", "semi"
    )
    return (
        candidates.join(broadcast_if_small(item_shingles), "item")
        .join(candidate_shingles[["key", "shingle"]], ["key", "shingle"], "semi")
        .groupBy("key", "item", "size", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr("key", "item.item_id", "count / size AS containment")
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Emit one row per ``shingle`` and width, with its ``hash`` and the text's shingle count.

    The count is in ``length``. Null tokens are skipped, so the same words produce the same shingle
    and hash at any width.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    width = F.col("width")
    tokens = [
        F.when(width > offset, F.get("words", F.col("start") + offset))
        for offset in range(max(widths))
    ]
    return (
        with_pushdown_barrier(texts, "words", words)
        .filter(F.size("words") > 0)
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("length", F.greatest(F.size("words") - width + 1, F.lit(1)))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumns(
            {"hash": F.xxhash64(*tokens), "shingle": F.concat_ws(" ", *tokens)}
        )
        .drop("text", "words", "width", "start")
    )


def _build_signatures(item_shingles: DataFrame, percent: int) -> DataFrame:
    """Return one row per ``hash`` in each item's signature, with the match threshold ``needed``.

    Shingles shared by several items rank last. Otherwise, boilerplate such as "which of the
    following is" would make every item using it a candidate for every document with that phrase.
    """
    hash_counts = item_shingles.groupBy("hash").agg(F.count("*").alias("items"))
    signature_length = F.expr(
        f"shiftleft(1L, partition) * {100 - percent} DIV 100 + 1"
    ).cast("int")
    return (
        join_skewed_lookup(item_shingles, hash_counts, "hash")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("items", "hash"))).alias("ranked"))
        .withColumn("size", F.size("ranked").cast("long"))
        .withColumn("partition", F.ceil(F.log2("size")).cast("int"))
        .withColumn("needed", F.expr(f"(size * {percent} + 99) DIV 100"))
        .withColumn("hash", F.explode(F.slice("ranked.hash", 1, signature_length)))
        .drop("ranked")
    )


def _matches_any_partition(signatures: DataFrame) -> Column:
    """Build a predicate for document hashes that could match any of the (at most 32) partitions."""
    bounds = (
        signatures.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hash_threshold = F.lit(None).cast("long")
    for _, min_shingles, max_hash in sorted(bounds, key=lambda bound: bound[2]):
        hash_threshold = F.when(
            F.col("length") >= min_shingles, F.lit(max_hash)
        ).otherwise(hash_threshold)
    return F.col("hash") <= hash_threshold
