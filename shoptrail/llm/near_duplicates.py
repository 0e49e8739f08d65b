"""Near-duplicate detection using MinHash LSH and star-shaped candidate graphs.

Each distinct text is a *node*. Nodes are compared only with their bucket's centre, so a bucket of
n nodes needs n - 1 comparisons, each on the full shingle sets.

This misses pairs that are similar to each other but not to the centre. Buckets that still span
multiple connected components are therefore resolved exactly with prefix filtering: their nodes are
re-bucketed by their rarest shingles, one of which any similar pair must share, and compared with
centres sampled from the new buckets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import minhash
from shoptrail.llm.blocks import to_list_array, map_blocks
from shoptrail.llm.components import merge_components
from shoptrail.llm.frames import (
    broadcast_if_small,
    to_keyed_rows,
    row_key,
    text_or_empty,
)
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize

# Expected number of centres per unresolved bucket on the first pass, and its growth factor per pass.
_STARS = 16

_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: Number of words per shingle. A shorter text produces one shingle.
        band_rows: Number of signature values per band.
        miss_rate: Probability that a pair at the threshold shares no bucket. Sets the band count.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of similar documents.

    A text that is null or has no words matches nothing. A group's id is null only if all its
    document ids are null. Duplicate rows get the same result, and rows that share only an id are
    evaluated independently. Other columns are ignored.

    Returns:
        For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    return _assign_groups(documents, similarity).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    duplicate_keys = materialize(
        _assign_groups(documents, similarity)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_rows = to_keyed_rows(documents)
    unique_leaders = keyed_rows.join(
        broadcast_if_small(duplicate_keys[["key"]]), "key", "anti"
    )
    duplicate_leaders = keyed_rows.join(
        broadcast_if_small(duplicate_keys.filter("leads")[["key"]]), "key", "semi"
    )
    return unique_leaders.unionByName(duplicate_leaders.dropDuplicates(["key"])).select(
        "row.*"
    )


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's smallest key as ``leader``."""
    texts = documents.select(row_key(), text_or_empty())
    sketches = materialize(_compute_sketches(texts, similarity)).withColumn(
        "digest", F.col("key.digest")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
        .select("key", "buckets", F.monotonically_increasing_id().alias("node"))
    )
    components = materialize(
        _with_root(
            nodes[["key", "node"]], _cluster_similar_nodes(nodes, texts, similarity)
        )
    )
    leaders = components.groupBy("root").agg(F.min("key").alias("leader"))
    leaders_by_digest = join_skewed_lookup(components, leaders, "root").select(
        "key.digest", "leader"
    )
    return sketches.join(leaders_by_digest, "digest", "left").select(
        "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_rows = similarity.band_rows
    n_bands = minhash.required_bands(
        similarity.percent / 100, band_rows, similarity.miss_rate
    )

    def sketch_block(block: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = minhash.hashed_shingles(
            block["text"], similarity.shingle_words
        )
        buckets = minhash.band_buckets(
            minhash.compute_signatures(shingles, sizes, n_bands * band_rows), n_bands
        )
        buckets = to_list_array(
            buckets.ravel().view(np.int64), np.full(len(sizes), n_bands)
        )
        return pa.record_batch(
            {"key": block["key"], "n_shingles": sizes, "buckets": buckets}
        )

    schema = (
        "key struct<doc_id: long, digest: binary>, n_shingles long, buckets array<long>"
    )
    return map_blocks(texts, sketch_block, schema)


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` connected to a smaller node id to the ``root`` of its component."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("n")
    )
    centres = materialize(centres.filter("n > 1").drop("n"))
    members = materialize(members.join(broadcast_if_small(centres), "bucket"))
    candidates = materialize(nodes[["key", "node"]].join(members, "node", "semi"))
    texts = texts.join(broadcast_if_small(candidates), "key")[["node", "text"]]
    texts = materialize(texts.dropDuplicates(["node"]))

    roots = merge_components(
        _confirm(members.filter("node != centre"), texts, similarity)
    )
    non_centres = materialize(_with_root(members.filter("node != centre"), roots))
    bucket_stats = non_centres.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("divided")
    )
    unresolved = join_skewed_lookup(
        non_centres, bucket_stats.filter("divided"), "bucket", how="semi"
    )[["node"]].distinct()
    texts = texts.join(broadcast_if_small(materialize(unresolved)), "node", "semi")
    return _merge_remaining_components(texts, roots, similarity)


def _confirm(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``node``-to-``centre`` edges whose exact Jaccard similarity meets the threshold."""

    def filter_similar_pairs(block: pa.RecordBatch) -> pa.RecordBatch:
        is_similar = []
        for pair in zip(block["text"].to_pylist(), block["other"].to_pylist()):
            left, right = (
                minhash.shingle_set(t.encode(), similarity.shingle_words) for t in pair
            )
            overlap = len(left & right)
            is_similar.append(
                100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)
            )
        return block.select(["node", "centre"]).filter(pa.array(is_similar))

    edges = materialize(edges[["node", "centre"]].distinct())
    centre_texts = texts.selectExpr("node AS centre", "text AS other")
    centre_texts = centre_texts.join(
        broadcast_if_small(edges[["centre"]]), "centre", "semi"
    )
    pairs = texts.join(broadcast_if_small(edges), "node").join(centre_texts, "centre")
    verified_edges = materialize(
        map_blocks(pairs, filter_similar_pairs, "node long, centre long")
    )
    return verified_edges.selectExpr("node AS source", "centre AS target")


def _hash_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = minhash.hashed_shingles(
            block["text"], similarity.shingle_words
        )
        bitmaps = minhash.parity_bitmaps(shingles, sizes, _BITMAP_WORDS)
        return pa.record_batch(
            {
                "node": block["node"],
                "size": sizes,
                "shingles": to_list_array(shingles.view(np.int64), sizes),
                "bitmap": to_list_array(bitmaps, np.full(len(sizes), _BITMAP_WORDS)),
            }
        )

    schema = "node long, size long, shingles array<long>, bitmap array<long>"
    return map_blocks(texts, shingle_block, schema)


def _prefix_filter_buckets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Assign each node to a bucket for each of its rarest shingles (prefix filtering).

    The overlap of two sets is limited to their rarest shared shingle and the more frequent ones
    after it. So in that shingle's bucket, ``reach`` is the maximum ``size`` a similar node can have.
    """
    shingles = shingle_sets.selectExpr("node", "size", "explode(shingles) AS bucket")
    shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
    return (
        join_skewed_lookup(shingles, shared_shingles, "bucket")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket")), asc=False).alias(
                "shared"
            )
        )
        .selectExpr("node", "size", "posexplode(shared.bucket) AS (commoner, bucket)")
        .filter(f"100 * (commoner + 1L) >= {percent} * size")
        .withColumn(
            "reach", F.expr(f"(commoner + 1L) * {100 + percent} DIV {percent} - size")
        )
        .drop("commoner")
    )


def _merge_remaining_components(
    texts: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare bucket members with sampled centres until no bucket can merge two components.

    Centres are removed from their buckets after each pass.
    """
    shingle_sets = materialize(_hash_shingle_sets(texts, similarity))
    percent = similarity.percent
    members = _prefix_filter_buckets(shingle_sets, percent)
    n_centres = _STARS
    hamming_distance_sql = " + ".join(
        f"bit_count(bitmap[{n}] ^ its.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    while True:
        members = _unresolved_members(materialize(_with_root(members, roots)))
        members = materialize(members.join(shingle_sets[["node", "bitmap"]], "node"))
        if members.isEmpty():
            return roots
        uniform_hash = F.pmod(F.xxhash64("node", F.lit(n_centres)), F.lit(1 << 40)) / (
            1 << 40
        )
        is_centre = uniform_hash * F.col("members") < n_centres
        centres = members.filter(is_centre).selectExpr(
            "bucket", "node AS centre", "struct(root, size, reach, bitmap) AS its"
        )
        edges = (
            members.join(centres, "bucket")
            .filter("root != its.root AND size <= its.reach AND its.size <= reach")
            .filter(
                f"{100 + percent} * ({hamming_distance_sql}) <= {100 - percent} * (size + its.size)"
            )
        )
        edges = edges.selectExpr(
            "greatest(node, centre) AS node", "least(node, centre) AS centre"
        )
        roots = merge_components(_confirm(edges, texts, similarity), known=roots)
        members = members.filter(~is_centre).drop("root", "members", "bitmap")
        n_centres *= _STARS


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Keep nodes that may still match within their bucket, adding its size as ``members``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        (F.min("root") != F.max("root")).alias("divided"),
    )
    return (
        join_skewed_lookup(members, bucket_stats.filter("divided"), "bucket")
        .filter("smallest <= reach AND size <= farthest")
        .select(*members.columns, "members")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
