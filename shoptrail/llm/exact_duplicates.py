"""Exact deduplication by Grace hashing.

Records are hash-partitioned by text and spilled to files in the shared directory. Oversized buckets
are repartitioned with a different hash and spilled again, until each fits in an open-addressing
hash table. The table compares full texts, so hash collisions cannot cause false matches.

A *record* represents ``size`` identical documents and carries the one to keep. Its ``members`` are
the IDs of the records merged into it, or the document IDs at the first level. Duplicates are merged
before every spill, so a huge group is reduced by tree aggregation and never overloads one task.

When only the groups are needed, a text with a unique hash cannot have a duplicate, so its record
carries its digests instead of the text. Potential duplicates are still compared in full.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from shoptrail.llm.blocks import ROW_BYTES, to_list_array, map_blocks, run_starts
from shoptrail.llm.frames import broadcast_if_small, select_id_and_text, text_or_empty
from shoptrail.operators.sieve import BloomFilter
from shoptrail.session import shuffle_partitions
from shoptrail.sources.scratch import materialize

BUCKET_BYTES = 16 << 20
_BUCKETS_PER_PARTITION = 4
_SHA256_DIGITS = 64


def exact_duplicate_groups(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents with identical text, marking the one with the largest ID as kept.

    Null text equals empty text, and a null ID sorts below all others. Duplicate rows each count
    towards the group size and get the same result. Other columns are ignored.

    Args:
        bucket_bytes: Size limit per hash table; two records always fit. Does not affect the result.

    Returns:
        For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    group = F.struct(
        F.col("doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.substring("text", 1, _SHA256_DIGITS).alias("text_sha256"),
    ).alias("group")
    member = F.explode("members").alias("record")
    child_groups = []
    for spilled, deduplicated in reversed(
        list(_levels(_digest_texts(documents), bucket_bytes))
    ):
        level_groups = deduplicated.select(group, "members").select("group", member)
        record_groups = reduce(DataFrame.unionByName, child_groups, level_groups)
        child_groups = [
            record_groups.join(spilled[["record", "members"]], "record").select(
                "group", member
            )
        ]
    return child_groups[0].selectExpr(
        "record AS doc_id",
        "group.keep_id",
        "group.group_size",
        "record <=> group.keep_id AS kept",
        "group.text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ID and all its columns."""
    level_results = [
        deduplicated for _, deduplicated in _levels(documents, bucket_bytes)
    ]
    records = reduce(DataFrame.unionByName, level_results)
    return records.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def first_occurrence_indices(texts: list[bytes]) -> np.ndarray:
    """Return the index of each text's first occurrence, using a linear-probing hash table."""
    slots = [None] * (2 * len(texts) + 1)
    first_indices = np.empty(len(texts), np.int64)
    for index, text in enumerate(texts):
        slot = xxh3_64_intdigest(text) % len(slots)
        while slots[slot] is not None and texts[slots[slot]] != text:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _digest_texts(documents: DataFrame) -> DataFrame:
    """Replace each text with its SHA-256 and xxHash64, plus the text if it may have a duplicate.

    Texts that share a hash are kept in full, so outputs are equal if and only if the texts are.
    """
    hashed = select_id_and_text(documents).withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = hashed.groupBy("hash").count().filter(F.col("count") > 1)
    dedup_key = F.concat_ws(
        " ", F.sha2("text", 256), "hash", F.when(F.col("repeats"), F.col("text"))
    )
    return (
        BloomFilter(duplicate_hashes, "hash")
        .flagged(hashed, "repeats")
        .select("doc_id", dedup_key.alias("text"))
    )


def _levels(
    documents: DataFrame, bucket_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each level's spilled records and the deduplicated records of the buckets that fit."""
    records = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.lit(1).cast("long").alias("size"),
        F.col("doc_id").cast("long").alias("record"),
    )
    schema = (
        records.withColumn("members", F.array("record"))
        .drop("record")
        .schema.toNullable()
    )
    merged = map_blocks(records, _merge_duplicates, schema, bucket_bytes)
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    for level in count():
        spilled = materialize(merged.withColumns(_bucketing_columns(level)))
        # With too few buckets, all of them would overflow and every record would be spilled again.
        total_bytes = spilled.agg(F.sum("bytes")).first()[0] or 0
        num_buckets = max(num_buckets, 4 * total_bytes // bucket_bytes)
        spilled = spilled.withColumn("bucket", F.pmod("hash", F.lit(num_buckets))).drop(
            "hash"
        )
        oversized = materialize(
            spilled.groupBy("bucket")
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("records"))
            .filter((F.col("bytes") > bucket_bytes) & (F.col("records") > 2))
            .selectExpr(
                "bucket",
                f"ceil(least(2 * bytes / {bucket_bytes}, records / 2)) AS parts",
            )
        )
        num_splits = oversized.agg(F.sum("parts")).first()[0]
        if not num_splits:
            yield spilled, _merge_duplicates_by(spilled, schema, "bucket")
            return
        oversized = broadcast_if_small(oversized)
        yield spilled, _merge_duplicates_by(
            spilled.join(oversized, "bucket", "anti"), schema, "bucket"
        )
        # Rehashing cannot split a bucket of identical texts, so salt and pre-aggregate it first.
        salted = spilled.join(oversized, "bucket").withColumn(
            "salt", F.pmod(F.xxhash64("record"), F.col("parts"))
        )
        merged = _merge_duplicates_by(salted, schema, "bucket", "salt")
        num_buckets = 4 * num_splits


def _bucketing_columns(level: int) -> dict[str, Column]:
    payload_bytes = F.octet_length(F.col("row").cast("string")).cast("long")
    return {
        "record": F.monotonically_increasing_id(),
        "hash": F.xxhash64(F.lit(level), text_or_empty()),
        "bytes": payload_bytes + F.octet_length(text_or_empty()) + ROW_BYTES,
    }


def _merge_duplicates_by(
    records: DataFrame, schema: StructType, *keys: str
) -> DataFrame:
    def merge_bucket(bucket: pa.Table) -> pa.Table:
        (batch,) = bucket.combine_chunks().to_batches()
        return pa.Table.from_batches([_merge_duplicates(batch)])

    return records.drop("members").groupBy(*keys).applyInArrow(merge_bucket, schema)


def _merge_duplicates(records: pa.RecordBatch) -> pa.RecordBatch:
    first_indices = first_occurrence_indices(
        records["text"].fill_null("").cast(pa.large_binary()).to_pylist()
    )
    order = pc.sort_indices(
        pa.table({"first": first_indices, "doc_id": records["doc_id"]}),
        [("first", "ascending"), ("doc_id", "descending")],
    ).to_numpy()
    group_starts = run_starts(first_indices[order])
    members = to_list_array(
        records["record"].take(order), np.diff(group_starts, append=len(order))
    )
    return (
        records.select(["doc_id", "text", "row"])
        .take(order[group_starts])
        .append_column(
            "size",
            pa.array(np.add.reduceat(records["size"].to_numpy()[order], group_starts)),
        )
        .append_column("members", members)
    )
