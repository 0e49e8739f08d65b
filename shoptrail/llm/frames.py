"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a ``key`` column that identifies a document even if its id is null or duplicated.

    Unlike a row number, the key is stable across recomputation and independent of row order.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), digest).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its original columns nested in a ``row`` struct."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive."""
    chunk_size = F.lit(1 << 16)  # Explode in two stages to keep the arrays small.
    return (
        df.withColumn(
            count_col, F.explode(F.sequence(count_col, F.lit(1), -chunk_size))
        )
        .withColumn(
            count_col, F.explode(F.sequence(F.lit(1), F.least(count_col, chunk_size)))
        )
        .drop(count_col)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size fits ``MAX_BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution splits skewed keys.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash and attach their ``label``.

    Labels are sampled before the join, which bounds the broadcast and avoids shuffling unsampled
    text. Null ids and labels are ignored. An id with multiple labels gets the highest, and
    documents that share an id are deduplicated to one row.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    labels_by_id = labels_by_id.agg(F.max("label").alias("label"))
    stride = max(1, labels_by_id.count() // (2 * max_examples))
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels_by_id.filter(F.pmod(id_hash, F.lit(stride)) == 0)
        .orderBy(id_hash)
        .limit(max_examples)
    )
    matched = documents.drop("label").join(F.broadcast(sampled_labels), "doc_id")
    selected_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    return matched.groupBy("doc_id").agg(selected_row).select("row.*")
