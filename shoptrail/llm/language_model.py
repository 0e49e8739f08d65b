"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

A text is tokenised into its words followed by an end-of-text token. Every training n-gram is counted
under a 64-bit hash, its *key*, without pruning. Counts are pre-aggregated per block and shuffled by
fingerprint to shards of bounded size, each of which builds its part of the filter. By default, fewer
than one key in 1,000 has a fingerprint collision, far below the filter's own false positive rate.

Orders are interpolated as in Witten-Bell smoothing. The number of distinct words following a history
sets the lower-order weight, and is estimated from the history's count using Heaps' law.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.blocks import (
    Words,
    to_list_array,
    extend_hash,
    map_blocks,
    places,
    run_starts,
    scale,
)
from shoptrail.llm.bloom import FrequencyFilter, build_shard, fingerprints, dequantise
from shoptrail.llm.frames import select_id_and_text
from shoptrail.sources.scratch import leaves_only_its_result, materialize

_END_KEY = np.uint64(0x5EED5EED5EED5EED)
_HEAPS_FACTOR, _HEAPS_EXPONENT = 16.0, 0.75
_COUNTING_BLOCK_BYTES = 3 << 20
_BLOCKS_PER_SALT = 100_000
_SCORES = "doc_id long, n_tokens long, score double, n_known long, log_counts double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Both DataFrames are materialized in the shared directory."""

    order: int
    shards: int
    filter: DataFrame  # One row per ``shard``, with its ``bits`` and their size in ``bytes``.
    vocabulary: DataFrame  # Each token's ``key`` and exact ``count``.
    train_tokens: int
    distinct_tokens: int


class _Tokens:
    """A tokenised block, holding for each order the key of the n-gram ending at each token.

    The end token of one text also serves as the start token of the next. ``valid`` masks out
    n-grams that extend past that boundary.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words.of(texts)
        self.lengths = words.lengths + 1
        self.keys = [np.insert(words.hashes(), np.cumsum(words.lengths), _END_KEY)]
        for _ in range(1, order):
            self.keys.append(extend_hash(np.roll(self.keys[-1], 1), self.keys[0]))
        positions = places(self.lengths)
        self.valid = [
            positions >= history_length - 1 for history_length in range(order)
        ]

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def train_language_model(
    documents: DataFrame, order: int = 2, shard_text_bytes: int = 4 << 20
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens. Rows are not deduplicated.

    Args:
        shard_text_bytes: Bytes of input text per filter shard.
    """
    texts = select_id_and_text(documents)[["text"]]
    n_shards = (
        1
        + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_text_bytes
    )

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens, parts = _Tokens(block["text"], order), []
        for history_length, (keys, valid) in enumerate(zip(tokens.keys, tokens.valid)):
            keys, counts = np.unique(keys[valid], return_counts=True)
            part = _split_by_shard(
                keys, n_shards, counts=counts.astype(np.int32), keys=keys.view(np.int64)
            )
            if history_length:  # Only the unigram vocabulary needs full keys.
                null_keys = pa.nulls(len(part), part["keys"].type)
                part = part.drop_columns("keys").append_column("keys", null_keys)
            parts.append(part)
        return pa.concat_batches(parts)

    partial_counts_schema = (
        "shard long, fingerprints array<int>, counts array<int>, keys array<long>"
    )
    shards = materialize(
        map_blocks(texts, count_block, partial_counts_schema, _COUNTING_BLOCK_BYTES)
        .groupBy("shard")
        .applyInArrow(
            _build_filter_shard,
            "shard long, bits binary, key array<long>, count array<long>",
        )
        .withColumn("bytes", F.length("bits"))
    )
    vocabulary = shards.select(F.inline(F.arrays_zip("key", "count")))
    total_tokens, distinct_tokens = vocabulary.agg(F.sum("count"), F.count("*")).first()
    filter_shards = shards.select("shard", "bits", "bytes")
    return LanguageModel(
        order, n_shards, filter_shards, vocabulary, total_tokens or 0, distinct_tokens
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = 128 << 20,
    max_common_words: int = 1 << 20,
) -> DataFrame:
    """Score each row's full text with the model and with an exact add-one unigram baseline.

    A null or empty text is scored as a single end token. Null and duplicate ids are preserved, and
    other columns are ignored. A model trained on an empty corpus scores every text as 0.

    Args:
        max_filter_bytes: Maximum filter size to broadcast. A larger filter stays sharded, and
            lookups are shuffled to the shards. Both strategies produce the same scores.
        max_common_words: Maximum number of words whose exact counts are broadcast. Rarer words
            contain no hot keys and are looked up with a join.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probabilities
        ``base_score`` and ``score``.
    """
    sc = documents.sparkSession.sparkContext
    common_words, rare_words = _split_vocabulary(model.vocabulary, max_common_words)
    broadcast_words = sc.broadcast(common_words)
    order = model.order
    unigram_denominator = model.train_tokens + model.distinct_tokens + 1

    def score_block(block: pa.RecordBatch, get_levels: Callable) -> pa.RecordBatch:
        tokens = _Tokens(block["text"], order)
        words, inverse_indices = np.unique(tokens.keys[0], return_inverse=True)
        counts = _look_up(*broadcast_words.value, words)[inverse_indices]
        n_known = tokens.text_sums((counts > 0).astype(np.int64))
        rare_keys = tokens.keys[0][counts == 0].view(np.int64)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.lengths,
                "score": tokens.text_sums(
                    np.log10(
                        _token_probabilities(tokens, get_levels, unigram_denominator)
                    )
                ),
                "n_known": n_known,
                "log_counts": tokens.text_sums(np.log10(counts + 1.0)),
                "rare": to_list_array(rare_keys, tokens.lengths - n_known),
            }
        )

    texts = select_id_and_text(documents)
    if (model.filter.agg(F.sum("bytes")).first()[0] or 0) <= max_filter_bytes:
        broadcast_filter = sc.broadcast(_collect_filter(model))
        scored = map_blocks(
            texts,
            lambda block: score_block(block, broadcast_filter.value.levels),
            _SCORES,
        )
    else:
        scored = _score_with_sharded_filter(texts, model, score_block)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(rare_words, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("more"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_logs"),
        )
    )
    return scored.join(rare_word_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(more, 0) AS n_known",
        f"log_counts + coalesce(more_logs, 0) - n_tokens * log10({unigram_denominator}) AS base_score",
        "score",
    )


def _token_probabilities(
    tokens: _Tokens, get_levels: Callable, unigram_denominator: int
) -> np.ndarray:
    """Compute the interpolated probability of each token.

    An n-gram's count is capped at its prefix and suffix counts, which corrects many false positives.
    """

    def estimate_counts(keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return dequantise(get_levels(unique_keys))[inverse_indices]

    counts = estimate_counts(tokens.keys[0])
    probabilities = np.minimum((counts + 1) / unigram_denominator, 1.0)
    for keys, valid in zip(tokens.keys[1:], tokens.valid[1:]):
        history_counts = np.roll(counts, 1) * valid
        counts = np.minimum(estimate_counts(keys), np.minimum(history_counts, counts))
        weights = _HEAPS_FACTOR * np.maximum(history_counts, 1) ** _HEAPS_EXPONENT
        probabilities = (counts + weights * probabilities) / (history_counts + weights)
    return probabilities


def _split_by_shard(
    keys: np.ndarray, n_shards: int, /, **extra_cols: np.ndarray
) -> pa.RecordBatch:
    """Group the fingerprints of sorted keys, plus ``extra_cols``, into one row of lists per shard."""
    shard_ids = scale(keys, n_shards)
    starts = run_starts(shard_ids)
    lengths = np.diff(starts, append=len(keys))
    columns = {"fingerprints": fingerprints(keys), **extra_cols}
    list_columns = {
        name: to_list_array(values, lengths) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[starts], **list_columns})


def _build_filter_shard(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard, merging partial counts incrementally so hot keys use no extra memory."""
    ngrams = words = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        ngrams = _merge_counts(*ngrams, batch, "fingerprints")
        words = _merge_counts(*words, batch.drop_null(), "keys")
    yield pa.record_batch(
        {
            "shard": [shard[0].as_py()],
            "bits": [build_shard(ngrams[0].view(np.uint64), ngrams[1])],
            "key": [words[0]],
            "count": [words[1]],
        }
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, batch: pa.RecordBatch, key_column: str
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([keys, batch[key_column].flatten().to_numpy()])
    counts = np.concatenate([counts, batch["counts"].flatten().to_numpy()])
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _split_vocabulary(
    vocabulary: DataFrame, max_common_words: int
) -> tuple[tuple, DataFrame]:
    """Split the vocabulary into common and rare words.

    Returns sorted key and count arrays for up to ``max_common_words`` of the most frequent words,
    and a DataFrame of the rest.
    """
    level = F.floor(F.log2("count"))
    cutoff_level, cumulative_words = -1, 0
    for current_level, n_words in sorted(
        vocabulary.groupBy(level).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > max_common_words:
            cutoff_level = current_level
            break
    table = vocabulary.filter(level > cutoff_level).toArrow()
    return _to_sorted_arrays(table["key"], table["count"]), vocabulary.filter(
        level <= cutoff_level
    )


def _to_sorted_arrays(
    keys: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.to_numpy().view(np.uint64)
    sort_indices = np.argsort(keys)
    return keys[sort_indices], values.to_numpy()[sort_indices]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the value for each key in ``wanted``, or 0 if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


def _collect_filter(model: LanguageModel) -> FrequencyFilter:
    sizes = np.zeros(model.shards, np.int64)
    for shard, size in model.filter.select("shard", "bytes").collect():
        sizes[shard] = size
    buffer = np.empty(sizes.sum(), np.uint8)
    ends = np.cumsum(sizes)
    for shard, bits in model.filter.select("shard", "bits").toLocalIterator():
        buffer[ends[shard] - len(bits) : ends[shard]] = np.frombuffer(bits, np.uint8)
    return FrequencyFilter(buffer, sizes)


@leaves_only_its_result
def _score_with_sharded_filter(
    texts: DataFrame, model: LanguageModel, score: Callable
) -> DataFrame:
    """Score each block by shuffling its distinct keys to the filter shards to look up their levels.

    Each lookup sends a fingerprint and returns one byte, matched to its key by position in the
    block's sorted keys. Blocks are stored compressed in the meantime. Every block requests the most
    frequent keys, so requests are salted to avoid skew.
    """
    order, n_shards = model.order, model.shards

    def get_distinct_keys(block: pa.RecordBatch) -> np.ndarray:
        keys = np.sort(np.concatenate(_Tokens(block["text"], order).keys))
        return keys[run_starts(keys)]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _deserialise_blocks(batches):
            requests = _split_by_shard(get_distinct_keys(block), n_shards)
            yield requests.append_column(
                "block", pa.repeat(row["block"], len(requests))
            )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        buffer = np.frombuffer(b"".join(shard["bits"].to_pylist()), np.uint8)
        keys = pc.list_flatten(requests["fingerprints"]).to_numpy().astype(np.uint64)
        levels = FrequencyFilter(buffer, np.array([len(buffer)])).levels(keys)
        lengths = pc.list_value_length(requests["fingerprints"]).to_numpy()
        return requests.select(["block", "shard"]).append_column(
            "levels", to_list_array(levels, lengths)
        )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _deserialise_blocks(batches):
            yield score(
                block,
                partial(
                    _look_up, get_distinct_keys(block), row["levels"].values.to_numpy()
                ),
            )

    blocks = map_blocks(texts, _serialise_block, "packed binary")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_salts = 1 + blocks.count() // _BLOCKS_PER_SALT
    salted_shards = model.filter.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    responses = (
        blocks.mapInArrow(
            build_requests, "shard long, fingerprints array<int>, block long"
        )
        .withColumn("salt", F.pmod(F.hash("block"), F.lit(n_salts)))
        .groupBy("shard", "salt")
        .cogroup(salted_shards.groupBy("shard", "salt"))
        .applyInArrow(probe_shard, "block long, shard long, levels array<byte>")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "levels"))).alias("parts"))
        .selectExpr("block", "flatten(parts.levels) AS levels")
    )
    # Force a sort-merge join: responses can look small enough to broadcast, but grow with the corpus.
    return blocks.join(responses.hint("merge"), "block").mapInArrow(
        score_blocks, _SCORES
    )


def _serialise_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise a block into a single compressed value in the ``packed`` column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _deserialise_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch]]:
    """Yield each row with the block deserialised from its ``packed`` column."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row, pa.ipc.open_stream(row["packed"].as_py()).read_next_batch()
