"""Quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and the interaction between two features is
the dot product of their vectors (Rendle, 2010). The model can therefore learn that a small
vocabulary is fine in a short text but bad in a long one. The pairwise interactions add up to half
of (the square of the sum minus the sum of the squares), so scoring time is linear in the number of
features in a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from shoptrail.llm.blocks import Words, map_blocks, scale
from shoptrail.llm.frames import select_id_and_text, labelled_sample, text_or_empty
from shoptrail.llm.learning import SparseRows, collect_examples, minimise, sigmoid

# Byte classes. The fraction of a text's bytes in each class is a feature.
_BYTE_KINDS = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)

# Feature vector layout: text statistics, hashed metadata, hashed words.
_STATISTICS = len(_BYTE_KINDS) + 7
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 13
_FEATURES = _STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS

_BATCH_ROWS = 128
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine.

    Its size depends only on the rank, so it is serialised with the task closure.
    """

    metadata: tuple[str, ...]
    centres: np.ndarray
    spreads: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardise(self, features: SparseRows) -> SparseRows:
        values = (features.values - self.centres[features.columns]) / self.spreads[
            features.columns
        ]
        return replace(features, values=np.clip(values, -6, 6))

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its weighted feature sum for each latent factor."""
        factor_sums = np.array(
            [
                features.row_sums(factor[features.columns] * features.values)
                for factor in self.factors
            ]
        )
        sum_of_squares = features.row_sums(
            (self.factors**2).sum(axis=0)[features.columns] * features.values**2
        )
        linear = features.row_sums(self.weights[features.columns] * features.values)
        return (
            self.bias + linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )

    def gradients(self, features: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return bias, weight and factor gradients of the mean logistic loss with weight decay."""
        margins, factor_sums = self.margins(features)
        errors = (sigmoid(margins) - labels) / len(labels)
        weighted_errors = errors[features.rows] * features.values
        interaction_grads = [
            np.bincount(
                features.columns, weighted_errors * sums[features.rows], _FEATURES
            )
            for sums in factor_sums
        ]
        self_interaction = np.bincount(
            features.columns, weighted_errors * features.values, _FEATURES
        )
        return [
            errors.sum(keepdims=True),
            np.bincount(features.columns, weighted_errors, _FEATURES)
            + _WEIGHT_DECAY * self.weights,
            np.array(interaction_grads)
            + (10 * _WEIGHT_DECAY - self_interaction) * self.factors,
        ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 10_000,
    steps: int = 600,
) -> QualityModel:
    """Train the factorisation machine. With no training examples, it scores every text 0.5.

    Args:
        labels: ``doc_id`` and ``label``, 1 for high quality and 0 for low. Nulls are ignored.
        metadata: Additional feature columns. Numeric values are bucketed by order of magnitude;
            all other values, including null, are treated as categorical.
        max_examples: Maximum number of training documents. Their features are held in memory.
    """
    inputs = select_id_and_text(documents, _hashed_metadata(documents, metadata))
    features, targets = collect_examples(
        labelled_sample(inputs, labels, max_examples), _extract_features
    )
    rng = np.random.default_rng(0)
    model = QualityModel(
        metadata=tuple(metadata),
        centres=np.zeros(_FEATURES),
        spreads=np.ones(_FEATURES),
        bias=np.zeros(1),
        weights=np.zeros(_FEATURES),
        factors=np.zeros((rank, _FEATURES)),
    )
    if not len(targets):
        return model
    statistics = features.values[features.columns < _STATISTICS].reshape(
        -1, _STATISTICS
    )
    model.centres[:_STATISTICS] = statistics.mean(axis=0)
    model.spreads[:_STATISTICS] = statistics.std(axis=0) + 0.02
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        return model.gradients(
            model.standardise(features.take(batch_indices)), targets[batch_indices] > 0
        )

    minimise(
        [model.bias, model.weights, model.factors], compute_gradients, steps, rate=0.03
    )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (probability of high quality), without a shuffle.

    A null text is scored as an empty string, using its statistics and metadata. Ids do not affect
    the score, so null and duplicate ids pass through. The only other columns read are the text and
    the model's metadata columns.
    """
    return _with_score(documents, model, F.col("doc_id").cast("long"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    packed_row = (
        F.struct("*").withField("text", F.when(F.isnotnull("text"), "")).alias("row")
    )
    high_quality = _with_score(documents, model, packed_row, text_or_empty()).filter(
        F.col("score") >= min_score
    )
    restored_row = F.col("row").withField("text", F.concat("row.text", "text"))
    return high_quality.select(restored_row.alias("row")).select("row.*")


def _with_score(
    documents: DataFrame, model: QualityModel, *passthrough_cols: Column
) -> DataFrame:
    schema = documents.select(*passthrough_cols).schema

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        margins, _ = model.margins(model.standardise(_extract_features(block)))
        return block.select(schema.names).append_column(
            "score", pa.array(sigmoid(margins))
        )

    text_cols = [] if "text" in schema.names else [text_or_empty()]
    inputs = documents.select(
        *passthrough_cols, *text_cols, _hashed_metadata(documents, model.metadata)
    )
    return map_blocks(
        inputs, score_block, StructType([*schema, StructField("score", DoubleType())])
    )


def _hashed_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log1p(F.abs(value.cast("double"))))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_BUCKETS))

    return (
        F.array(*map(hash_to_bucket, column_names))
        .cast("array<long>")
        .alias("metadata")
    )


def _extract_features(block: pa.RecordBatch) -> SparseRows:
    words = Words.of(block["text"])
    buckets = _FEATURES - _WORD_BUCKETS + scale(words.hashes(), _WORD_BUCKETS)
    counts = SparseRows.counting(words.rows, buckets, len(block))
    metadata = block["metadata"].flatten().to_numpy().reshape(len(block), -1)
    return (
        replace(counts, values=np.sqrt(counts.values / words.lengths[counts.rows]))
        .prepend(_STATISTICS + metadata, np.ones(metadata.shape))
        .prepend(np.arange(_STATISTICS), _text_statistics(block["text"], words))
    )


def _text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute byte, word and line statistics, smoothed because they are noisy in short texts."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            for data in text_bytes
        ]
    )
    n_bytes = byte_counts.sum(axis=1) + 30
    n_words = words.lengths + 5

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, values, len(texts)) / n_words

    word_counts = SparseRows.counting(words.rows, words.ids, len(texts))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    repeats_previous_word = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    lines_per_text = [data.splitlines() for data in text_bytes]
    return np.column_stack(
        [
            *(byte_counts[:, list(kind)].sum(axis=1) / n_bytes for kind in _BYTE_KINDS),
            np.log(n_words),
            np.log1p(mean_per_word(word_lengths)),
            mean_per_word(word_lengths <= 3),
            mean_per_word(repeats_previous_word),
            (words.lengths - word_counts.lengths) / n_words,
            np.sqrt(
                word_counts.row_sums(word_counts.values * (word_counts.values - 1.0))
            )
            / n_words,
            [
                (len(lines) - len(set(lines))) / (len(lines) + 1)
                for lines in lines_per_text
            ],
        ]
    )
