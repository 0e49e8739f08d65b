"""Toxicity severity scoring with cumulative-link ordinal regression.

Each text gets one score, a weighted sum of its log-scaled term counts. The probability of grade k
or higher is ``sigmoid(score - threshold[k])``. All grades share the weights and differ only in
their ordered thresholds (McCullagh, 1980), so mild examples also inform the rare severe grades.
Terms include words and their stems, so that unseen inflections of an insult are also matched.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.blocks import Words, map_blocks
from shoptrail.llm.frames import select_id_and_text, labelled_sample
from shoptrail.llm.learning import SparseRows, collect_examples, minimise, sigmoid
from shoptrail.sources.scratch import materialize

# Critical value of the likelihood-ratio test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83

# L2 penalty on each weight's deviation from its prior, relative to the summed training loss.
_RIDGE_PENALTY = 0.1

_STEM_LENGTH = 5


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: weights (text length, then one per term) and ascending thresholds."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, counts: SparseRows) -> np.ndarray:
        """Return each row's cumulative probabilities ``P(grade >= k)`` for k = 1, 2, and so on."""
        scores = counts.row_sums(self.weights[counts.columns] * np.log1p(counts.values))
        return sigmoid(scores[:, None] - self.thresholds)


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    split_into: int | None = None,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> SeverityModel:
    """Train the severity model. With no toxic examples, it assigns grade 0 to every text.

    Args:
        labels: ``doc_id`` and ``label``, a grade starting at 0 (non-toxic). Nulls are ignored.
        split_into: Number of toxic grades to derive from binary labels. Toxic examples are ranked
            by a toxicity score from an initial fit and split into this many quantile bins.
        max_examples: Maximum number of training documents. Their features are held in memory.
        max_terms: Maximum vocabulary size. The terms most associated with toxic examples are kept.
    """
    sample = labelled_sample(select_id_and_text(documents), labels, max_examples)
    sample = materialize(sample.withColumn("text", _normalised_text()))
    terms = _select_toxic_terms(sample, max_terms)
    counts, grades = collect_examples(sample, partial(_term_counts, list(terms)))
    grades = np.maximum(grades, 0)
    model = fit_ordinal(terms, counts, grades)
    if split_into and grades.any():
        toxic_weights = np.maximum(model.weights[counts.columns], 0) * (
            counts.columns > 0
        )
        scores = counts.row_sums(toxic_weights * counts.values)
        bin_edges = np.quantile(
            scores[grades > 0], np.arange(1, split_into) / split_into
        )
        model = fit_ordinal(
            terms, counts, (grades > 0) * (1 + np.searchsorted(bin_edges, scores))
        )
    return model


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the severity of each row's full text, without a shuffle.

    Case and punctuation are ignored, and a text that is null or has no words has severity 0. Null
    and duplicate ids pass through, and other columns are ignored.

    Returns:
        ``doc_id``, ``expected_severity``, ``grade`` (the median), ``toxic_probability`` (of grade 1
        or higher) and ``toxic``, which is true if that probability exceeds 0.5.
    """

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = _term_counts(model.terms, block)
        cumulative_probs = (
            model.at_least(counts) * (counts.values[counts.starts] > 0)[:, None]
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "expected_severity": cumulative_probs.sum(axis=1),
                "grade": (cumulative_probs > 0.5).sum(axis=1, dtype=np.int32),
                "toxic_probability": cumulative_probs.max(axis=1, initial=0),
            }
        )

    schema = (
        "doc_id long, expected_severity double, grade int, toxic_probability double"
    )
    texts = select_id_and_text(documents).withColumn("text", _normalised_text())
    return map_blocks(texts, score_block, schema).withColumn(
        "toxic", F.col("grade") > 0
    )


def fit_ordinal(
    terms: dict[str, float], counts: SparseRows, grades: np.ndarray, steps: int = 400
) -> SeverityModel:
    """Fit by maximum likelihood, regularising each weight towards its prior in ``terms``.

    The gaps between thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    priors = np.array([0.0, *terms.values()])
    model = SeverityModel(list(terms), priors.copy(), np.zeros(0))
    if not grades.any():
        return model
    first_threshold = np.zeros(1)
    log_gaps = np.zeros(grades.max() - 1)
    rows = np.arange(len(grades))
    features = np.log1p(counts.values)

    def build_model() -> SeverityModel:
        return replace(
            model,
            thresholds=np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)])),
        )

    def compute_gradients() -> list[np.ndarray]:
        cumulative_probs = np.pad(
            build_model().at_least(counts), ((0, 0), (1, 1)), constant_values=(1, 0)
        )
        p_at_least = cumulative_probs[rows, grades]
        p_above = cumulative_probs[rows, grades + 1]
        errors = p_at_least + p_above - 1
        weight_grads = np.bincount(
            counts.columns, errors[counts.rows] * features, len(terms) + 1
        )
        threshold_grads = (
            np.bincount(grades, 1 - p_at_least)[1:] - np.bincount(grades, p_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grads[::-1])[::-1]
        gaps = np.exp(log_gaps)
        return [
            weight_grads + _RIDGE_PENALTY * (model.weights - priors),
            grad_suffix_sums[:1],
            gaps * (grad_suffix_sums[1:] - np.bincount(grades)[1:-1] / np.expm1(gaps)),
        ]

    minimise(
        [model.weights, first_threshold, log_gaps], compute_gradients, steps, rate=0.15
    )
    return build_model()


def _normalised_text() -> Column:
    return F.regexp_replace(F.lower("text"), r"[^ \p{L}\p{M}\p{N}]", " ")


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return terms significantly overrepresented in toxic examples, with their log frequency ratio.

    The log ratio is the term's prior weight. Without a prior, an insult that only occurs alongside
    other insults in the training data would get a weight close to zero.
    """
    count_exprs = F.count_if(F.col("label") > 0).alias("toxic"), F.count("*").alias(
        "texts"
    )
    total_toxic, total_texts = sample.agg(*count_exprs).first()
    n_toxic, n_texts = F.col("toxic"), F.col("texts")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    g_statistic = 2 * (
        log_likelihood(n_toxic, n_texts)
        + log_likelihood(total_toxic - n_toxic, total_texts - n_texts)
        - log_likelihood(F.lit(total_toxic), F.lit(total_texts))
    )
    # Smooth the ratio with four pseudo-examples that are toxic at the base rate.
    base_rate = (total_toxic + 1) / (total_texts + 2)
    ratio = (n_toxic / base_rate + 4) / ((n_texts - n_toxic) / (1 - base_rate) + 4)
    stems = F.transform(
        F.filter("words", lambda word: F.length(word) > _STEM_LENGTH),
        lambda word: F.concat(F.left(word, F.lit(_STEM_LENGTH)), F.lit("*")),
    )
    return dict(
        sample.withColumn("words", F.array_distinct(F.split("text", " ")))
        .select("label", F.explode(F.array_union("words", stems)).alias("term"))
        .filter("term != ''")
        .groupBy("term")
        .agg(*count_exprs)
        .filter(
            (n_toxic * total_texts > n_texts * total_toxic)
            & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", F.log(ratio))
        .collect()
    )


def _term_counts(terms: list[str], block: pa.RecordBatch) -> SparseRows:
    """Build a sparse document-term matrix, with each text's total word count in column 0."""
    words = Words.of(block["text"])
    is_long = pc.greater(pc.utf8_length(words.vocabulary), _STEM_LENGTH)
    stems = pc.utf8_replace_slice(words.vocabulary, _STEM_LENGTH, 1 << 31, "*")
    rows, columns = [], []
    for forms in (words.vocabulary, pc.if_else(is_long, stems, "")):
        term_ids = (
            pc.index_in(forms, pa.array(terms, forms.type))
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        rows.append(words.rows[term_ids >= 0])
        columns.append(term_ids[term_ids >= 0] + 1)
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(block)
    )
    return counts.prepend(np.zeros(1, np.int64), words.lengths[:, None])
