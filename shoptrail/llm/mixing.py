"""Corpus resampling to target domain weights when document domains are uncertain.

A classifier gives each document a posterior over the domains, which is used to allocate its tokens
among them. Each document then gets a sampling *rate*, its expected number of copies in the mixture,
such that each domain's expected token count meets its target. Tokens are whitespace-separated words.
Only built-in Spark functions run on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    broadcast_if_small,
    to_keyed_rows,
    repeat_rows,
    row_key,
    text_or_empty,
)
from shoptrail.operators.once import with_pushdown_barrier
from shoptrail.sources.scratch import materialize

_WORD_BUCKETS = 1 << 15
_STEPS_PER_WRITE = 8
_SAMPLING_COLUMNS = ("n_tokens", "domain", "posteriors", "rate", "copies")


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimiser settings.

    Attributes:
        weights: Each domain's target share of the tokens. Need not be normalised.
        size: Token count of the mixture, as a multiple of the corpus token count.
        max_rate: Maximum sampling rate per document, unbounded by default. With a cap, a rare
            domain may fall short of its target.
        tolerance: Fitting stops when a step changes the domain totals by less than this fraction
            of the corpus.
        max_steps: Maximum number of fitting steps. Each makes one pass over the posteriors.
        seed: Seed for the stochastic rounding of rates to copy counts.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-5
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise ValueError("No weight may be negative, and one must be positive")


def compute_mixing_rates(
    documents: DataFrame, examples: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Fit each document's sampling rate and round it to a copy count using the document's hash.

    A domain without examples cannot be predicted, so its weight is redistributed to the others; if
    none remain, all rates are equal. Infeasible targets are approximated as closely as the rate
    bounds allow. A null or empty text has the prior as its posterior and no tokens, so its rate is 0.
    Duplicate rows are each counted and get the same result. Null ids are treated like any other id.

    Args:
        examples: Training data with ``text`` and ``domain`` columns. Rows whose domain is not in
            ``mixture.weights`` are ignored.

    Returns:
        For each row: ``doc_id``, ``n_tokens``, the most likely ``domain`` (the first by name on a
        tie), ``posteriors`` keyed by recognised domain, ``rate`` and ``copies``.
    """
    plan = _build_sampling_plan(documents, examples, mixture).select(
        "key.doc_id", *_SAMPLING_COLUMNS, "rows"
    )
    return repeat_rows(plan, "rows")


def mix_documents(
    documents: DataFrame, examples: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Resample the corpus, repeating each row by its copy count from :func:`compute_mixing_rates`.

    Adds ``domain``, ``rate`` and a 1-based ``copy`` index, overwriting any columns with those names.
    """
    plan = _build_sampling_plan(documents, examples, mixture).select(
        "key", "domain", "rate", "copies"
    )
    sampled = broadcast_if_small(materialize(plan.filter("copies > 0")))
    df = to_keyed_rows(documents.drop("domain", "rate", "copy")).join(sampled, "key")
    df = df.select("row.*", "domain", "rate", F.col("copies").alias("copy"))
    chunk_size = F.lit(
        1 << 16
    )  # Explode in two stages to keep the arrays small even for high rates.
    df = df.withColumn("copy", F.explode(F.sequence("copy", F.lit(1), -chunk_size)))
    chunk_start = F.greatest(F.col("copy") - chunk_size + 1, F.lit(1))
    return df.withColumn("copy", F.explode(F.sequence(chunk_start, "copy")))


def _build_sampling_plan(
    documents: DataFrame, examples: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    examples = examples.select(text_or_empty(), "domain").filter(
        F.col("domain").isin(*mixture.weights)
    )
    domains, model = _train_classifier(examples)
    scored = materialize(_compute_posteriors(documents, model, len(domains)))
    fitted = _fit_rates(
        scored, [mixture.weights[domain] for domain in domains], mixture
    )
    domain_names = F.lit(domains).cast("array<string>")
    top_domain_index = F.array_position("shares", F.array_max("shares")).cast("int") - 1
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(mixture.seed)), F.lit(1 << 40)) / (
        1 << 40
    )
    return fitted.withColumns(
        {
            "domain": F.get(domain_names, top_domain_index),
            "posteriors": F.map_from_arrays(domain_names, "shares"),
            "copies": F.floor(F.col("rate") + uniform_hash),
        }
    )


def _word_buckets(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per word with its hash ``bucket``, plus one with bucket -1."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    word_bucket = F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS))
    return (
        with_pushdown_barrier(texts, "words", words)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn("word", F.get("words", "place"))
        .withColumn("bucket", F.when(F.isnull("word"), -1).otherwise(word_bucket))
    )


def _train_classifier(examples: DataFrame) -> tuple[list[str], DataFrame]:
    """Train a Naive Bayes classifier on hashed words.

    Returns the domain names and each bucket's per-domain log probabilities, ``logs``. Bucket -1
    holds the priors. Each domain is smoothed towards the pooled frequencies, so that rare words do
    not bias predictions towards the domain with the fewest examples.
    """
    counts = materialize(_word_buckets(examples).groupBy("domain", "bucket").count())
    word_totals = dict(
        counts.filter("bucket >= 0").groupBy("domain").sum("count").collect()
    )
    domains = sorted(word_totals)

    def log_probability(domain: str) -> Column:
        count_in_domain = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        smoothed = 0.9 * count_in_domain / word_totals[domain] + 0.1 * F.sum(
            "count"
        ) / sum(word_totals.values())
        return F.log(F.when(F.col("bucket") < 0, count_in_domain).otherwise(smoothed))

    log_probs = F.array(*map(log_probability, domains)).cast("array<double>")
    return domains, counts.groupBy("bucket").agg(log_probs.alias("logs"))


def _compute_posteriors(
    documents: DataFrame, model: DataFrame, n_domains: int
) -> DataFrame:
    """Compute the row count (``rows``), ``n_tokens`` and posterior (``shares``) for each ``key``.

    Words are not independent, so the log-likelihood is divided by the square root of the word count.
    Otherwise a text spanning two domains would be assigned entirely to one.
    """
    is_word = F.col("bucket") >= 0

    def compute_logit(domain_index: int) -> Column:
        log_prob = F.col("logs")[domain_index]
        damping = F.sqrt(
            F.greatest(F.count_if(is_word), F.lit(1)) * 1.0 * F.count_if(~is_word)
        )
        log_likelihood = F.coalesce(F.sum(F.when(is_word, log_prob)), F.lit(0.0))
        return F.max(F.when(~is_word, log_prob)) + log_likelihood / damping

    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return (
        _word_buckets(
            documents.select(row_key(), text_or_empty()).select("key.*", "text")
        )
        .join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.count_if(~is_word).alias("rows"),
            F.count_if(is_word).alias("tokens"),
            F.array(*map(compute_logit, range(n_domains)))
            .cast("array<double>")
            .alias("logits"),
        )
        .withColumn("odds", odds)
        .withColumn("total", total)
        .selectExpr(
            "struct(doc_id, digest) AS key",
            "rows",
            "tokens DIV rows AS n_tokens",
            "transform(odds, own -> own / total) AS shares",
        )
    )


def _fit_rates(
    scored: DataFrame, weights: Sequence[float], mixture: MixtureConfig
) -> DataFrame:
    """Fit a ``rate`` column by accelerated projected gradient descent, starting from uniform rates.

    The loss sums each domain's squared error divided by its corpus token count. With documents
    weighted by token count, its curvature is at most 1, so a step size of 1 is always safe. Rates
    stay distributed; each step collects only one total per domain to the driver.
    """
    has_tokens = F.col("n_tokens") > 0
    initial_rate = F.when(
        has_tokens, float(min(mixture.size, mixture.max_rate))
    ).otherwise(0.0)
    rates = scored.withColumns({"rate": initial_rate, "previous": initial_rate})
    corpus_tokens = (
        _expected_tokens(scored, F.lit(1.0), len(weights)) if any(weights) else []
    )
    if not any(corpus_tokens):
        return rates
    targets = [
        mixture.size * sum(corpus_tokens) * weight / sum(weights) for weight in weights
    ]
    totals = prev_totals = [
        min(mixture.size, mixture.max_rate) * tokens for tokens in corpus_tokens
    ]
    steps_since_restart, loss = 0, math.inf
    for step in range(1, mixture.max_steps + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        errors = [
            (total + momentum * (total - prev_total) - target) / max(tokens, 1.0)
            for total, prev_total, target, tokens in zip(
                totals, prev_totals, targets, corpus_tokens
            )
        ]
        gradient = sum(
            F.col("shares")[domain] * error for domain, error in enumerate(errors)
        )
        updated_rate = (
            F.col("rate") * (1 + momentum) - F.col("previous") * momentum - gradient
        )
        projected_rate = F.greatest(
            F.lit(0.0), F.least(F.lit(mixture.max_rate), updated_rate)
        )
        rates = rates.withColumns(
            {
                "rate": F.when(has_tokens, projected_rate).otherwise(0.0),
                "previous": F.col("rate"),
            }
        )
        if step % _STEPS_PER_WRITE == 0:
            rates = materialize(rates)
        prev_totals, totals = totals, _expected_tokens(
            rates, F.col("rate"), len(weights)
        )
        if math.dist(totals, prev_totals) < mixture.tolerance * sum(corpus_tokens):
            break
        prev_loss = loss
        loss = sum(
            (x - y) ** 2 / max(tokens, 1.0)
            for x, y, tokens in zip(totals, targets, corpus_tokens)
        )
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
    return rates


def _expected_tokens(scored: DataFrame, rate: Column, n_domains: int) -> list[float]:
    tokens = rate * F.col("rows") * F.col("n_tokens")
    totals = scored.agg(
        *(F.sum(tokens * F.col("shares")[domain]) for domain in range(n_domains))
    )
    return [total or 0.0 for total in totals.first()]
