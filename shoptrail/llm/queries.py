"""Queries that run the corpus operators on a data directory's tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.decontamination import flag_contaminated
from shoptrail.llm.entities import KINDS
from shoptrail.llm.exact_duplicates import exact_duplicate_groups
from shoptrail.llm.frames import labelled_sample
from shoptrail.llm.language_model import score_texts, train_language_model
from shoptrail.llm.mixing import MixtureConfig, compute_mixing_rates
from shoptrail.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from shoptrail.llm.personal_data import sanitise
from shoptrail.llm.quality import QualityModel, score_quality, train_quality_model
from shoptrail.llm.tables import read_table
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.toxicity import score_severity, train_severity_model
from shoptrail.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# Target fraction of tokens for each language.
MIXTURE = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})

# Site allow/block rules: (host, path prefix, verdict).
SITES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Blocklist for advertising, adult content, gambling and spam. Applies when no site rule matches.
BLOCKED_PATTERNS = (
    "^ads^",
    "^adult^",
    "^bets^",
    "^casino^",
    "^pills^",
    "^porn^",
    "^spam^",
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens.

    The tokenizer is read from the local directory ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).resolve()
    counts = count_tokens(read_table(spark, data_dir, "documents"), f"file://{path}")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count for ``MIXTURE``."""
    documents = read_table(spark, data_dir, "documents")
    rates = compute_mixing_rates(documents, domain_examples(spark, data_dir), MIXTURE)
    posteriors = {
        f"p_{domain}": F.coalesce(
            F.try_element_at("posteriors", F.lit(domain)), F.lit(0.0)
        )
        for domain in MIXTURE.weights
    }
    return rates.withColumns(posteriors).drop("posteriors")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: at least 85% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 (non-toxic) to 3, training on the binary labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return score_severity(
        documents, train_severity_model(documents, labels, split_into=3)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, entity span hash and redaction spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or fallback ``pattern`` that matched."""

    def create_df(rows: list[tuple[str, ...]], *column_names: str) -> DataFrame:
        values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return (
            spark.range(1, numPartitions=1).select(F.inline(values)).toDF(*column_names)
        )

    site_rules = compile_site_rules(create_df(SITES, "host", "path", "verdict"))
    pattern_rows = [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    rules = site_rules.unionByName(
        compile_pattern_rules(create_df(pattern_rows, "pattern", "verdict"))
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, holding out a third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return train_quality_model(
        read_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
        metadata=["n_chars"],
    )


def domain_examples(
    spark: SparkSession, data_dir: str, max_examples: int = 10_000
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, with their language as ``domain``."""
    labels = read_table(spark, data_dir, "labels").selectExpr("doc_id", "1 AS label")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return labelled_sample(documents, labels, max_examples).selectExpr(
        "text", "lang AS domain"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
