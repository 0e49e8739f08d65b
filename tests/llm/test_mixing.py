"""Test fitted sampling rates against targets on two synthetic domains with distinct vocabularies."""

from collections import Counter

import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import MixtureConfig, mix_documents, compute_mixing_rates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    stored_rows,
    make_df,
    split_words,
)


def generate_mixed_case_text(seed, n_lowercase, n_uppercase):
    return f"{generate_text(seed, n_lowercase)} {generate_text(-seed, n_uppercase).upper()}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(generate_mixed_case_text(n, 200, 0), "small") for n in range(1000, 1030)]
    rows += [
        (generate_mixed_case_text(n, 0, 200), "capital") for n in range(1000, 1030)
    ]
    rows += [(None, "small"), ("no domain", None), ("another domain", "other")]
    return make_df(spark, rows, text="string", domain="string")


@pytest.fixture(scope="module")
def corpus(spark):
    word_counts = [(40, 0)] * 7 + [(0, 40), (3, 3), (12, 10)]
    return make_documents_df(
        spark,
        [
            (n, generate_mixed_case_text(n, *word_counts[n % 10]))
            for n in range(1, 1000)
        ],
    )


def shares(rows, domain, weight_col="rate"):
    expected_tokens = sum(
        row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
    )
    return expected_tokens / sum(row.n_tokens for row in rows)


def test_expected_token_shares_match_targets(corpus, examples):
    config = MixtureConfig({"small": 1, "capital": 3, "unseen": 5}, size=0.8)
    rows = compute_mixing_rates(corpus, examples, config).collect()
    assert shares(rows, "small") == pytest.approx(0.2, abs=0.002)
    assert shares(rows, "capital") == pytest.approx(0.6, abs=0.002)
    assert shares(rows, "capital", "copies") == pytest.approx(0.6, abs=0.03)
    assert sum(0.1 < row.posteriors["small"] < 0.9 for row in rows) > 50
    assert all(0 <= row.rate <= 8 and abs(row.copies - row.rate) < 1 for row in rows)
    assert bag(mix_documents(corpus, examples, config), "doc_id", "copy") == Counter(
        (row.doc_id, copy + 1) for row in rows for copy in range(row.copies)
    )


def test_upsamples_rare_domain_to_target(spark, examples):
    word_counts = [(0, 40)] + [(40, 0)] * 199
    documents_df = make_documents_df(
        spark,
        [
            (n, generate_mixed_case_text(n, *word_counts[n % 200]))
            for n in range(1, 1000)
        ],
    )
    rows = compute_mixing_rates(
        documents_df, examples, MixtureConfig({"small": 4, "capital": 1})
    ).collect()
    assert shares(rows, "capital") == pytest.approx(0.2, abs=0.001)
    assert shares(rows, "small") == pytest.approx(0.8, abs=0.001)


def test_numbers_all_copies_at_high_sampling_rate(spark, examples):
    documents_df = make_documents_df(spark, [(1, generate_mixed_case_text(1, 3, 0))])
    mixed_df = mix_documents(
        documents_df, examples, MixtureConfig({"small": 1}, size=70_000)
    )
    assert sorted(row["copy"] for row in mixed_df[["copy"]].collect()) == list(
        range(1, 70_001)
    )


def test_infeasible_target_drives_rates_to_bounds(corpus, examples):
    config = MixtureConfig({"small": 0, "capital": 1}, max_rate=2)
    rates = dict(
        compute_mixing_rates(corpus, examples, config)
        .select("doc_id", "rate")
        .collect()
    )
    assert all(rate == 2 for doc_id, rate in rates.items() if doc_id % 10 == 7)
    assert all(rate < 0.01 for doc_id, rate in rates.items() if doc_id % 10 < 7)


def test_handles_edge_case_rows(odd_documents, examples):
    config = MixtureConfig({"small": 1}, size=2)
    assert bag(
        compute_mixing_rates(odd_documents, examples, config),
        "doc_id",
        "n_tokens",
        "copies",
    ) == (
        Counter(
            (n, len(split_words(text)), 2 * bool(split_words(text)))
            for n, text in EDGE_CASE_ROWS
        )
    )
    assert bag(
        mix_documents(odd_documents, examples, config), "doc_id", "copy", "key"
    ) == Counter(
        (n, copy, "mine")
        for n, text in EDGE_CASE_ROWS
        if split_words(text)
        for copy in (1, 2)
    )


def test_handles_empty_inputs_and_rejects_all_zero_weights(
    corpus, no_documents, examples
):
    assert not compute_mixing_rates(
        no_documents, examples, MixtureConfig({"small": 1})
    ).collect()
    rates_df = compute_mixing_rates(
        corpus, examples.limit(0), MixtureConfig({"small": 1})
    )
    assert bag(rates_df, "domain", "copies") == {(None, 1): 999}
    with pytest.raises(ValueError, match="positive"):
        MixtureConfig({"small": 0})


def test_domain_mixture_query_classifies_unlabelled_documents_and_meets_targets(
    spark, medium_shop
):
    rows = queries.domain_mixture(spark, medium_shop).collect()
    languages = dict(stored_rows(medium_shop, "documents", "doc_id", "lang"))
    labels = dict(stored_rows(medium_shop, "labels", "doc_id", "quality"))
    is_correct = [
        row.domain == languages[row.doc_id] for row in rows if row.doc_id not in labels
    ]
    assert len(rows) == len(languages) and sum(is_correct) > 0.95 * len(is_correct)
    for domain, weight in queries.MIXTURE.weights.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows
        )
        assert domain_tokens / sum(row.n_tokens for row in rows) == pytest.approx(
            weight, abs=0.001
        )
