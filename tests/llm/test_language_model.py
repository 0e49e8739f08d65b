"""Test the Bloom filter language model against a dictionary-based reference model."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shoptrail.llm import bloom, language_model, queries
from shoptrail.llm.language_model import score_texts, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    stored_rows,
    split_words,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self.ngrams(text) for ngram in ngrams
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    def ngrams(self, text):
        tokens = (None, *split_words(text), None)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def baseline(self, text):
        counts = [self.counts[ngrams[0]] for ngrams in self.ngrams(text)]
        score = sum(math.log10((count + 1) / self.outcomes) for count in counts)
        return len(counts), sum(map(bool, counts)), pytest.approx(score)

    def rounded(self, ngram):
        return self.counts[ngram] and 0.75 * 2 ** self.counts[ngram].bit_length() - 0.5

    def score(self, text):
        log_prob = 0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            prob = (self.rounded(unigram) + 1) / self.outcomes
            for ngram in higher_order_ngrams:
                context_count = self.rounded(ngram[:-1])
                weight = 16 * max(context_count, 1) ** 0.75
                prob = (self.rounded(ngram) + weight * prob) / (context_count + weight)
            log_prob += math.log10(prob)
        return log_prob


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    shard = np.frombuffer(bloom.build_shard(keys, counts), np.uint8)
    bloom_filter = bloom.FrequencyFilter(shard, np.array([len(shard)]))
    level_errors = bloom_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.012
    assert np.mean(bloom_filter.levels(absent_keys) > 0) < 0.012


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_probes_match_reference_model(spark, order):
    texts = [
        f"{generate_text(n, 30)} The cat sat on the mat. {generate_text(n % 5, 20)}"
        for n in range(200)
    ]
    texts += ["the cat sat on the mat.", "mat. the on sat cat the", "never seen"]
    reference = ReferenceModel(texts[:150], order)
    documents = make_documents_df(spark, enumerate(texts))
    model = train_language_model(
        documents.filter("doc_id < 150"), order, shard_text_bytes=5000
    )
    broadcast_rows = sorted(score_texts(documents, model).collect())
    shuffle_rows = sorted(
        score_texts(documents, model, max_filter_bytes=0, max_common_words=9).collect()
    )
    assert [row.score for row in shuffle_rows] == [row.score for row in broadcast_rows]
    for rows in (broadcast_rows, shuffle_rows):
        assert [row[1:4] for row in rows] == [
            reference.baseline(text) for text in texts
        ]
    errors = [
        abs(row.score - reference.score(text)) / row.n_tokens
        for row, text in zip(broadcast_rows, texts)
    ]
    assert np.mean(errors) < 0.01
    assert order == 1 or broadcast_rows[200].score > broadcast_rows[201].score + 3


def test_handles_edge_case_documents(odd_documents):
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS], 2)
    rows = score_texts(odd_documents, train_language_model(odd_documents)).collect()
    expected = [(doc_id, *reference.baseline(text)) for doc_id, text in EDGE_CASE_ROWS]
    for row in rows:
        expected.remove(row[:4])
        assert -math.inf < row.score < 0
    assert not expected


def test_salted_probes_match_broadcast_scores_on_edge_cases(
    odd_documents, no_documents, monkeypatch
):
    monkeypatch.setattr(language_model, "_BLOCKS_PER_SALT", 1)
    columns = "doc_id", "n_tokens", "n_known", "score"
    for training_df in (odd_documents, no_documents):
        model = train_language_model(training_df, shard_text_bytes=50_000)
        salted_scores = score_texts(odd_documents, model, max_filter_bytes=0)
        assert bag(salted_scores, *columns) == bag(
            score_texts(odd_documents, model), *columns
        )
    assert not score_texts(no_documents, model, max_filter_bytes=0).collect()


def test_shard_returns_same_level_for_fingerprint_and_full_key():
    keys = np.random.default_rng(2).integers(0, 2**64, 5_000, dtype=np.uint64)
    fingerprints = bloom.fingerprints(keys).astype(np.uint64)
    counts = np.arange(1, 5_001)
    shard = np.frombuffer(bloom.build_shard(fingerprints, counts), np.uint8)
    bloom_filter = bloom.FrequencyFilter(shard, np.array([len(shard)]))
    assert (bloom_filter.levels(keys) == bloom_filter.levels(fingerprints)).all()
    assert (bloom_filter.levels(keys) >= bloom.quantise(counts)).all()


def test_handles_empty_scoring_or_training_corpus(odd_documents, no_documents):
    model = train_language_model(no_documents)
    assert not score_texts(no_documents, model).collect()
    scores = bag(score_texts(odd_documents, model), "n_known", "base_score", "score")
    assert scores == {(0, 0, 0): len(EDGE_CASE_ROWS)}


def test_language_model_query_beats_baseline_on_held_out_texts(spark, medium_shop):
    texts = dict(stored_rows(medium_shop, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    rows = queries.language_model_scores(spark, medium_shop).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference.baseline(
            texts[row.doc_id]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
