"""Test the factorisation machine's scores, gradients and accuracy on held-out labels."""

from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import quality, queries
from shoptrail.llm.learning import SparseRows
from shoptrail.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    make_labels_df,
    generate_text,
    stored_rows,
)


@pytest.fixture
def random_model():
    rng = np.random.default_rng(1)
    n_features = quality._FEATURES
    parameters = (
        rng.normal(size=1),
        rng.normal(size=n_features),
        rng.normal(size=(3, n_features)),
    )
    return QualityModel((), np.zeros(n_features), np.ones(n_features), *parameters)


ROW = SparseRows(
    np.array([0, 5, 40, 900]), np.array([0.5, -1.0, 0.3, 0.8]), np.array([4])
)


def test_linear_time_score_matches_pairwise_sum(random_model):
    entries = list(zip(ROW.columns, ROW.values))
    vectors = random_model.factors.T
    linear_term = sum(random_model.weights[i] * x for i, x in entries)
    pairwise_term = sum(
        vectors[i] @ vectors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    assert random_model.margins(ROW)[0] == pytest.approx(
        random_model.bias + linear_term + pairwise_term
    )


def test_gradients_match_finite_differences(random_model, monkeypatch):
    def compute_loss():
        return np.logaddexp(0, -random_model.margins(ROW)[0][0])

    monkeypatch.setattr(quality, "_WEIGHT_DECAY", 0)
    parameters = random_model.bias, random_model.weights, random_model.factors
    gradients = random_model.gradients(ROW, np.ones(1))
    for parameter, gradient, index in zip(parameters, gradients, (0, 40, (2, 5))):
        baseline_loss = compute_loss()
        parameter[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_learns_nonlinear_feature_interaction(spark):
    rows = [
        (n, generate_text(n, 30).upper() if n % 2 else generate_text(n, 30))
        for n in range(600)
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "site", F.expr("string(doc_id DIV 2 % 2)")
    )
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(600)}
    labels_df = make_labels_df(spark, [(n, true_labels[n]) for n in range(400)])
    model = train_quality_model(
        documents_df, labels_df, metadata=["site"], max_examples=300, steps=200
    )
    scores = score_quality(documents_df.filter("doc_id >= 400"), model).collect()
    assert all((score >= 0.5) == true_labels[doc_id] for doc_id, score in scores)


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    labels = [
        (1, 1),
        (2, 1),
        (3, 1),
        (6, 0),
        (6, 0),
        (7, 0),
        (5, None),
        (None, 1),
        (99, 1),
    ]
    model = train_quality_model(
        odd_documents, make_labels_df(spark, labels), ["label"], steps=50
    )
    scores = score_quality(odd_documents, model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert scores[0].score == scores[1].score > 0.5 > scores[5].score == scores[6].score
    filtered_df = drop_low_quality(odd_documents, model)
    assert filtered_df.columns == odd_documents.columns
    assert bag(filtered_df, "doc_id", "text", "score") == Counter(
        (*row, "mine")
        for row, scored_row in zip(EDGE_CASE_ROWS, scores)
        if scored_row.score >= 0.5
    )


def test_handles_empty_documents_and_labels(spark, odd_documents, no_documents):
    model = train_quality_model(no_documents, make_labels_df(spark, []))
    assert bag(score_quality(odd_documents, model), "score") == {
        (0.5,): len(EDGE_CASE_ROWS)
    }
    assert not score_quality(no_documents, model).collect()


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, medium_shop, tmp_path
):
    true_labels = dict(stored_rows(medium_shop, "labels", "doc_id", "quality"))
    rows = sorted(queries.quality_scores(spark, medium_shop).collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [
                true_labels[doc_id] == label
                for doc_id, label in held_out_predictions.items()
            ]
        )
        > 0.96
    )

    flipped_labels = [
        label ^ (doc_id in held_out_predictions)
        for doc_id, label in true_labels.items()
    ]
    labels_table = pa.table({"doc_id": list(true_labels), "quality": flipped_labels})
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_shop}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == rows
