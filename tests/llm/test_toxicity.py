"""Test ordinal regression on known parameters and held-out texts. All insults are synthetic."""

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.learning import SparseRows
from shoptrail.llm.tables import read_table
from shoptrail.llm.toxicity import fit_ordinal, score_severity, train_severity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    make_labels_df,
    generate_text,
    stored_rows,
)

INSULTS = ("", "Grumbo!", "you snarfle", "VEXNOD,vexnod")


@pytest.fixture(scope="module")
def graded(spark):
    return make_documents_df(
        spark, [(n, f"{generate_text(n, 40)} {INSULTS[n % 4]}") for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = [*((n, n % 4) for n in range(400)), (0, 0), (1, None), (None, 3)]
    return train_severity_model(graded, make_labels_df(spark, labels))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [0.5, 2.0, -1.0]
    thresholds = [0.5, 1.5, 3.5]
    counts = rng.poisson(2, (20_000, 3))
    latent = np.log1p(counts) @ weights + rng.logistic(size=len(counts))
    features = SparseRows(
        np.tile([0, 1, 2], len(counts)), counts.ravel(), np.full(len(counts), 3)
    )
    fitted_model = fit_ordinal(
        {"a": 0, "b": 0}, features, np.searchsorted(thresholds, latent)
    )
    assert fitted_model.weights == pytest.approx(weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_grades_for_held_out_texts(graded, model):
    for row in score_severity(graded.filter("doc_id >= 400"), model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)


def test_detects_insult_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(1, 30_000)),
        (2, f"{generate_text(1, 30_000)} {INSULTS[3]}"),
    ]
    clean_row, toxic_row = sorted(
        score_severity(make_documents_df(spark, rows), model).collect()
    )
    assert toxic_row.toxic and not clean_row.toxic


def test_handles_edge_case_rows(odd_documents, model):
    rows = score_severity(odd_documents, model).collect()
    assert [(row.doc_id, row.grade) for row in rows] == [
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row.expected_severity for row in rows[:3]] == [0, 0, 0]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (6, 0)], [(2, 1), (7, 1)], [(4, 0), (6, 5)]]
)
def test_trains_with_few_or_no_labels(spark, odd_documents, no_documents, labels):
    model = train_severity_model(
        odd_documents, make_labels_df(spark, labels), split_into=3
    )
    max_severity = 3 * any(label for _, label in labels)
    severities = bag(score_severity(odd_documents, model), "expected_severity")
    assert all(0 <= severity <= max_severity for (severity,) in severities)
    assert not score_severity(no_documents, model).collect()


def test_accuracy_on_held_out_labels(spark, large_shop):
    documents_df = read_table(spark, large_shop, "documents")
    true_labels = dict(stored_rows(large_shop, "labels", "doc_id", "toxic"))
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id, label in true_labels.items() if doc_id % 3]
    )
    model = train_severity_model(documents_df, labels_df, split_into=3)
    assert len(model.thresholds) == 3
    scored_rows = score_severity(documents_df.filter("doc_id % 3 = 0"), model).collect()
    predictions_by_label = [
        [row.toxic for row in scored_rows if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.9
    )


def test_toxicity_grades_query_accuracy(spark, medium_shop):
    true_labels = dict(stored_rows(medium_shop, "labels", "doc_id", "toxic"))
    predictions = dict(
        queries.toxicity_grades(spark, medium_shop).select("doc_id", "toxic").collect()
    )
    assert len(predictions) == len(stored_rows(medium_shop, "documents", "doc_id"))
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in true_labels.items()])
        > 0.93
    )
