"""Test each pipeline stage on stored, injected and edge-case documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.llm.queries import MIXTURE
from shoptrail.llm.tables import read_table
from shoptrail.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, stored_rows, split_words


def with_metadata_columns(documents_df):
    null_string = F.lit(None).cast("string")
    n_chars = F.length("text").cast("long")
    return documents_df.withColumns(
        {"lang": null_string, "source": null_string, "n_chars": n_chars}
    )


def test_each_filter_drops_its_injected_document(spark, medium_shop):
    texts = dict(stored_rows(medium_shop, "documents", "doc_id", "text"))
    benchmark_items = [
        text for (text,) in stored_rows(medium_shop, "benchmark", "text")
    ]
    labels = stored_rows(medium_shop, "labels", "doc_id", "quality")
    high_quality = [texts[doc_id] for doc_id, label in labels if label]
    clean = [
        text
        for text in high_quality
        if len(text) > 2000 and not any(item in text for item in benchmark_items)
    ]
    # The first text is synthetic spam.
    injected = [
        "BUY!! " * 300,
        clean[0],
        clean[0],
        clean[0] + " end",
        f"{clean[1]} {benchmark_items[0]}",
    ]
    documents_df = with_metadata_columns(
        make_documents_df(spark, enumerate([*injected, clean[2]]))
    )
    expected_ids_by_stage = [{1, 2, 3, 4, 5}, {2, 3, 4, 5}, {2, 4, 5}, {2, 5}]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        documents_df = materialize(stage(spark, documents_df, medium_shop))
        assert documents_df.dtypes == read_table(spark, medium_shop, "documents").dtypes
        assert sorted(row.doc_id for row in documents_df.collect()) == sorted(
            expected_ids
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(
    spark, small_shop, odd_documents, no_documents, name, stage
):
    documents_df = with_metadata_columns(odd_documents)
    passthrough_cols = [
        column
        for column in documents_df.columns
        if column not in ("domain", "rate", "copy")
    ]
    result_df = stage(spark, documents_df, small_shop)
    assert sorted(result_df.columns) == sorted(documents_df.columns)
    assert (
        set()
        < set(result_df[passthrough_cols].collect())
        <= set(documents_df[passthrough_cols].collect())
    )
    assert not stage(spark, with_metadata_columns(no_documents), small_shop).collect()


def test_full_pipeline_produces_target_mixture(spark, medium_shop):
    rows = corpus_pipeline.run(spark, medium_shop).collect()
    assert len({(row.text, row["copy"]) for row in rows}) == len(rows)
    token_counts = Counter()
    for row in rows:
        token_counts[row.lang] += len(split_words(row.text))
    for language, weight in MIXTURE.weights.items():
        assert token_counts[language] / token_counts.total() == pytest.approx(
            weight, abs=0.05
        )
