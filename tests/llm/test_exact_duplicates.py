"""Test Grace hash deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import patch

from shoptrail.llm import exact_duplicates, queries
from shoptrail.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    stored_rows,
)


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    result = Counter()
    for text, doc_ids in ids_by_text.items():
        canonical_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        result.update(
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id, digest)
            for doc_id in doc_ids
        )
    return result


def test_hash_table_compares_full_texts_on_collision(monkeypatch):
    monkeypatch.setattr(exact_duplicates, "xxh3_64_intdigest", lambda text: 7)
    texts = [b"a", b"b", b"a", b"", b"b ", b"", b"b"]
    assert list(exact_duplicates.first_occurrence_indices(texts)) == [
        0,
        1,
        0,
        3,
        4,
        3,
        1,
    ]


def test_repartitions_oversized_buckets(spark):
    texts = [
        generate_text(n % 400, 12) if n % 3 else generate_text("hot", 300)
        for n in range(1500)
    ]
    rows = list(enumerate([*texts, "Case", "case", "case "]))
    documents = make_documents_df(spark, rows).repartition(12)
    assert len(list(exact_duplicates._levels(documents, 1500))) > 2
    assert bag(exact_duplicate_groups(documents, bucket_bytes=1500)) == expected_groups(
        rows
    )
    deduplicated_df = drop_exact_duplicates(documents, bucket_bytes=1500)
    assert bag(deduplicated_df) == Counter(
        (n, text) for text, n in {t: n for n, t in rows}.items()
    )


def test_larger_corpus_uses_more_buckets_instead_of_second_spill(spark):
    documents = make_documents_df(spark, [(n, f"text {n}") for n in range(6000)])
    assert len(list(exact_duplicates._levels(documents, 10_000))) == 1


def test_spills_full_text_only_for_duplicate_candidates(spark):
    rows = [(n, generate_text(n % 48, 200)) for n in range(50)]
    with patch.object(
        exact_duplicates, "_levels", wraps=exact_duplicates._levels
    ) as levels_spy:
        assert bag(
            exact_duplicate_groups(make_documents_df(spark, rows))
        ) == expected_groups(rows)
    records = dict(levels_spy.call_args.args[0].collect())
    assert [n for n, text in rows if text in records[n]] == [0, 1, 48, 49]


def test_handles_edge_case_documents(odd_documents):
    assert bag(exact_duplicate_groups(odd_documents)) == expected_groups(EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_rows = [
        row for row in EDGE_CASE_ROWS if row[0] != 6 and row[1] is not None
    ]
    assert bag(deduplicated_df, "doc_id", "text", "row") == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_deduplicates_identical_rows_and_preserves_null_text(spark):
    rows = [(1, "a"), (1, "a"), (2, ""), (3, None)]
    assert bag(drop_exact_duplicates(make_documents_df(spark, rows))) == Counter(
        [(1, "a"), (3, None)]
    )


def test_handles_empty_corpus(no_documents):
    assert not exact_duplicate_groups(no_documents).collect()


def test_exact_duplicates_query_matches_reference(spark, medium_shop):
    rows = stored_rows(medium_shop, "documents", "doc_id", "text")
    assert bag(queries.exact_duplicates(spark, medium_shop)) == expected_groups(rows)
