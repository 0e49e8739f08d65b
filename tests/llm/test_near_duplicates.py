"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import minhash, near_duplicates, queries
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    replace_words,
    generate_text,
    shingles_of,
    stored_rows,
)


def expected_groups(rows, threshold_percent):
    shingle_sets = [shingles_of(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            groups[a] is not groups[b]
            and 100 * min_size >= threshold_percent * max_size > 0
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                merged = groups[a] | groups[b]
                for index in merged:
                    groups[index] = merged
    result = Counter()
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min({rows[index][0] for index in group} - {None}, default=None)
        result[doc_id, len(shingles), component_id, doc_id == component_id] += 1
    return result


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_signatures_estimate_jaccard_similarity(words):
    errors = []
    for seed in range(40):
        pair = [
            generate_text(seed, words),
            replace_words(generate_text(seed, words), range(0, words, 20)),
        ]
        signature_a, signature_b = minhash.compute_signatures(
            *minhash.hashed_shingles(pa.array(pair), 5), bins=180
        )
        a, b = map(shingles_of, pair)
        errors.append(np.mean(signature_a == signature_b) - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_signature_is_independent_of_batch():
    def compute_last_signature(texts):
        return minhash.compute_signatures(*minhash.hashed_shingles(texts, 5), bins=60)[
            -1
        ]

    batch = pa.array(["skipped", generate_text(1, 50), "", "Two  WORDS"]).slice(1)
    assert (
        compute_last_signature(batch) == compute_last_signature(pa.array(["two words"]))
    ).all()


def test_groups_dense_cluster_near_threshold_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    base_text = generate_text(0, 150)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 7)), f"x{n}-")
        for n in range(600)
    ]
    texts += [replace_words(text, [149], "twin") for text in texts[:40]]
    chain_words = generate_text(1, 600).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 6)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges_df, *args):
        comparison_counts.append(edges_df[["node", "centre"]].distinct().count())
        return original_confirm(edges_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(percent=85)
    )
    assert bag(groups_df) == expected_groups(rows, 85)
    assert sum(comparison_counts) < 15 * len(rows)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = generate_text(2, 104).split()
    other_words = generate_text(3, 104).split()
    texts = [
        words,
        words[:89],
        other_words,
        other_words[:88],
        ["A", "b"],
        ["a\n", "B"],
        ["a"],
        ["É"],
        ["é"],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(percent=85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows(odd_documents):
    assert bag(near_duplicate_groups(odd_documents)) == expected_groups(
        EDGE_CASE_ROWS, 80
    )
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] != 9}
    assert bag(deduplicated_df, "doc_id", "text", "key") == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_handles_empty_input(no_documents):
    assert not near_duplicate_groups(no_documents).collect()


def test_near_duplicates_query_matches_reference(spark, medium_shop):
    rows = stored_rows(medium_shop, "documents", "doc_id", "text")
    assert bag(queries.near_duplicates(spark, medium_shop)) == expected_groups(rows, 85)
