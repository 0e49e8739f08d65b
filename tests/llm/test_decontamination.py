"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
from collections import Counter

import duckdb
import pytest

from shoptrail.llm import frames, queries, queries_sql
from shoptrail.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    replace_words,
    generate_text,
    shingles_of,
    stored_rows,
    make_df,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id="int64", text="string")


def expected_flags(rows, items, threshold_percent=80):
    benchmark_shingles = [
        (item_id, shingles_of(text.lower())) for item_id, text in set(items) if text
    ]
    result = Counter()
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(shingles_of((text or "").lower(), width) for width in range(1, 6))
        )
        matches = sorted(
            (-len(doc_shingles & item_shingles) / len(item_shingles), item_id)
            for item_id, item_shingles in benchmark_shingles
            if 100 * len(doc_shingles & item_shingles)
            >= threshold_percent * len(item_shingles)
            > 0
        )
        neg_containment, item_id = matches[0] if matches else (0.0, None)
        result[doc_id, bool(matches), len(matches), item_id, abs(neg_containment)] += 1
    return result


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_flags_edited_items_of_varying_length_in_long_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    template = "which of the following is true of"
    sizes = [5, 6, 9, 12, 13, 14, 20, 21, 36, 37, 60, 300]
    items = [(n, generate_text(f"item{n}", size)) for n, size in enumerate(sizes)]
    items += [(100 + n, f"{template} {generate_text(n, 12)}") for n in range(10)]
    rows = [(-1, template), (-2, " ".join(text.upper() for _, text in items))]
    for n in range(300):
        text = rng.choice(items)[1]
        passage = replace_words(
            text, rng.sample(range(len(text.split())), rng.randint(0, 3))
        )
        prefix = generate_text(-n - 1, rng.choice([0, 40, 2000]))
        rows.append((n, f"{prefix}\n{passage} {generate_text(n + 99, 9)}"))
    flags = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert bag(flags) == expected_flags(rows, items)


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_flags_items_shorter_than_shingle_width_in_longer_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = list(
        enumerate(
            ["Zebra", "two words", "just three words", "a b c d", generate_text(1, 20)]
        )
    )
    rows = [(-1, "zebras two or words a b c x d"), (-2, "words two"), (-3, None)]
    for n, item in items:
        reformatted = item.upper().replace(" ", " \n")
        texts = [
            item,
            f"{item} x",
            f"{generate_text(2, 40)} {item}",
            f"x {reformatted} {item} {generate_text(3, 40)}",
        ]
        rows += enumerate(texts, 10 * n)
    rows.append((99, " ".join(item for _, item in items)))
    documents = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    flags = bag(flag_contaminated(documents, benchmark))
    assert flags == expected_flags(rows, items)
    assert {
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    } == {-1, -2, -3}
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        connection.register("benchmark", benchmark.toArrow())
        assert Counter(connection.sql(queries_sql.BENCHMARK_LEAKS).fetchall()) == flags


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    suffix = " ".join(generate_text(5, 30_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(6, 20)),
        (2, None),
        (3, ""),
        (4, "Word"),
    ]
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    assert bag(flag_contaminated(odd_documents, benchmark)) == expected_flags(
        EDGE_CASE_ROWS, items
    )
    clean_df = drop_contaminated(odd_documents, benchmark)
    assert clean_df.columns == odd_documents.columns
    expected_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (4, 5, 6, 9)]
    assert bag(clean_df, "doc_id", "text") == Counter(expected_rows)


def test_handles_empty_corpus_or_benchmark(spark, odd_documents, no_documents):
    assert not flag_contaminated(
        no_documents, make_benchmark_df(spark, [(1, "a b")])
    ).collect()
    flags = flag_contaminated(odd_documents, make_benchmark_df(spark, []))
    assert bag(flags) == expected_flags(EDGE_CASE_ROWS, [])


def test_benchmark_leaks_query_matches_reference(spark, medium_shop):
    rows = stored_rows(medium_shop, "documents", "doc_id", "text")
    items = stored_rows(medium_shop, "benchmark", "item_id", "text")
    flags = bag(queries.benchmark_leaks(spark, medium_shop))
    assert flags == expected_flags(rows, items)
    assert any(row[1] for row in flags)
