"""Test the compiled transducer's token counts against the tokenizers library."""

import os
import random
from collections import Counter
from functools import reduce
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries, transducer
from shoptrail.llm.token_counts import (
    compose_state_maps,
    count_tokens,
    running_token_counts,
    build_state_map,
)
from shoptrail.llm.transducer import State, compiled
from tests.llm.corpora import EDGE_CASE_ROWS, bag, make_documents_df, stored_rows

EDGE_CASE_FRAGMENTS = [
    *"'''srevltmd   \n\n\t\r\u00a0\x1c1²!=é語😀",
    "<|endoftext|>",
    "<|end",
    "<",
    "the",
    "aaaa",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def machine(tokenizer_path):
    return compiled(Path(tokenizer_path).read_text())


def count(machine, text):
    state, n_tokens = machine.run(State(), text)
    return n_tokens + machine.finish(state)


def generate_edge_case_texts(n_texts, max_fragments):
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def test_counts_match_reference_for_whitespace_apostrophes_and_special_tokens(
    machine, library
):
    repetitive_texts = [
        unit * repeats
        for unit in ("a", "=", "ab", " ", "0", "語")
        for repeats in (63, 64, 1001)
    ]
    for text in generate_edge_case_texts(20_000, 8) + repetitive_texts:
        assert count(machine, text) == library(text), repr(text)


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text())
def test_counts_match_reference_for_arbitrary_unicode(machine, library, text):
    assert count(machine, text) == library(text)


def test_state_cache_eviction_preserves_counts(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "_MAX_STATES", 5)
    for text in generate_edge_case_texts(50, 30):
        assert count(machine, text) == library(text)


def test_state_map_composition_is_associative(machine):
    texts = generate_edge_case_texts(900, 5)
    prefix_map = build_state_map(machine, "a ")
    for chunks in zip(texts[::3], texts[1::3], texts[2::3]):
        a, b, c = (build_state_map(machine, chunk) for chunk in chunks)
        left = reduce(
            lambda acc, x: compose_state_maps(machine, acc, x), (a, b, c), prefix_map
        )
        right = compose_state_maps(
            machine,
            prefix_map,
            compose_state_maps(machine, a, compose_state_maps(machine, b, c)),
        )
        assert left == right == build_state_map(machine, "a " + "".join(chunks))


def test_running_counts_match_reference_at_each_chunk(spark, tokenizer_path, library):
    texts = [*generate_edge_case_texts(25, 40), "a" * 100, "😀" * 30]
    rows = [*enumerate(texts), (25, "a" * 100), (None, "it's a text without an id")]
    running_counts_df = running_token_counts(
        make_documents_df(spark, rows), tokenizer_path, 7, fan_in=3
    )
    assert bag(running_counts_df, "doc_id", "chunk", "n_tokens") == Counter(
        (doc_id, start // 7, library(text[: start + 7]))
        for doc_id, text in rows
        for start in range(0, len(text) or 1, 7)
    )


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, tokenizer_path, library
):
    assert bag(count_tokens(odd_documents, tokenizer_path)) == Counter(
        (doc_id, len((text or "").encode()), library(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert not count_tokens(no_documents, tokenizer_path).collect()


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_counts_query_matches_reference(spark, small_shop, library):
    assert bag(queries.token_counts(spark, small_shop)) == Counter(
        (doc_id, len(text.encode()), library(text), library(text) > 512)
        for doc_id, text in stored_rows(small_shop, "documents", "doc_id", "text")
    )
