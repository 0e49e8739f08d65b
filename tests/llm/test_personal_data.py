"""Test PII detection and term redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from shoptrail.llm import frames, queries
from shoptrail.llm.entities import KINDS, find_entities
from shoptrail.llm.personal_data import RedactionPolicy, sanitise, term_disclosures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    stored_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

CORPUS = [
    (0, "ask Thornby at Qux by mail: t@example.org today"),
    (1, "T@example.org is how to ask thornby of Qux" + " today" * 50 + ", Thornby"),
    (2, "ask once at 10.0.0.1 or +1 (555) 010-0000, card 4111 1111 1111 1111"),
    *((n, f"how to ask by mail is of those {n} at today") for n in range(3, 60)),
]


def expected_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def expected_term_spans(texts):
    """Yield the term spans to sanitise in each text, using entity-term co-occurrence counts."""

    def generalise(term):
        return term[:3] + "*" if len(term) > 3 else term

    def discloses(entity, term):
        total = len(texts) + 1
        pmi = math.log(
            total
            * pair_counts[entity, term]
            / entity_counts[entity]
            / term_counts[term]
        )
        return pmi / math.log(total / entity_counts[entity]) >= 0.9

    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    parsed = []
    for text in texts:
        masked, entities = text, {span.entity(text) for span in find_entities(text)}
        for _, start, end in find_entities(text):
            masked = masked[:start] + " " * (end - start) + masked[end:]
        terms = {term.lower() for term in re.findall(r"[^\W_]+", f"{text} {masked}")}
        terms |= set(map(generalise, terms))
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update((entity, term) for entity in entities for term in terms)
        parsed.append((masked, entities))
    for masked, entities in parsed:
        spans = []
        for match in re.finditer(r"[^\W_]+", masked):
            term = match[0].lower()
            if any(discloses(entity, term) for entity in entities):
                must_remove = any(
                    discloses(entity, generalise(term)) for entity in entities
                )
                spans.append(
                    ("removed" if must_remove else "generalised", *match.span())
                )
        yield spans


def test_detectors_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"a_@@....  -+()😀٣\n",
        "1",
        "0",
        "255",
        "256",
        "0042",
        "4111",
        "1.2",
        "b.c",
        "+49",
    ]
    kind_counts = Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert find_entities(text) == expected_spans(text), repr(text)
        kind_counts.update(span.kind for span in find_entities(text))
    assert set(kind_counts) == set(KINDS)


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 b@example.org"
    assert find_entities(text) == [("email", len(text) - 13, len(text))]


def test_disclosing_terms_are_generalised_or_removed(spark):
    rows = sorted(sanitise(make_documents_df(spark, CORPUS)).collect())
    assert [row.text for row in rows] == [
        "ask tho* at [REMOVED] by mail: [EMAIL] today",
        "[EMAIL] is how to ask tho* of [REMOVED]" + " today" * 50 + ", tho*",
        "ask [REMOVED] at [IP] [REMOVED] [PHONE], [REMOVED] [CARD]",
        *(text for _, text in CORPUS[3:]),
    ]
    assert rows[0].spans == [
        ("generalised", 4, 11),
        ("removed", 15, 18),
        ("email", 28, 41),
    ]


def test_disclosure_is_pmi_normalised_by_information_content(spark):
    documents_df = make_documents_df(spark, [*CORPUS, CORPUS[2]])
    rows = term_disclosures(documents_df, RedactionPolicy(min_texts=2)).collect()
    assert {row.entity for row in rows} == {"email:t@example.org"}
    disclosure_by_term = {row.term: row.disclosure for row in rows}
    assert disclosure_by_term["thornby"] == pytest.approx(1)
    assert disclosure_by_term["tho*"] == pytest.approx(
        math.log(62 / 59) / math.log(62 / 2)
    )


def test_disclosure_is_independent_of_distance_to_entity(spark):
    body = " today" * 200
    pii_rows = [
        (0, f"Thornby Qux{body} t@example.org"),
        (1, f"Thornby{body} Qux t@example.org"),
        (2, f"t@example.org{body} Qux Thornby"),
    ]
    documents_df = make_documents_df(spark, [*pii_rows, *CORPUS[3:]])
    assert [row.text for row in sorted(sanitise(documents_df).collect())[:3]] == [
        f"tho* [REMOVED]{body} [EMAIL]",
        f"tho*{body} [REMOVED] [EMAIL]",
        f"[EMAIL]{body} [REMOVED] tho*",
    ]
    disclosure_by_term = {
        row.term: row.disclosure for row in term_disclosures(documents_df).collect()
    }
    assert (
        disclosure_by_term["thornby"] == disclosure_by_term["qux"] == pytest.approx(1)
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_sanitised_terms_match_brute_force_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = [generate_text(n, 60) for n in range(300)]
    for n in range(120):
        person_id = rng.choice([0, 0, 0, 1, 2, 3, 4])
        name = f"name{person_id}" if rng.random() < 0.9 else ""
        suffix = rng.choices(
            [f"name{person_id}@example.org", f"glued10.0.0.{person_id}", ""], [8, 1, 1]
        )[0]
        texts[n] = f"{name} {texts[n]} {suffix}"
    contact_list = " ".join(f"member{n} m{n}@example.org" for n in range(50))
    texts += [
        *texts[:10],
        contact_list,
        f"{contact_list} name1@example.org",
        "lone10.9.9.9",
    ]
    rows = sorted(sanitise(make_documents_df(spark, enumerate(texts))).collect())
    term_spans = [
        [span for span in row.spans if span.kind not in KINDS] for row in rows
    ]
    assert term_spans == list(expected_term_spans(texts))


def test_overlapping_entities_are_masked_once(spark):
    documents_df = make_documents_df(spark, [(1, "é +1 10.20.30.40 5 end")])
    row = sanitise(documents_df, RedactionPolicy(min_texts=2)).first()
    assert (row.text, row.spans) == ("é [PHONE] end", [("phone", 2, 18), ("ip", 5, 16)])


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = sanitise(odd_documents).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (n, text or "") for n, text in EDGE_CASE_ROWS
    )
    assert not any(row.spans for row in rows)
    assert not sanitise(no_documents).collect()


def test_personal_data_spans_query_matches_reference(spark, medium_shop):
    texts = dict(stored_rows(medium_shop, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, medium_shop).collect()
    n_term_spans = 0
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = expected_spans(texts[row.doc_id])
        serialised_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span.startswith(KINDS)] == serialised_spans
        assert base_spans or not spans
        n_term_spans += len(spans) - len(base_spans)
    assert n_term_spans
