"""Text sanitisation: mask personal data (PII) and redact terms that could re-identify it.

Protected *entities* are detected by pattern matching: email and IP addresses, card and phone
numbers. Masking an entity is not enough if another term, such as a surname, rarely occurs without
it. A term's *disclosure* is the fraction of an entity's information content that it reveals in the
corpus (Sanchez and Batet, 2016): ``PMI(entity; term) / -log P(entity)``, which is 1 if the term
never occurs without the entity. The two *co-occur* in any text containing both, at any distance.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.blocks import map_blocks
from shoptrail.llm.entities import Span, find_entities
from shoptrail.llm.frames import broadcast_if_small, select_id_and_text, row_key
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize

_TERM = re.compile(r"[^\W_]+")
_COUNTING_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which terms are redacted and how they are generalised.

    Attributes:
        max_disclosure: Terms with a disclosure score at or above this threshold are redacted.
        min_texts: Minimum number of distinct texts in which an entity and a term must co-occur.
            With 1, a name that occurs only once is also redacted; higher values preserve rare
            words that co-occur by chance.
        stem: Length of the prefix kept when generalising a term. The rest is replaced with ``*``,
            as is common for postcodes.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem: int = 3

    def generalise(self, term: str) -> str:
        return term[: self.stem] + "*" if len(term) > self.stem else term

    def with_generalisations(self, terms: Iterable[str]) -> set[str]:
        distinct = set(map(str.lower, set(terms)))
        return distinct.union(map(self.generalise, distinct))


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Mask each entity and redact the terms that disclose it anywhere in the same text.

    A disclosing term is generalised if its generalisation is below the disclosure threshold, and
    removed otherwise. Texts without entities pass through unchanged and are not shuffled. Null
    texts become empty strings. Every input row produces an output row, even if its id is null or
    duplicated. Other columns are ignored.

    Returns:
        ``doc_id``, the sanitised ``text``, and ``spans`` sorted by start. Each span has a ``kind``
        (an entity kind, ``generalised`` or ``removed``) and ``start`` and ``end`` code point
        offsets into the original text.
    """
    texts = select_id_and_text(documents)
    pii_texts = materialize(_filter_texts_with_entities(texts))
    extracted = materialize(_extract_entities_and_terms(pii_texts, policy))
    # Entities that occur in the same texts have the same disclosure scores, so deduplicate them. A
    # contact directory then costs O(entities + terms) rather than O(entities * terms).
    entities = _frequent_entities(extracted, policy).dropDuplicates(["texts_hash"])
    # A pair's co-occurrence count cannot exceed the smaller of its two document frequencies.
    upper_bound = _disclosure_score(F.least("with_entity", "with_term"))
    cooccurrences = materialize(
        _entity_term_cooccurrences(texts, extracted, entities, policy).where(
            upper_bound >= policy.max_disclosure
        )
    )
    disclosures = _score_disclosures(cooccurrences, policy)
    risky_pairs = materialize(
        disclosures.where(F.col("disclosure") >= policy.max_disclosure)
    )
    risky_terms = materialize(
        cooccurrences.join(broadcast_if_small(risky_pairs), ["entity", "term"], "semi")
        .groupBy("digest")
        .agg(F.collect_set("term").alias("risky"))
    )

    def redact_row(row: dict) -> Iterable[dict]:
        text, spans = _redact_text(row["text"], set(row["risky"] or ()), policy)
        yield {"doc_id": row["doc_id"], "text": text, "spans": spans}

    def keep_if_no_entities(row: dict) -> Iterable[dict]:
        return [] if find_entities(row["text"]) else [{**row, "spans": []}]

    schema = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    annotated = pii_texts.join(broadcast_if_small(risky_terms), "digest", "left")
    return _flat_map(annotated, redact_row, schema).union(
        _flat_map(texts, keep_if_no_entities, schema)
    )


def term_disclosures(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the ``disclosure`` of each ``entity`` and ``term`` pair that meets ``min_texts``."""
    texts = select_id_and_text(documents)
    extracted = materialize(
        _extract_entities_and_terms(_filter_texts_with_entities(texts), policy)
    )
    return _score_disclosures(
        _entity_term_cooccurrences(
            texts, extracted, _frequent_entities(extracted, policy), policy
        ),
        policy,
    )


def _filter_texts_with_entities(texts: DataFrame) -> DataFrame:
    def keep_if_has_entities(row: dict) -> Iterable[dict]:
        return [row] if find_entities(row["text"]) else []

    pii_texts = _flat_map(texts, keep_if_has_entities, "doc_id long, text string")
    return pii_texts.select(row_key(), "text").select("key.*", "text")


def _extract_entities_and_terms(
    pii_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``digest``, ``copies`` (row count), ``entities`` and ``terms`` per distinct text."""

    def extract(row: dict) -> Iterable[dict]:
        spans = find_entities(row["text"])
        yield {
            "digest": row["digest"],
            "entities": {span.entity(row["text"]) for span in spans},
            "terms": _distinct_terms(row["text"], spans, policy),
        }

    extracted = _flat_map(
        pii_texts, extract, "digest binary, entities array<string>, terms array<string>"
    )
    return extracted.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.first("entities").alias("entities"),
        F.first("terms").alias("terms"),
    )


def _explode_mentions(extracted: DataFrame) -> DataFrame:
    return extracted.select("digest", "copies", F.explode("entities").alias("entity"))


def _frequent_entities(extracted: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``entity`` that occurs in at least ``policy.min_texts`` distinct texts.

    ``with_entity`` is its document frequency, and ``texts_hash`` is a hash of that set of texts.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    return (
        _explode_mentions(extracted)
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.array(*hashes).alias("texts_hash"),
        )
        .where(F.col("texts") >= policy.min_texts)
    )


def _entity_term_cooccurrences(
    texts: DataFrame, extracted: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per distinct text, ``entity`` and ``term``, with document frequencies."""

    def count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = Counter()
        for text in block["text"].to_pylist():
            counts.update(_distinct_terms(text, find_entities(text), policy))
        terms = pa.array(counts.keys(), pa.string())
        doc_freqs = pa.array(counts.values(), pa.int64())
        return pa.record_batch({"term": terms, "n": doc_freqs})

    text_terms = extracted.select("digest", F.explode("terms").alias("term"))
    term_doc_freqs = materialize(
        map_blocks(
            texts[["text"]], count_terms, "term string, n long", _COUNTING_BLOCK_BYTES
        )
        .join(
            broadcast_if_small(materialize(text_terms[["term"]].distinct())),
            "term",
            "semi",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("with_term"))
    )
    mentions = join_skewed_lookup(
        _explode_mentions(extracted), entities[["entity", "with_entity"]], "entity"
    )
    return (
        text_terms.join(broadcast_if_small(term_doc_freqs), "term")
        .join(broadcast_if_small(materialize(mentions)), "digest")
        .withColumn("documents", F.lit(texts.count()).cast("long"))
    )


def _score_disclosures(cooccurrences: DataFrame, policy: RedactionPolicy) -> DataFrame:
    return (
        cooccurrences.groupBy("entity", "term", "with_entity", "with_term", "documents")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= policy.min_texts)
        .select(
            "entity", "term", _disclosure_score(F.col("with_both")).alias("disclosure")
        )
    )


def _disclosure_score(cooccurrence_count: Column) -> Column:
    # Add one to the document count so that an entity in every document has non-zero information.
    information = F.log((F.col("documents") + 1) / F.col("with_entity"))
    return (information + F.log(cooccurrence_count / F.col("with_term"))) / information


def _distinct_terms(
    text: str, entities: list[Span], policy: RedactionPolicy
) -> set[str]:
    """Return all terms in a text, plus the unmasked fragments of terms that overlap an entity."""
    unmasked_terms = (
        [match[0] for match in _terms_outside_entities(text, entities)]
        if entities
        else []
    )
    return policy.with_generalisations(_TERM.findall(text) + unmasked_terms)


def _terms_outside_entities(text: str, entities: list[Span]) -> list[re.Match]:
    matches, start = [], 0
    for span in entities:
        matches += _TERM.finditer(text, start, max(start, span.start))
        start = max(start, span.end)
    return matches + list(_TERM.finditer(text, start))


def _redact_text(
    text: str, risky_terms: set[str], policy: RedactionPolicy
) -> tuple[str, list[Span]]:
    entities = find_entities(text)
    edits = [(span, f"[{span.kind.upper()}]") for span in entities]
    for match in _terms_outside_entities(text, entities) if risky_terms else ():
        if (term := match[0].lower()) in risky_terms:
            generalised = policy.generalise(term)
            kind, replacement = (
                ("removed", "[REMOVED]")
                if generalised in risky_terms
                else ("generalised", generalised)
            )
            edits.append((Span(kind, *match.span()), replacement))
    edits.sort(key=lambda edit: edit[0].start)
    parts, offset = [], 0
    for span, replacement in edits:
        if span.start >= offset:
            parts += text[offset : span.start], replacement
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]]), [span for span, _ in edits]


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(block: pa.RecordBatch) -> pa.RecordBatch:
        results = [result for row in block.to_pylist() for result in func(row)]
        return pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_blocks(df, process_block, schema)
