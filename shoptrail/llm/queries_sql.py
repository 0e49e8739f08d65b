"""DuckDB SQL reference versions of some :mod:`shoptrail.llm.queries`, not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

from shoptrail.llm.queries import BLOCKED_PATTERNS, SITES


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _shingles_sql(table: str, key: str, text: str) -> str:
    """Build a subquery for each row's distinct five-word ``shingle`` values and set ``size``."""
    return rf"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
        SELECT DISTINCT {key}, unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
        FROM (SELECT {key}, regexp_extract_all({text}, '[^ \t-\r]+') AS words FROM {table})
        WHERE len(words) > 0))"""


def _phrases_sql(table: str, key: str) -> str:
    """Build a subquery for each row's lower-cased ``words``, also as a space-padded ``phrase``."""
    return rf"""(
    SELECT {key}, regexp_extract_all(lower(text), '[^ \t-\r]+') AS words,
        ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM {table})"""


EXACT_DUPLICATES = """SELECT doc_id, max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATES = f"""WITH RECURSIVE
sets AS MATERIALIZED {_shingles_sql("documents", "doc_id", _ascii_lower_sql("text"))},
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other FROM sets one JOIN sets other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id"""

BENCHMARK_LEAKS = f"""WITH found AS (
    SELECT doc_id, item_id, count(*) / items.size AS share
    FROM {_shingles_sql("documents", "doc_id", "lower(text)")}
        JOIN {_shingles_sql("benchmark", "item_id", "lower(text)")} items USING (shingle)
    GROUP BY doc_id, item_id, items.size HAVING 100 * count(*) >= 80 * items.size
    UNION ALL SELECT doc_id, item_id, 1
    FROM {_phrases_sql("documents", "doc_id")} texts JOIN {_phrases_sql("benchmark", "item_id")} items
        ON len(texts.words) > len(items.words) AND contains(texts.phrase, items.phrase)
    WHERE len(items.words) BETWEEN 1 AND 4)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = f"""WITH addresses AS (
    SELECT page_id, coalesce(regexp_extract(url, '(?s)://(.*)', 1), '') AS address FROM pages),
parts AS (
    SELECT *, {_ascii_lower_sql("regexp_extract(address, '^[^/?#]*')")} AS host,
        regexp_extract(address, '^[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract_all({_ascii_lower_sql("address")}, '[a-z0-9]+') AS tokens
    FROM addresses)
SELECT page_id, host, path, site || start AS rule,
    coalesce(ruling, CASE WHEN sign IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    CASE WHEN site IS NULL THEN sign END AS pattern
FROM parts
    LEFT JOIN (VALUES {", ".join(map(str, SITES))}) AS sites(site, start, ruling)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    LEFT JOIN unnest({list(BLOCKED_PATTERNS)}) AS signs(sign) ON contains(tokens, trim(sign, '^'))
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(site || start) DESC, length(sign) DESC, sign DESC) = 1"""
