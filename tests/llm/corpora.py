"""Synthetic test corpora and reference implementations of word splitting and shingling."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row score kept label size rate copy domain words hash bucket node chunk n_tokens count "
    "digest metadata spans record members"
).split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words. Different seeds rarely share a phrase."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text, positions, prefix="x"):
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)
    )


# Covers null, empty and long texts, null IDs, and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, generate_text(5, 30_000)),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 60)),
    (9, generate_text(6, 60)),
    (10, "Ünïcode 語 😀 \x00 mixed\u00a0Case"),
    (None, generate_text(11, 60)),
    (None, None),
    (2**63 - 1, generate_text(12, 60)),
    (-(2**63), generate_text(13, 60)),
]


def make_df(spark, rows, **dtypes):
    columns = list(zip(*rows)) or [[] for _ in dtypes]
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(dtypes.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def make_documents_df(spark, rows):
    return make_df(spark, list(rows), doc_id="int64", text="string")


def make_labels_df(spark, rows):
    return make_df(spark, list(rows), doc_id="int64", label="int64")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def bag(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def split_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def shingles_of(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}
