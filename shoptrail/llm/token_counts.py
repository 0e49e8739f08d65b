"""Exact token counts using a finite-state transducer, with long texts split across tasks.

Each chunk of text is represented as a *state map*, which maps every entry state of the transducer
to an exit state and the number of tokens emitted. Map composition is associative, so the chunks of
a text are processed independently and then combined with a parallel prefix scan.
"""

import re
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoptrail.llm.blocks import map_blocks
from shoptrail.llm.frames import select_id_and_text, repeat_rows
from shoptrail.llm.transducer import State, Transducer, compiled
from shoptrail.sources.files import SharedPath
from shoptrail.sources.scratch import materialize

# Whitespace after a non-whitespace character yields the same state regardless of earlier input.
_SYNC_POINT_PATTERN = re.compile(r"\S[ \t\r\n]")


class StateMap(NamedTuple):
    """A compact state map that avoids enumerating the entry states.

    Only the processing of ``head`` depends on the entry state. After it, all runs converge, emit
    ``tokens`` more tokens and end in the state whose fields are stored in ``exit``. If the runs
    never converge, ``exit`` is None.
    """

    head: str
    tokens: int
    exit: list[str] | None


_STATE_MAP_TYPE = (
    StructType()
    .add("head", StringType())
    .add("tokens", LongType())
    .add("exit", ArrayType(StringType()))
)
_INITIAL_STATE_MAP = StateMap("", 0, list(State()))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 1 << 16,
    fan_in: int = 256,
) -> DataFrame:
    """Count each text's tokens as the tokenizer would, without adding special tokens.

    A special token that appears literally in a text counts as one token. Null and empty texts have
    zero tokens. Every row is counted separately, even if its id is null or duplicated. Other
    columns are ignored.

    Args:
        tokenizer_path: Any Spark-readable path to the JSON file of a byte-level BPE tokenizer.
        chunk_chars, fan_in: See :func:`running_token_counts`. They do not affect the counts.

    Returns:
        ``doc_id``, ``n_bytes`` (in UTF-8) and ``n_tokens``.
    """
    running_counts = running_token_counts(
        documents, tokenizer_path, chunk_chars, fan_in
    )
    return running_counts.where("chunk = chunks - 1").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def running_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 1 << 16,
    fan_in: int = 256,
) -> DataFrame:
    """For each chunk, return the token count of the text truncated at the end of that chunk.

    Only multi-chunk texts are shuffled. Each scan step composes ``fan_in`` state maps. With the
    defaults, two levels of steps cover Spark's maximum string length.

    Returns:
        ``doc_id``, the whole text's ``n_bytes`` and ``chunks``, the zero-based ``chunk`` index, and
        ``n_tokens``.
    """
    spark = documents.sparkSession
    tokenizer_json = SharedPath(spark, tokenizer_path).read_text()
    compiled(
        tokenizer_json
    )  # Fail fast on an unsupported tokenizer, before any task starts.
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    texts = select_id_and_text(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_long = F.length("text") > chunk_chars
    short_texts = texts.where(~is_long).withColumns(
        {"chunks": F.lit(1), "chunk": F.lit(0)}
    )
    chunk_array = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = (
        texts.where(is_long)
        .select(
            "doc_id",
            "n_bytes",
            F.sha2("text", 256).alias("digest"),
            chunk_array.alias("pieces"),
        )
        .withColumn("chunks", F.size("pieces"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "digest",
            "chunks",
            "posexplode(pieces) AS (chunk, text)",
        )
        .repartition("doc_id", "digest", "chunk")
    )
    columns = ["doc_id", "n_bytes", "chunks", "chunk", "n_tokens"]
    long_text_counts = _prefix_scan(
        _with_state_maps(chunks, tokenizer_bc), tokenizer_bc, fan_in
    )
    return _with_state_maps(short_texts, tokenizer_bc)[columns].unionByName(
        long_text_counts[columns]
    )


def build_state_map(transducer: Transducer, text: str) -> StateMap:
    """Build a chunk's state map independently of the preceding text."""
    sync_point = _SYNC_POINT_PATTERN.search(text)
    if not sync_point:
        return StateMap(text, 0, None)
    state, _ = transducer.run(State(), sync_point[0])
    state, n_tokens = transducer.run(state, text[sync_point.end() :])
    return StateMap(text[: sync_point.end()], n_tokens, list(state))


def compose_state_maps(
    transducer: Transducer, first: StateMap, second: StateMap
) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return StateMap(first.head + second.head, second.tokens, second.exit)
    state, n_tokens = transducer.run(State(*first.exit), second.head)
    return StateMap(
        first.head, first.tokens + n_tokens + second.tokens, second.exit or list(state)
    )


def _total(transducer: Transducer, prefix: StateMap) -> int:
    return prefix.tokens + transducer.finish(State(*prefix.exit))


def _with_state_maps(chunks: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Replace each chunk's text with its state ``map``, and set ``n_tokens`` for first chunks."""

    def process_block(block: pa.RecordBatch) -> pa.RecordBatch:
        transducer = compiled(tokenizer_bc.value)
        state_maps = [
            build_state_map(transducer, text) for text in block["text"].to_pylist()
        ]
        totals = [
            (
                None
                if chunk_index
                else _total(
                    transducer,
                    compose_state_maps(transducer, _INITIAL_STATE_MAP, state_map),
                )
            )
            for chunk_index, state_map in zip(block["chunk"].to_pylist(), state_maps)
        ]
        return (
            block.drop_columns("text")
            .append_column("map", pa.array(state_maps, to_arrow_type(_STATE_MAP_TYPE)))
            .append_column("n_tokens", pa.array(totals, pa.int64()))
        )

    new_fields = [
        StructField("map", _STATE_MAP_TYPE),
        StructField("n_tokens", LongType()),
    ]
    return map_blocks(
        chunks, process_block, StructType([*chunks.drop("text").schema, *new_fields])
    )


def _prefix_scan(
    state_maps: DataFrame, tokenizer_bc: Broadcast, fan_in: int
) -> DataFrame:
    """Compose the maps in each span of chunks, scan across a text's spans, then within each."""

    def compose(first: StateMap, second: StateMap) -> StateMap:
        return compose_state_maps(compiled(tokenizer_bc.value), first, second)

    def exclusive_scan(span_maps: list[StateMap]) -> list[StateMap]:
        return list(accumulate(span_maps[:-1], compose, initial=_INITIAL_STATE_MAP))

    def compute_running_totals(
        entry_map: StateMap, chunk_maps: list[StateMap]
    ) -> list[int]:
        prefixes = list(accumulate(chunk_maps, compose, initial=entry_map))[1:]
        return [_total(compiled(tokenizer_bc.value), prefix) for prefix in prefixes]

    arrow_udf = partial(F.udf, useArrow=True)
    compose_udf = arrow_udf(
        lambda chunk_maps: reduce(compose, chunk_maps), _STATE_MAP_TYPE
    )
    text_key = F.struct("doc_id", "n_bytes", "chunks", "digest").alias("text")
    spans = materialize(
        state_maps.groupBy(text_key, "chunk", "map")
        .agg(F.count("*").alias("rows"))
        .groupBy("text", "rows", F.expr(f"chunk DIV {fan_in}").alias("span"))
        .agg(_collect_sorted_maps("chunk").alias("maps"))
        .withColumn("map", compose_udf("maps"))
    )
    entry_maps = (
        spans.groupBy("text")
        .agg(_collect_sorted_maps("span").alias("maps"))
        .withColumn(
            "entries", arrow_udf(exclusive_scan, ArrayType(_STATE_MAP_TYPE))("maps")
        )
        .selectExpr("text", "posexplode(entries) AS (span, entry)")
    )
    running_counts = (
        spans.join(entry_maps, ["text", "span"])
        .withColumn(
            "totals",
            arrow_udf(compute_running_totals, ArrayType(LongType()))("entry", "maps"),
        )
        .selectExpr("text.*", "rows", "span", "posexplode(totals) AS (place, n_tokens)")
        .withColumn("chunk", (F.col("span") * fan_in + F.col("place")).cast("int"))
    )
    return repeat_rows(running_counts, "rows")


def _collect_sorted_maps(order_by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, "map")))["map"]
