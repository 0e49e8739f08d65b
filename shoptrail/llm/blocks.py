"""Helpers for tokenizing and processing documents with NumPy in size-bounded blocks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 20
ROW_BYTES = 256

_applications_with_package: set[str] = set()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows, each with about ``block_bytes`` of ``text``."""
    _ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
            starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
            for start, end in pairwise([*starts, len(batch)]):
                yield func(batch.slice(start, end - start))
            # Workers are reused across tasks and would otherwise retain their peak allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable by local workers from a checkout. Clusters use --py-files."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    package_dir = Path(__file__).resolve().parents[1]
    if (
        is_local
        and package_dir.is_dir()
        and sc.applicationId not in _applications_with_package
    ):
        sc.addFile(str(package_dir), recursive=True)
        _applications_with_package.add(sc.applicationId)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, split on ASCII whitespace with A-Z lowercased."""

    vocabulary: pa.Array
    ids: np.ndarray  # Vocabulary index of each word.
    rows: np.ndarray  # Source row index of each word.
    lengths: np.ndarray  # Word count of each text.

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        lengths = np.bincount(row_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), row_indices, lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of the 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hash(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and its last item."""
    return mix64(prefix_hash * np.uint64(0x9E3779B97F4A7C15) + item_hash)


def scale(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to ``range(size)``, preserving order. ``size`` must be below 2**32."""
    shift = np.uint64(32)
    return (((hashes >> shift) * np.asarray(size, np.uint64)) >> shift).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
