"""Word shingling and one-permutation MinHash signatures."""

import math
from itertools import count

import numpy as np
import pyarrow as pa

from shoptrail.llm.blocks import Words, extend_hash, mix64, places, run_starts, scale

_EMPTY_BIN = np.iinfo(np.uint64).max
_DENSIFY_BATCH_SIZE = 8


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` consecutive words.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's :func:`shingle_set`, and each set's size."""
    words = Words.of(texts)
    hashes = words.hashes()
    positions = places(words.lengths)
    remaining = words.lengths[words.rows] - positions
    shingles = hashes
    for offset in range(1, width):
        extended = extend_hash(shingles, np.roll(hashes, -offset))
        shingles = np.where(remaining > offset, extended, shingles)
    is_complete = (remaining >= width) | (positions == 0)
    ends = np.cumsum(np.bincount(words.rows[is_complete], minlength=len(texts)))
    sorted_hashes = map(np.sort, np.split(shingles[is_complete], ends[:-1]))
    shingle_sets = [
        text_hashes[run_starts(text_hashes)] for text_hashes in sorted_hashes
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(text_hashes) for text_hashes in shingle_sets]
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, bins: int
) -> np.ndarray:
    """Compute one signature per set: the minimum hash in each of ``bins`` equal ranges.

    Empty bins are filled by optimal densification (Shrivastava, 2017). Each probes other bins in
    its own random order, which is the same for every set, and copies the first non-empty one.
    """
    signatures = np.full(len(sizes) * bins, _EMPTY_BIN, np.uint64)
    row_offsets = np.repeat(np.arange(len(sizes)) * bins, sizes)
    np.minimum.at(signatures, row_offsets + scale(shingles, bins), shingles)
    signatures = signatures.reshape(-1, bins)
    occupied = signatures != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    seeds = mix64(np.arange(1, bins + 1, dtype=np.uint64))[:, None]
    for attempt in count(0, _DENSIFY_BATCH_SIZE):
        if not len(rows):
            return signatures
        attempts = np.arange(attempt, attempt + _DENSIFY_BATCH_SIZE, dtype=np.uint64)
        probed_bins = scale(extend_hash(seeds, attempts), bins)[empty_bins]
        hits = occupied[rows[:, None], probed_bins]
        found = hits.any(axis=1)
        source_bins = probed_bins[found, hits[found].argmax(axis=1)]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH bucket per signature and band by hashing the band's index and values."""
    buckets = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = extend_hash(buckets, values)
    return buckets


def required_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the band count that limits false negatives at this similarity to ``miss_rate``."""
    band_miss_rate = 1 - similarity**band_rows
    return (
        math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        if band_miss_rate
        else 1
    )


def parity_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray, bitmap_words: int
) -> np.ndarray:
    """Build a bitmap of ``bitmap_words`` 64-bit words per set, where each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * bitmap_words
    bit_indices = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + scale(
        shingles, n_bits
    )
    return np.packbits(
        np.bincount(bit_indices, minlength=len(sizes) * n_bits) % 2
    ).view(np.int64)
