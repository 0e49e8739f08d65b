"""A log-frequency Bloom filter (Talbot and Osborne, 2007), made of independent shards.

A key with count c has *level* ``1 + floor(log2 c)`` and is inserted once for each level up to that.
A lookup probes successive levels until the first miss, so it never underestimates the level.

The upper 32 bits of a 64-bit key select the shard. The lower 32 bits, the *fingerprint*, select the
bits within the shard, so only the fingerprint needs to be sent to it.

The filter is blocked: an entry sets one bit in each word of a single cache line (Putze, Sanders and
Singler, 2007), so a probe costs one memory read regardless of the filter size.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

from shoptrail.llm.blocks import extend_hash, mix64, scale

# These settings give a false positive rate of about 1%.
BITS_PER_ENTRY = 10
_LINE_WORDS = 8
_WORD_BITS = 64
_LINE_BYTES = _LINE_WORDS * _WORD_BITS // 8
_MIN_BYTES, _MAX_LEVEL = 1024, 63


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key as a signed integer. This is idempotent."""
    return keys.astype(np.int32)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels.astype(np.float64)) - 0.5, 0.0)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from distinct keys, sized for the target false positive rate."""
    levels = quantise(counts)
    num_bytes = max(_MIN_BYTES, int(levels.sum()) * BITS_PER_ENTRY // 8)
    bits = np.zeros((ceil(num_bytes / _LINE_BYTES), _LINE_WORDS, _WORD_BITS), bool)
    for level in range(1, levels.max(initial=0) + 1):
        line_indices, bit_offsets = _bit_positions(
            keys[levels >= level], level, len(bits)
        )
        bits[line_indices[:, None], np.arange(_LINE_WORDS), bit_offsets] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class FrequencyFilter:
    """Concatenated shards, each covering an equal key range, and their sizes in bytes."""

    content: np.ndarray
    sizes: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated level, or 0 if the key is not found."""
        shards = scale(keys, len(self.sizes))
        cache_lines = self.content.reshape(-1, _LINE_BYTES)
        line_counts = self.sizes // _LINE_BYTES
        shard_offsets = np.cumsum(line_counts) - line_counts
        levels = np.zeros(len(keys), np.int8)
        active = np.flatnonzero(self.sizes[shards])
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active):
                break
            line_indices, bit_offsets = _bit_positions(
                keys[active], level, line_counts[shards[active]]
            )
            words = cache_lines.take(
                shard_offsets[shards[active]] + line_indices, axis=0
            ).view("<u8")
            words >>= bit_offsets
            active = active[(words.astype(np.uint8) & 1).all(axis=1)]
            levels[active] = level
        return levels


def _bit_positions(
    keys: np.ndarray, level: int, num_lines: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each key's cache line index and per-word bit offsets for the given level."""
    hashes = extend_hash(fingerprints(keys).astype(np.uint64), np.uint64(level))
    bit_offsets = mix64(hashes).astype("<u8", copy=False).view(np.uint8) & (
        _WORD_BITS - 1
    )
    return scale(hashes, num_lines), bit_offsets.reshape(-1, _LINE_WORDS)
