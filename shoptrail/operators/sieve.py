"""A Bloom filter for pruning non-matching rows before a shuffle join.

Once the join keys are too large to broadcast, a join shuffles the entire large table, even if few
of its rows match. A Bloom filter of the keys has a bounded size, so it can always be broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter table. Each key sets two bits in a single word.
MAX_WORDS = 1 << 19


class BloomFilter:
    """A null-safe Bloom filter over the ``keys`` columns of a DataFrame.

    It has no false negatives, but the false positive rate grows as it fills up, so it must be
    followed by an exact comparison. The source DataFrame is re-evaluated on every use and should
    be cheap to read.
    """

    def __init__(self, df: DataFrame, *keys: str):
        key_hash = F.xxhash64(F.lit("sieve"), *keys)
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), bit_pos.bitwiseAND(63).cast("int")
            )
            for bit_pos in (F.shiftright(key_hash, 40), F.shiftright(key_hash, 48))
        )
        word_index = F.pmod(key_hash, F.lit(MAX_WORDS))
        mask = first_bit.bitwiseOR(second_bit)
        words = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        self._words = F.broadcast(words)
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter. Key column types must match the source's."""
        return df.join(self._words, self._passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self._words, self._passes, "left_anti")

    def flagged(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter."""
        joined = df.join(self._words, self._passes, "left")
        return joined.withColumn(name, F.isnotnull("_word")).drop("_word", "_bits")
