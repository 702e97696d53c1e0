"""Prefiltering to avoid shuffling wide rows when there are too many join keys to broadcast.

The keys are stored in a blocked Bloom filter that sets all bits of a key in one 64-bit word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is a table of at most MAX_WORDS rows,
built by an aggregation and applied with a broadcast join. It has no false negatives, and an exact join removes the
false positives, so its size affects only how many rows are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.logic import holds
from clausegrid.operators.common.parallelism import is_small_input
from clausegrid.sources.scratch import materialize

# Up to this size on disk, shuffling the input is faster than building a prefilter.
MAX_UNSIFTED_BYTES = 256 << 20
# Up to this many keys are broadcast directly, without a Bloom filter.
MAX_EXACT_KEYS = 200_000
MAX_WORDS = 1 << 23
# Gives a false positive rate of about 1 in 200. The rate increases beyond 4 * MAX_WORDS keys.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def should_prefilter(rows: DataFrame) -> bool:
    return not is_small_input(rows, MAX_UNSIFTED_BYTES)


class KeyPrefilter:
    """Filters rows against the keys of a materialized DataFrame. The key columns must have the same name and type.

    Duplicate keys are allowed. Null keys never match.
    """

    def __init__(self, materialized_df: DataFrame, key: str):
        self._key = key
        self._keys = materialized_df.select(key)
        self._words = None
        if (num_keys := materialized_df.count()) > MAX_EXACT_KEYS:
            self._size = min(num_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
            bloom_words = self._keys.groupBy(self._word().alias("_word")).agg(
                F.bit_or(self._mask()).alias("_bits")
            )
            self._words = materialize(bloom_words)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus possible false positives, without a shuffle."""
        if self._words is None:
            return rows.join(F.broadcast(self._keys), self._key, "left_semi")
        return self._sifted(rows, True)

    def only(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key (semi join). Only candidate rows are shuffled."""
        candidates = self.candidates(rows)
        return (
            candidates
            if self._words is None
            else candidates.join(self._keys, self._key, "left_semi")
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows without a matching key (anti join).

        False positives are identified from the key column alone and recovered with a second prefilter, which requires
        reading the rows twice. This lets excluded rows be dropped at scan time, however many there are.
        """
        if self._words is None:
            return rows.join(F.broadcast(self._keys), self._key, "left_anti")
        false_positives = materialize(
            self.candidates(rows.select(self._key)).join(
                self._keys, self._key, "left_anti"
            )
        )
        return self._sifted(rows, False).unionByName(
            KeyPrefilter(false_positives, self._key).only(rows)
        )

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        probed = rows.withColumn("_word", self._word()).join(
            F.broadcast(self._words), "_word", "left"
        )
        might_contain = F.isnotnull(self._key) & holds(
            F.col("_bits").bitwiseAND(self._mask()) == self._mask()
        )
        return probed.filter(might_contain if keep_matches else ~might_contain).drop(
            "_word", "_bits"
        )

    def _word(self) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(self._key), 6 * _BITS_PER_KEY) % self._size
        )

    def _mask(self) -> Column:
        bit_positions = (
            F.shiftright(F.xxhash64(self._key), 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
