"""A Bloom filter that prefilters rows without a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import all_of, bit_mask
from kinfold.limits import BROADCAST_BYTES
from kinfold.sources.scratch import checkpoint

# Each filter row has four words, and a key sets one bit in each. The false positive rate is about 1 in 300
# at 16 keys per row, and approaches 100% at 256.
_WORDS = 4
_KEYS_PER_ROW = 16
_MOST_KEYS_PER_ROW = 256


def _max_filter_rows(keys: DataFrame) -> int:
    return BROADCAST_BYTES.of(keys) // (8 * _WORDS + 8)


class BloomFilter:
    """A size-bounded Bloom filter over `num_keys` keys, for tables with the same key column names and types.

    There are no false negatives, but false positives are possible. Rows with equal keys get the same result.
    """

    def __init__(self, keys: DataFrame, num_keys: int) -> None:
        key_hash = F.xxhash64(*keys.columns)
        row_index = F.pmod(
            F.shiftright(key_hash, 6 * _WORDS),
            min(num_keys // _KEYS_PER_ROW + 1, _max_filter_rows(keys)),
        )
        masks = {
            f"_word_{word}": bit_mask(F.shiftright(key_hash, 6 * word))
            for word in range(_WORDS)
        }
        # Repartition first: shuffling raw keys is cheaper than shuffling each task's sparse partial filter.
        partitioned_keys = keys.repartition(row_index).withColumn(
            "_sieve_row", row_index
        )
        filter_rows = checkpoint(
            partitioned_keys.groupBy("_sieve_row").agg(
                *(F.bit_or(mask).alias(name) for name, mask in masks.items())
            )
        )
        all_bits_set = all_of(
            F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()
        )
        self._rows = F.broadcast(filter_rows)
        self._passes = (row_index == F.col("_sieve_row")) & all_bits_set

    @staticmethod
    def can_hold(keys: DataFrame, num_keys: int) -> bool:
        """Return whether a filter can hold `num_keys` keys without becoming saturated."""
        return num_keys < _max_filter_rows(keys) * _MOST_KEYS_PER_ROW

    def passing(self, df: DataFrame) -> DataFrame:
        return df.join(self._rows, self._passes, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        return df.join(self._rows, self._passes, "left_anti")
