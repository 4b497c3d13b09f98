"""A blocked Bloom filter built with DataFrame operations (Putze, Sanders and Singler, 2007).

Each key hashes to one 512-bit block, the size of a cache line, and sets one bit in each of the
block's eight words. The filter is a table with one row per block. It is built by aggregation and
probed with a broadcast join on the block number, so the probe side is never shuffled.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# 64 MiB. Exceeding capacity raises the false positive rate but never causes false negatives.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. ``blocks`` has at most ``block_count`` rows, bounding the broadcast size."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        key_count: int,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter on column ``key``. 16 bits per key gives about 0.1% false positives."""
        block_count = min(key_count * bits_per_key // _BLOCK_BITS + 1, max_blocks)
        word_aggs = [
            F.bit_or(_bit_for_word(i)).alias(f"_word_{i}")
            for i in range(_WORDS_PER_BLOCK)
        ]
        by_block = _add_hash_columns(df, key, block_count).groupBy(
            F.col("_block").alias("_number")
        )
        return cls(by_block.agg(*word_aggs), block_count)

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return all matching rows plus false positives. ``key`` must have the build key's type."""
        bit_checks = [
            F.col(f"_word_{i}").bitwiseAND(_bit_for_word(i)) != 0
            for i in range(_WORDS_PER_BLOCK)
        ]
        join_condition = reduce(
            operator.and_, bit_checks, F.col("_block") == F.col("_number")
        )
        probes = _add_hash_columns(df, key, self.block_count)
        return probes.join(F.broadcast(self.blocks), join_condition, "left_semi").drop(
            "_block", "_bits"
        )


def _add_hash_columns(df: DataFrame, key: str, block_count: int) -> DataFrame:
    block_index = F.pmod(F.xxhash64(key), F.lit(block_count))
    return df.withColumns(
        {"_block": block_index, "_bits": F.xxhash64(F.lit("bits"), key)}
    )


def _bit_for_word(word_index: int) -> Column:
    """Return the key's single-bit mask for a word, selected by six bits of its second hash."""
    bit_index = F.shiftrightunsigned("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
