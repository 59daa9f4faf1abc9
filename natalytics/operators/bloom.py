"""A split-block Bloom filter stored as a DataFrame, built with one aggregation and probed with a broadcast join.

A key hashes to one *block* of eight 64-bit words and sets one bit in each. At 16 bits per key, the false positive
rate is about 0.1%. The filter's size does not depend on how wide the keys are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from natalytics.functions.columns import named
from natalytics.operators.skew import Threshold
from natalytics.operators.staging import stage
from natalytics.session import driver_heap

# Maximum broadcast size of one filter's bit array, in bytes. Beyond this cap, more keys raise the false positive rate.
MAX_FILTER_BYTES = Threshold("spark.natalytics.maxBloomFilterBytes", 128 << 20)
# The driver holds several copies of a filter while it broadcasts it, and may broadcast several filters at once.
_HEAP_PER_BYTE = 128

_WORD_COLUMNS = tuple(f"_word{idx}" for idx in range(8))
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_BYTES_PER_KEY = 2


def _hash_columns(key: Column, size: int) -> dict[str, Column]:
    return {
        "_block": F.pmod(F.xxhash64(key), F.lit(size)),
        "_bits": F.xxhash64(key, F.lit(1)),
    }


def _bit_positions() -> dict[str, Column]:
    """Return the key's bit position in each word of its block, using six bits of its hash per word."""
    return {
        word: F.shiftright("_bits", 6 * idx).bitwiseAND(63).cast("int")
        for idx, word in enumerate(_WORD_COLUMNS)
    }


def _bits() -> dict[str, Column]:
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for word, position in _bit_positions().items()
    }


def _all_bits_set() -> Column:
    # One comparison for all words keeps the generated code of a scan with two filters short enough to be compiled.
    shifted = (
        F.call_function("shiftright", F.col(word), position)
        for word, position in _bit_positions().items()
    )
    return reduce(lambda acc, word: acc.bitwiseAND(word), shifted).bitwiseAND(1) == 1


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks for keys of type ``kind``. ``blocks`` holds only the non-empty blocks."""

    blocks: DataFrame
    size: int
    kind: DataType

    @classmethod
    def of(cls, df: DataFrame, key: str, count: int) -> BloomFilter:
        """Build a filter of the non-null keys in ``df``, sized for ``count`` keys. No keys are collected to the driver."""
        max_bytes = min(
            MAX_FILTER_BYTES.of(df.sparkSession),
            driver_heap(df.sparkSession) // _HEAP_PER_BYTE,
        )
        size = max(min(count * _BYTES_PER_KEY, max_bytes) // _BLOCK_BYTES, 1)
        hashed_df = df.where(F.col(key).isNotNull()).select(
            *named(_hash_columns(F.col(key), size))
        )
        words = {word: F.bit_or(mask) for word, mask in _bits().items()}
        blocks_df = hashed_df.groupBy(F.col("_block").alias("_number")).agg(
            *named(words)
        )
        return cls(
            F.broadcast(stage(blocks_df, "bloom-filter")), size, df.schema[key].dataType
        )

    def sift(self, df: DataFrame, on: str) -> DataFrame:
        """Keep the rows whose ``on`` value is in the filter, plus a few false positives, without a shuffle."""
        is_match = (F.col("_block") == F.col("_number")) & _all_bits_set()
        return (
            self._probes(df, on)
            .join(self.blocks, is_match, "left_semi")
            .drop("_block", "_bits")
        )

    def mark(self, df: DataFrame, on: str, name: str) -> DataFrame:
        """Add the column ``name``: true for the rows that `sift` keeps, otherwise false or null."""
        joined_df = self._probes(df, on).join(
            self.blocks, F.col("_block") == F.col("_number"), "left"
        )
        return joined_df.withColumn(name, _all_bits_set()).drop(
            "_block", "_bits", *self.blocks.columns
        )

    def _probes(self, df: DataFrame, on: str) -> DataFrame:
        # Cast to the filter's key type, since equal numbers of different widths hash differently.
        key = F.col(on).try_cast(self.kind)
        hashes = _hash_columns(key, self.size)
        return df.withColumns(
            hashes | {"_block": F.when(key.isNotNull(), hashes["_block"])}
        )
