"""A blocked Bloom filter as a table (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).

A value sets one bit in each of the eight words of a single 512-bit block. So the filter is built by one
aggregation, and probed by one join on the number of the block. Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 64 << 20
_WORDS, _BLOCK_BYTES = 8, 64


@dataclass(frozen=True)
class BlockedBloomFilter:
    """``blocks`` has a row (``block``, ``words``) for each of the ``size`` blocks that is not empty."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        values: DataFrame,
        bits_per_value: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BlockedBloomFilter:
        """The filter of a one-column table. Sixteen bits per value let about one other value in a thousand pass.

        It never has more than ``max_bytes``, so it can be broadcast. More values only let more others pass.
        """
        value = F.col(values.columns[0])
        size = max(
            min(ceil(values.count() * bits_per_value / 8), max_bytes) // _BLOCK_BYTES, 1
        )
        words = F.array(*[F.bit_or(mask) for mask in _bit_masks(value)])
        return cls(
            values.groupBy(_block_index(value, size).alias("block")).agg(
                words.alias("words")
            ),
            size,
        )

    def probe(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add a column ``name`` that is false only if the row's value is certainly not in the filter."""
        value = rows[column]
        joined = rows.join(
            F.broadcast(self.blocks),
            _block_index(value, self.size) == self.blocks["block"],
            "left",
        )
        bits = [
            self.blocks["words"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bit_masks(value))
        ]
        return joined.select(
            rows["*"], F.coalesce(reduce(and_, bits), F.lit(False)).alias(name)
        )


def _block_index(value: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(size))


def _bit_masks(value: Column) -> list[Column]:
    second_hash = F.xxhash64(F.xxhash64(value))
    positions = [
        F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
