"""Count item co-occurrences without exploding each basket into one row per pair.

Items are ranked by frequency and grouped into blocks of consecutive ranks, which partitions the co-occurrence matrix
into square tiles. A tile receives only the basket items in its two blocks. The cost therefore scales with the pairs
that occur, not with catalogue size, and a basket containing every item is distributed across all tiles. Each task
streams a tile's baskets into fixed-size counters and emits only candidate frequent pairs. Hot tiles, which receive
nearly every basket, are salted into slices whose partial counts Spark then sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import integer_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

MIN_BLOCK, MAX_BLOCK = 1 << 7, 1 << 11
ITEMS_PER_TASK = 1 << 20
_PAIRS_PER_STEP = 1 << 18
_TILE_COLUMNS = ("lower", "higher", "slice", "floor")

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Baskets:
    """Baskets filtered to frequent items: those that occur in at least ``min_count`` baskets.

    ``items`` has each frequent ``item``, its zero-based ``rank`` and its number of ``baskets``. ``contents`` has each
    deduplicated ``basket``, its ``weight`` (the number of identical baskets) and its sorted ``ranks``, which take four
    bytes per frequent item regardless of the number of lines.
    """

    total: int
    min_count: int
    items: DataFrame
    contents: DataFrame


def collect_baskets(
    lines: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    min_support: float = 0.0,
) -> Baskets:
    """Group lines into baskets, keeping items found in at least ``min_count`` baskets and a ``min_support`` fraction."""
    basket_items = materialize(
        lines.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
    )
    basket_count = F.countDistinct("basket")
    total, min_support_count = basket_items.agg(
        basket_count,
        F.ceil(basket_count * F.lit(min_support).cast("decimal(18,17)")).cast("bigint"),
    ).first()
    min_count = max(min_count, min_support_count)

    frequent = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )
    ranked = with_row_number(frequent, "rank", [F.desc("baskets"), "item"], start=0)
    items = materialize(ranked.withColumn("rank", F.col("rank").cast("int")))
    encoded = lookup_join(
        basket_items, items.select("item", "rank"), ["item"], spread_by="basket"
    )
    contents = encoded.groupBy("basket").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    by_itemset = contents.filter(F.size("ranks") > 1).groupBy("ranks")
    return Baskets(
        total,
        min_count,
        items,
        by_itemset.agg(F.min("basket").alias("basket"), F.count("*").alias("weight")),
    )


def find_frequent_pairs(
    baskets: Baskets, *, block: int | None = None, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Return the ranks (``low``, ``high``) and exact ``count`` of every pair in at least ``min_count`` baskets."""
    block = block or _choose_block_size(baskets.items)

    def count_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(block * block, np.int64)
        for (low_block, high_block, _, threshold), tile_batches in groupby(
            _split_batches_by_tile(batches), key=itemgetter(0)
        ):
            cells = _accumulate_pair_counts(
                counters, block, (batch for _, batch in tile_batches)
            )
            frequent = cells[counters[cells] >= threshold]
            low, high = (
                np.divmod(frequent, block)
                + block * np.array([[low_block], [high_block]])
            ).astype(np.int32)
            yield pa.record_batch({"low": low, "high": high, "n": counters[frequent]})
            counters[cells] = 0

    counts = partition_baskets_by_tile(baskets, block, items_per_task).mapInArrow(
        count_tile_pairs, "low int, high int, n bigint"
    )
    return (
        counts.groupBy("low", "high")
        .agg(F.sum("n").alias("count"))
        .filter(F.col("count") >= baskets.min_count)
    )


def partition_baskets_by_tile(
    baskets: Baskets, block: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Return each basket's ``lows`` and ``highs`` for every tile it has a pair in, partitioned and sorted by tile."""
    starts_sql = f"filter(sequence(0, size(ranks)), i -> NOT get(ranks, i - 1) div {block} <=> get(ranks, i) div {block})"
    runs_sql = "transform(slice(starts, 2, size(starts)), (end, i) -> slice(ranks, starts[i] + 1, end - starts[i]))"
    basket_runs = baskets.contents.withColumn("starts", F.expr(starts_sql)).selectExpr(
        "basket", "weight", f"{runs_sql} AS runs"
    )
    basket_tiles = (
        basket_runs.select("*", F.posexplode("runs").alias("place", "highs"))
        .selectExpr(
            "basket", "weight", "explode(slice(runs, 1, place + 1)) AS lows", "highs"
        )
        .filter("lows[0] < element_at(highs, -1)")
        .selectExpr(
            "*", f"lows[0] div {block} AS lower", f"highs[0] div {block} AS higher"
        )
    )
    by_block = baskets.items.groupBy(
        integer_divide(F.col("rank"), block).alias("higher")
    )
    slice_counts = by_block.agg(
        F.ceil(F.sum("baskets") / items_per_task).alias("slices")
    )
    # Slices hold partial counts, so only a single-slice tile can prune infrequent pairs locally.
    threshold = F.when(F.col("slices") == 1, baskets.min_count).otherwise(1)
    slice_columns = {
        "slice": F.pmod(F.xxhash64("basket"), "slices"),
        "floor": threshold,
    }
    salted = lookup_join(
        basket_tiles, slice_counts, ["higher"], spread_by="basket"
    ).withColumns(slice_columns)
    # Tasks are compute-heavy relative to their input size, so AQE must not coalesce small partitions.
    partitioned = salted.select(*_TILE_COLUMNS, "weight", "lows", "highs").repartition(
        shuffle_partitions(basket_runs.sparkSession), *_TILE_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_TILE_COLUMNS)


def _choose_block_size(items: DataFrame) -> int:
    """Choose a block size that gives each core several tiles, clamped to limit per-row overhead and task memory."""
    num_blocks = isqrt(8 * items.sparkSession.sparkContext.defaultParallelism)
    return min(max(items.count() // num_blocks, MIN_BLOCK), MAX_BLOCK)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        tile_keys = np.column_stack([batch[name].to_numpy() for name in _TILE_COLUMNS])
        boundaries = np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tile_keys[start].tolist(), batch.slice(start, end - start)


def _accumulate_pair_counts(
    counters: np.ndarray, block: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Accumulate one tile's pair counts into zeroed ``counters`` and return the nonzero indices to avoid a full scan."""
    nonzero_cells = []
    for batch in batches:
        lows, highs = (batch[name].flatten().to_numpy() for name in ("lows", "highs"))
        low_sizes, high_sizes = (
            batch[name].value_lengths().to_numpy() for name in ("lows", "highs")
        )
        high_row_ids = np.repeat(np.arange(len(batch)), high_sizes)
        low_ends = np.cumsum(low_sizes)
        high_chunk_ids = np.cumsum(low_sizes[high_row_ids]) // _PAIRS_PER_STEP
        for chunk in np.split(
            np.arange(len(highs)), np.flatnonzero(np.diff(high_chunk_ids)) + 1
        ):
            row_ids = high_row_ids[chunk]
            lengths = low_sizes[row_ids]
            low = lows[
                np.arange(lengths.sum())
                + np.repeat(low_ends[row_ids] - np.cumsum(lengths), lengths)
            ]
            high = np.repeat(highs[chunk], lengths)
            weight = np.repeat(batch["weight"].to_numpy()[row_ids], lengths)
            cells = (low % block * block + high % block)[low < high]
            nonzero_cells.append(np.unique(cells[counters[cells] == 0]))
            np.add.at(counters, cells, weight[low < high])
    return np.concatenate(nonzero_cells)
