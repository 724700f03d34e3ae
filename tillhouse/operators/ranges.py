"""Balanced range partitioning and consecutive id assignment over a sparse integer column, such as a load sequence."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime.session import MIN_ROWS_PER_TASK, choose_partition_count

_SAMPLES_PER_PARTITION = 100
# Each task sorts the full-width rows of its range, which should fit in memory without spilling.
_ROWS_PER_RANGE = 300_000


def sample_range_bounds(
    df: DataFrame, size: int, order_col: Column | str, parts: int
) -> list[int]:
    """Return ascending bounds that split ``size`` rows into at most ``parts`` partitions of similar size.

    The bounds come from about 100 sampled values per partition. They affect only partitioning and never drop rows.
    """
    parts = min(parts, size)
    if parts < 2:
        return []
    sample = df.select(order_col).sample(
        min(1.0, _SAMPLES_PER_PARTITION * parts / size), seed=0
    )
    values = sorted(value for (value,) in sample.collect())
    return sorted({values[len(values) * i // parts] for i in range(1, parts)})


def number_selected_rows(
    df: DataFrame,
    selected: DataFrame,
    order_col: str,
    id_col: str,
    *,
    start: int = 1,
    size: int | None = None,
    min_rows: int = MIN_ROWS_PER_TASK,
    ample_rows: int = _ROWS_PER_RANGE,
) -> DataFrame:
    """Keep rows whose ``order_col`` is in ``selected`` and assign consecutive ids from ``start`` in that order.

    ``order_col`` must be unique in both inputs. The selection can be computed on a narrow projection, so full
    rows are shuffled only once, into range partitions that both filter and number them. Partition offsets are
    computed from ``selected`` alone. Above ``ample_rows`` rows per core, partitions grow in number rather than
    size. Pass the row count of ``df`` as ``size`` if known.
    """
    size = df.count() if size is None else size
    if size <= min_rows:
        row_id = F.row_number().over(Window.orderBy(order_col)).cast("long") + (
            start - 1
        )
        return (
            df.join(F.broadcast(selected), order_col, "left_semi")
            .coalesce(1)
            .select(row_id.alias(id_col), *df.columns)
        )
    bounds = sample_range_bounds(
        df,
        size,
        order_col,
        choose_partition_count(df.sparkSession, size, min_rows, ample_rows),
    )

    candidates = _with_range_id(df, order_col, bounds)
    keys_df = _with_range_id(selected.select(order_col), order_col, bounds)
    left, right = (
        side.repartitionById(len(bounds) + 1, "_range")
        for side in (candidates, keys_df)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_col)
    )
    numbered = left.join(right.hint("merge"), [order_col, "_range"]).withColumn(
        "_place", local_row_number
    )

    # There is only one row per range, so the unpartitioned window and broadcast are cheap.
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = F.broadcast(
        keys_df.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    row_id = F.col("_before") + F.col("_place") + (start - 1)
    return numbered.join(offsets, "_range").select(row_id.alias(id_col), *df.columns)


def _with_range_id(df: DataFrame, order_col: str, bounds: Sequence[int]) -> DataFrame:
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    # Casting 64-bit integers to double can lose precision, but never reverses their order.
    splits = [-inf, *sorted({float(bound) for bound in bounds}), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(df)
    return bucketed.withColumn("_range", F.col("_range").cast("int"))
