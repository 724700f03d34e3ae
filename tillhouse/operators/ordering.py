"""Deduplication, row numbering, running totals and top-N queries that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.runtime.scratch import materialize

Order = Sequence[Column | str]

RANGE_COLUMN = "_range"
SLOT_COLUMN = "_slot"


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest value in the unique column ``order_col``.

    Each task deduplicates before the shuffle, so it emits at most one row per key.
    """
    return top_n_per_group(df, keys, 1, [order_col]).drop("place")


def first_per_new_key(
    df: DataFrame, keys: Sequence[str], order_col: str, existing_df: DataFrame
) -> DataFrame:
    """Deduplicate like ``first_per_key``, excluding keys already in ``existing_df``.

    Both inputs must have the same key types and are read more than once. Rows with a unique key hash need no
    comparison and skip the shuffle. Only potential duplicates are shuffled in full and compared by actual key.
    """
    incoming, existing = (
        side.withColumn("_digest", F.xxhash64(*keys))
        for side in (df, existing_df.select(*keys))
    )
    key_hashes = incoming.select("_digest").union(existing.select("_digest"))
    dup_filter = build_bitmap_filter(
        key_hashes.groupBy("_digest").count().filter("count > 1"), "_digest"
    )
    deduped = first_per_key(dup_filter(incoming), keys, order_col).join(
        dup_filter(existing), list(keys), "left_anti"
    )
    return dup_filter(incoming, passing=False).unionByName(deduped).drop("_digest")


def sort_into_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into balanced range partitions, adding a partition id (``RANGE_COLUMN``) and row id (``SLOT_COLUMN``).

    Both increase with the sort order, and row ids are consecutive within a partition. Spark recomputes the range
    bounds on every evaluation, so anything derived from them must be materialized before it is reused.
    """
    position_cols = {
        RANGE_COLUMN: F.spark_partition_id(),
        SLOT_COLUMN: F.monotonically_increasing_id(),
    }
    return df.orderBy(*order_by).withColumns(position_cols)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    *,
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, per non-null key or globally if no keys are given."""
    sorted_df = materialize(sort_into_ranges(df, [*keys, *order_by]))
    stats = sorted_df.groupBy(RANGE_COLUMN, *keys).agg(
        F.count("*").alias("_rows"), F.min(SLOT_COLUMN).alias("_first")
    )
    offsets = stats.select(
        RANGE_COLUMN,
        *keys,
        (_sum_preceding_ranges("_rows", keys) - F.col("_first")).alias("_shift"),
    )
    row_number = F.col(SLOT_COLUMN) + F.col("_shift") + start
    return _join_range_values(sorted_df, offsets, keys).select(
        row_number.alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total per key, including the current row, for each named expression in ``measures``.

    Also add each key's grand total as ``<name>_total``.
    """
    sorted_df = materialize(
        sort_into_ranges(df.withColumns(dict(measures)), [*keys, *order_by])
    )
    subtotals = sorted_df.groupBy(RANGE_COLUMN, *keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = [
        _sum_preceding_ranges(name, keys).alias(f"_before_{name}") for name in measures
    ]
    grand_totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*keys))
        for name in measures
    }
    range_values = subtotals.withColumns(grand_totals).select(
        RANGE_COLUMN, *keys, *offsets, *grand_totals
    )

    window = (
        Window.partitionBy(RANGE_COLUMN, *keys)
        .orderBy(SLOT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.col(f"_before_{name}") + F.sum(name).over(window)).alias(name)
        for name in measures
    ]
    return _join_range_values(sorted_df, range_values, keys).select(
        *df.columns, *running_totals, *grand_totals
    )


def with_rank(small_df: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based rank, ``place``, to a DataFrame of bounded size such as a top-N result or monthly summary."""
    return small_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task emits only its local top rows."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Order
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``place``.

    Spark turns the filter into a limit on both sides of the shuffle, so a group's task receives at most
    ``n`` rows from each upstream task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _sum_preceding_ranges(measure_col: str, keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(measure_col).over(window), F.lit(0))


def _join_range_values(
    sorted_df: DataFrame, range_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if keys:
        return lookup_join(
            sorted_df, range_values, [RANGE_COLUMN, *keys], spread_by=SLOT_COLUMN
        )
    # Without keys there is one row per shuffle partition, so broadcasting is safe.
    return sorted_df.join(F.broadcast(range_values), RANGE_COLUMN)
