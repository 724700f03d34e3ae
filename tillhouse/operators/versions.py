"""Slowly changing dimension (SCD) Type 2 history, with one version per run of consecutive equal values for a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import RANGE_COLUMN, SLOT_COLUMN, sort_into_ranges
from tillhouse.runtime.scratch import materialize


def build_scd2_history(
    df: DataFrame, key: str, value_col: str, time: str, tie_break: str
) -> DataFrame:
    """Return one row per run of equal non-null ``value_col`` values per key, ordered by ``time`` and ``tie_break``.

    Each version has a 1-based ``version_no``, ``valid_from``, ``valid_to`` (the next version's start, null for
    the current one) and ``line_count``. Runs are detected within balanced range partitions and then merged
    across partition boundaries, so a skewed key is distributed over many tasks.
    """
    runs = materialize(
        _runs_within_ranges(
            df.select(key, value_col, time, tie_break), key, value_col, time, tie_break
        )
    )

    key_window = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    is_continuation = (
        F.lag("last_value")
        .over(key_window)
        .eqNullSafe(F.col("first_value"))
        .cast("int")
    )
    range_stats = (
        runs.groupBy(key, RANGE_COLUMN)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(value_col, SLOT_COLUMN).alias("first_value"),
            F.max_by(value_col, SLOT_COLUMN).alias("last_value"),
            F.min("valid_from").alias("start"),
        )
        .withColumns(
            {
                "continues": is_continuation,
                "next_start": F.lead("start").over(key_window),
            }
        )
        .withColumn(
            "before",
            F.sum(F.col("runs") - F.col("continues")).over(key_window) - F.col("runs"),
        )
    )

    range_window = Window.partitionBy(key, RANGE_COLUMN).orderBy(SLOT_COLUMN)
    versioned = runs.join(range_stats, [key, RANGE_COLUMN]).withColumns(
        {
            "version_no": F.col("before") + F.row_number().over(range_window),
            "valid_to": F.coalesce(
                F.lead("valid_from").over(range_window), "next_start"
            ),
        }
    )
    return versioned.groupBy(key, "version_no", value_col).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", SLOT_COLUMN).alias("valid_to"),
        F.sum("line_count").alias("line_count"),
    )


def _runs_within_ranges(
    df: DataFrame, key: str, value_col: str, time: str, tie_break: str
) -> DataFrame:
    """Find runs per partition (gaps and islands): re-sorting by value gives each run of a value a distinct offset."""
    sorted_df = sort_into_ranges(df, [key, time, tie_break]).sortWithinPartitions(
        key, value_col, SLOT_COLUMN
    )
    with_offset = sorted_df.withColumn(
        "distance", F.monotonically_increasing_id() - F.col(SLOT_COLUMN)
    )
    runs = with_offset.groupBy(key, RANGE_COLUMN, value_col, "distance")
    return runs.agg(
        F.min(SLOT_COLUMN).alias(SLOT_COLUMN),
        F.min(time).alias("valid_from"),
        F.count("*").alias("line_count"),
    )
