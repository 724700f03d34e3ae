"""Daily time series. Each series has at most one row per calendar day, so it is small regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, date_col: Column) -> Column:
    """Return a scalar subquery with a struct of the ``first`` and ``last`` dates."""
    return df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], date_range: Column
) -> DataFrame:
    """Add zero-filled rows for each key's missing dates in ``date_range``, which must cover all input dates."""
    window = Window.partitionBy(*keys).orderBy("date_key")
    date_col = F.col("date_key")
    range_col = F.col("_span")
    fill_bounds = {
        "_from": F.when(
            F.lag(date_col).over(window).isNull(), range_col["first"]
        ).otherwise(date_col),
        "_to": F.coalesce(
            F.date_sub(F.lead(date_col).over(window), 1), range_col["last"]
        ),
    }
    intervals = daily.withColumn("_span", date_range).withColumns(fill_bounds)
    measure_cols = [name for name in daily.columns if name not in (*keys, "date_key")]
    return intervals.withColumn("_day", F.explode(F.sequence("_from", "_to"))).select(
        *keys,
        F.col("_day").alias("date_key"),
        *[
            F.when(F.col("_day") == date_col, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )


def trailing_sum(measure_col: str, days: int, keys: Sequence[str]) -> Column:
    """Return the rolling sum over the last ``days`` days, including the current day. The series must have no gaps."""
    return F.sum(measure_col).over(
        Window.partitionBy(*keys).orderBy("date_key").rowsBetween(1 - days, 0)
    )
