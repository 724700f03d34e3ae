"""Shared training utilities: time-based holdout splits and deterministic partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_before

HOLDOUT_DAYS = 90
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Holdout:
    """Staged lines split into a training set up to the ``cutoff`` (``history``) and a test set after it (``later``)."""

    cutoff: Column
    history: DataFrame
    later: DataFrame


def max_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of a date or timestamp column as a literal, to allow predicate pushdown."""
    max_time_str = df.agg(F.max(time_col).cast("string")).first()[0]
    return F.lit(max_time_str).cast(df.schema[time_col].dataType)


def split_holdout(staged: DataFrame, days: int = HOLDOUT_DAYS) -> Holdout:
    """Split the staged lines at a cutoff ``days`` * 24 hours before the latest sale."""
    cutoff = days_before(max_time_literal(staged, "invoice_date"), days)
    invoice_date = F.col("invoice_date")
    return Holdout(
        cutoff,
        staged.filter(invoice_date <= cutoff),
        staged.filter(invoice_date > cutoff),
    )


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition and sort by ``keys``, which must be unique, deriving the partition count from ``row_count``.

    MLlib's random sampling depends on partition and row order. Without this, a model would depend on the
    physical layout of its input.
    """
    return df.repartition(row_count // _ROWS_PER_TASK + 2, *keys).sortWithinPartitions(
        *keys
    )
