"""Audits for rows that pass the quality rules but would violate a warehouse constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.operators import integrity
from tillhouse.operators.quality import classify, valid_rows
from tillhouse.operators.staging import (
    BOUNDED_NUMERIC_COLUMNS,
    REQUIRED_TEXT_COLUMNS,
    typed_lines,
    unstorable_columns,
)


def find_missing_required_values(raw: DataFrame) -> DataFrame:
    """Return one row for each null required column in a valid raw row."""
    return _find_column_violations(raw, REQUIRED_TEXT_COLUMNS)


def find_overflowing_values(raw: DataFrame) -> DataFrame:
    """Return one row for each numeric value in a valid raw row that overflows its staging column type."""
    return _find_column_violations(raw, BOUNDED_NUMERIC_COLUMNS)


def find_key_collisions(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Find duplicate staging keys among valid raw rows and duplicate fact keys among staged lines."""
    incoming = typed_lines(classify(raw)).dropna(subset=REQUIRED_TEXT_COLUMNS)
    staging_keys = incoming.selectExpr(
        "'staging' AS key_name", *REQUIRED_TEXT_COLUMNS, "invoice_date AS key_time"
    )
    day_start = day_of("invoice_date").cast("timestamp_ntz")
    fact_keys = staged.select(
        F.lit("fact").alias("key_name"),
        *REQUIRED_TEXT_COLUMNS,
        day_start.alias("key_time"),
    )
    return integrity.repeated_keys(
        staging_keys.unionByName(fact_keys), staging_keys.columns
    )


def find_unknown_dimension_keys(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Find customer, product, date and country keys in valid raw rows that are not yet in staging."""
    date_key = day_of("invoice_date")
    known_keys = integrity.dimension_usage(
        staged.withColumn("date_key", date_key)
    ).drop("row_count")
    return integrity.orphans(
        typed_lines(classify(raw)).withColumn("date_key", date_key), known_keys
    )


def _find_column_violations(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_name = F.explode(unstorable_columns(columns)).alias("column_name")
    return valid_rows(classify(raw)).select(
        F.col("id").alias("raw_id"), column_name, "source_file"
    )
