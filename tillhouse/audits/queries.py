"""Audit query entry points. Each takes a Spark session and the directory of a snapshot or live warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import (
    catalogue,
    constraints,
    deliveries,
    profiles,
    reconciliation,
)
from tillhouse.operators.quality import classify, validation_counts
from tillhouse.operators.staging import unstaged_rows
from tillhouse.plans.backfill import union_sheets
from tillhouse.schemas import INGESTION_LOG
from tillhouse.sources.snapshot import (
    read_archive,
    read_raw,
    read_sheets,
    read_staged,
    read_table,
)


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each of a snapshot's landing files."""
    return profiles.detect_archived_header_drift(read_archive(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, valid rows and rejected rows awaiting staging, before deduplication."""
    return validation_counts(
        classify(unstaged_rows(read_raw(spark, data_dir), read_staged(spark, data_dir)))
    )


def rule_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per combination of violated quality rules."""
    return profiles.count_rule_overlaps(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: null, unparseable and distinct counts, maximum length and most frequent value."""
    return profiles.profile_columns(read_raw(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that pass the quality rules but lack a value that staging requires."""
    return constraints.find_missing_required_values(read_raw(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that pass the quality rules but whose numeric values overflow the staging types."""
    return constraints.find_overflowing_values(read_raw(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging and fact keys that would collide if rows were loaded without deduplication."""
    return constraints.find_key_collisions(
        read_raw(spark, data_dir), read_staged(spark, data_dir)
    )


def check_dimension_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming customer, product, date and country keys that are missing from the current dimensions."""
    return constraints.find_unknown_dimension_keys(
        read_raw(spark, data_dir), read_staged(spark, data_dir)
    )


def file_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's raw rows by outcome: skipped, rejected, unstorable, duplicate or added to staging."""
    return reconciliation.count_file_row_outcomes(
        read_raw(spark, data_dir), read_staged(spark, data_dir)
    )


def load_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingestion log with the raw table to find duplicate, unlogged or incomplete file loads."""
    return reconciliation.reconcile_ingestion_log(
        read_table(spark, data_dir, INGESTION_LOG), read_raw(spark, data_dir)
    )


def dropped_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines that staging drops as duplicates, each paired with the retained line."""
    return reconciliation.find_dropped_duplicates(
        read_raw(spark, data_dir), read_staged(spark, data_dir)
    )


def fact_mart_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue between the fact table and the monthly mart for each month."""
    return reconciliation.compute_fact_revenue_gap(read_staged(spark, data_dir))


def late_arrival_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving lines changed each month's revenue and order count."""
    return reconciliation.compute_restatements(read_staged(spark, data_dir))


def product_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for each stock code's conflicting descriptions, flagging the one the dimension uses."""
    return catalogue.find_description_conflicts(read_staged(spark, data_dir))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines priced more than five times above or below their product's median."""
    return catalogue.find_price_outliers(read_staged(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files that duplicate earlier rows under a new file name, which the ingestion log cannot detect."""
    return deliveries.find_resent_files(read_raw(spark, data_dir))


def sheet_overlap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that appear in more than one of a snapshot's source sheets and count their unmatched rows."""
    return deliveries.find_sheet_overlaps(union_sheets(read_sheets(spark, data_dir)))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a country's revenue deviates from its weekday baseline, e.g. from a missing file or price error."""
    return deliveries.detect_revenue_anomalies(read_staged(spark, data_dir))
