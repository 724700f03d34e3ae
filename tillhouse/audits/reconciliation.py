"""Row count and revenue reconciliation across the ingestion log and the raw, staging, fact and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_of,
    decode_dates,
    encode_distinct_dates,
    is_in_dates,
    month_index,
    month_key,
    month_of,
)
from tillhouse.functions.measures import as_total, total
from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.operators.quality import classify
from tillhouse.operators.staging import (
    is_storable,
    new_lines,
    storable_lines,
    unstaged_rows,
)
from tillhouse.plans.ingest import SUCCESS
from tillhouse.runtime.scratch import materialize_with_metrics
from tillhouse.schemas import SALES_VALID

_COMPARED_COLUMNS = ("quantity", "unit_price", "revenue", "customer_id", "country")


def count_file_row_outcomes(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each file's raw rows by the outcome validation would assign. The five counts sum to ``raw_rows``."""
    raw_counts = raw.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    batch = classify(unstaged_rows(raw, staged))
    is_valid = F.col("reject_reason").isNull()
    batch_counts = batch.groupBy("source_file").agg(
        F.count("*").alias("checked"),
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_valid & is_storable()).alias("storable"),
    )
    added_lines = new_lines(batch, staged)
    added_totals = added_lines.groupBy("source_file").agg(
        F.count("*").alias("added"), total("revenue").alias("revenue")
    )
    file_stats = (
        raw_counts.join(batch_counts, "source_file", "left")
        .join(added_totals, "source_file", "left")
        .fillna(0)
    )
    return file_stats.selectExpr(
        "source_file",
        "raw_rows",
        "raw_rows - checked AS skipped_rows",
        "checked - valid AS rejected_rows",
        "valid - storable AS unstorable_rows",
        "storable - added AS duplicate_rows",
        "added AS added_rows",
        "revenue AS added_revenue",
    )


def reconcile_ingestion_log(ingestion_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each file's logged row count with its count in the raw table and classify the result."""
    successful_loads = ingestion_log.filter(F.col("status") == SUCCESS).selectExpr(
        "source_file", "status", "row_count AS logged_rows"
    )
    raw_counts = raw.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    logged_count = F.col("logged_rows")
    actual_count = F.col("raw_rows")
    verdict = (
        F.when(F.col("status").isNull(), "unlogged")
        .when(logged_count.isNull(), "uncounted")
        .when(actual_count == logged_count, "match")
        .when(actual_count == 0, "absent")
        .when(actual_count > logged_count, "surplus")
        .otherwise("short")
    )
    file_counts = successful_loads.join(raw_counts, "source_file", "full").fillna(
        0, ["raw_rows"]
    )
    return file_counts.select(
        "source_file", logged_count, actual_count, verdict.alias("verdict")
    )


def find_dropped_duplicates(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the valid lines that staging would drop as duplicates, each paired with the line retained for its key."""
    key_columns = list(SALES_VALID.key)
    batch = storable_lines(classify(unstaged_rows(raw, staged))).drop("description")
    month = month_of("invoice_date")
    incoming, metrics = materialize_with_metrics(
        batch, months=encode_distinct_dates(month)
    )
    staged_candidates = build_bitmap_filter(incoming, "invoice_no")(
        staged.filter(is_in_dates(month, decode_dates(metrics["months"])))
    )
    compared_values = F.struct(*_COMPARED_COLUMNS)

    def build_candidates(df: DataFrame, in_batch: bool, order_column: str) -> DataFrame:
        sort_fields = [
            F.lit(in_batch).alias("in_batch"),
            F.col(order_column).alias("order"),
        ]
        return df.select(
            *key_columns,
            F.struct(
                *sort_fields, "source_file", compared_values.alias("values")
            ).alias("claim"),
        )

    retained = (
        build_candidates(staged_candidates, False, "load_seq")
        .unionByName(build_candidates(incoming, True, "raw_id"))
        .groupBy(*key_columns)
        .agg(
            F.min("claim").alias("kept"),
            ((F.count("*") > 1) & F.bool_or("claim.in_batch")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    is_retained = F.col("kept.in_batch") & (F.col("kept.order") == F.col("raw_id"))
    return (
        lookup_join(incoming, retained, key_columns, spread_by="raw_id")
        .filter(~is_retained)
        .select(
            "raw_id",
            *key_columns,
            F.when(F.col("kept.in_batch"), "batch")
            .otherwise("staging")
            .alias("kept_in"),
            F.col("kept.source_file").alias("kept_file"),
            F.col("kept.values.revenue").alias("kept_revenue"),
            F.col("revenue").alias("dropped_revenue"),
            (F.col("kept.values") != compared_values).alias("differs"),
        )
    )


def compute_fact_revenue_gap(staged: DataFrame) -> DataFrame:
    """Compute the monthly revenue gap between the fact table and the marts.

    The fact table deduplicates to one line per invoice, product and day, while the marts include every line.
    """
    key_totals = staged.groupBy(
        "invoice_no", "stock_code", day_of("invoice_date").alias("day")
    ).agg(
        F.count("*").alias("lines"),
        total("revenue").alias("revenue"),
        F.min_by("revenue", "load_seq").alias("kept"),
    )
    monthly_totals = key_totals.groupBy(month_of("day").alias("month_key")).agg(
        F.sum("lines").alias("staged_rows"),
        total("revenue").alias("staged_revenue"),
        F.count("*").alias("fact_rows"),
        total("kept").alias("fact_revenue"),
        as_total(total("revenue") - total("kept")).alias("revenue_gap"),
        F.countDistinct(F.when(F.col("lines") > 1, F.col("invoice_no"))).alias(
            "affected_orders"
        ),
    )
    return monthly_totals.withColumn("month_key", month_key("month_key"))


def compute_restatements(staged: DataFrame) -> DataFrame:
    """Compute each sales month's running totals by load month. An invoice is counted when its first line is loaded."""
    month_columns = [
        month_of("invoice_date").alias("sold"),
        month_of("loaded_at").alias("loaded"),
    ]
    invoice_loads = staged.groupBy(*month_columns, "invoice_no").agg(
        F.count("*").alias("lines"), total("revenue").alias("revenue")
    )
    is_first_load = F.col("loaded") == F.min("loaded").over(
        Window.partitionBy("sold", "invoice_no")
    )
    monthly_loads = (
        invoice_loads.withColumn("is_first_part", is_first_load)
        .groupBy("sold", "loaded")
        .agg(
            F.sum("lines").alias("line_count"),
            total("revenue").alias("revenue"),
            F.count_if("is_first_part").alias("new_orders"),
        )
    )
    cumulative_window = Window.partitionBy("sold").orderBy("loaded")
    return monthly_loads.select(
        month_key("sold").alias("month_key"),
        month_key("loaded").alias("load_month"),
        (month_index("loaded") - month_index("sold")).alias("lag_months"),
        "line_count",
        "revenue",
        as_total(F.sum("revenue").over(cumulative_window)).alias("revenue_to_date"),
        F.sum("new_orders").over(cumulative_window).alias("orders_to_date"),
    )
