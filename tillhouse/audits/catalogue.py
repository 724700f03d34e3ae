"""Product data audits on staged lines: conflicting descriptions and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.star import most_frequent
from tillhouse.runtime.scratch import materialize


def find_description_conflicts(staged: DataFrame) -> DataFrame:
    """Return usage statistics for each stock code's conflicting descriptions, flagging the one the dimension uses."""
    description_stats = materialize(
        staged.filter("description IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(
            F.count("*").alias("line_count"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
    )
    product_stats = description_stats.groupBy("stock_code").agg(
        F.count("*").alias("descriptions"),
        most_frequent("description", "line_count").alias("chosen"),
    )
    other_code_counts = description_stats.groupBy("description").agg(
        (F.count("*") - 1).alias("other_codes")
    )
    conflicts = lookup_join(
        description_stats,
        product_stats.filter("descriptions > 1"),
        ["stock_code"],
        spread_by="description",
    )
    return lookup_join(
        conflicts, other_code_counts, ["description"], spread_by="stock_code"
    ).select(
        *description_stats.columns,
        (F.col("description") == F.col("chosen")).alias("is_chosen"),
        "other_codes",
    )


def compute_median_prices(staged: DataFrame) -> DataFrame:
    """Compute each product's exact lower median unit price from per-price counts rather than individual lines."""
    price_counts = staged.groupBy("stock_code", "unit_price").count()
    cumulative_counts = with_running_totals(
        price_counts, {"reached": F.col("count")}, ["unit_price"], keys=["stock_code"]
    )
    upper_half = cumulative_counts.filter("2 * reached >= reached_total")
    return upper_half.groupBy("stock_code").agg(
        F.min("unit_price").alias("median_price")
    )


def find_price_outliers(staged: DataFrame, ratio_threshold: int = 5) -> DataFrame:
    """Return lines priced more than ``ratio_threshold`` times above or below their product's positive median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    with_medians = lookup_join(
        staged,
        compute_median_prices(staged).filter(median > 0),
        ["stock_code"],
        spread_by="load_seq",
    )
    outliers = with_medians.filter(
        (price > median * ratio_threshold) | (price * ratio_threshold < median)
    )
    return outliers.select(
        "load_seq", "invoice_no", "stock_code", price, median, "revenue"
    )
