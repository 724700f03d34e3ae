"""Approximate aggregations and sampling for reports that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_key, month_of
from tillhouse.functions.measures import integer_divide, safe_divide, total
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.reports.dashboard import rfm_points

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The count error is at most 3.5 / _MAX_TRACKED_PRODUCTS of the total line count.
_MAX_TRACKED_PRODUCTS = 12_000

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(staged_df: DataFrame) -> DataFrame:
    """Compute exact line counts and HyperLogLog sketches of invoices and customers per day and country."""
    return staged_df.groupBy(day_of("invoice_date").alias("date_key"), "country").agg(
        F.count("*").alias("line_count"),
        # Hash first, because HLL sketches ignore empty strings.
        F.hll_sketch_agg(F.xxhash64("invoice_no"), _DISTINCT_SKETCH_BITS).alias(
            "orders"
        ),
        F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("customers"),
    )


def distinct_rollup(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month, per year and overall, using only ``daily_summaries``.

    A null country marks the total across all countries.
    """
    period_keys = F.array(
        month_key("date_key"), F.date_format("date_key", "yyyy"), F.lit("all")
    )
    return (
        summaries_df.withColumn("period_key", F.explode(period_keys))
        .groupingSets(
            [["period_key", "country"], ["period_key"]], "period_key", "country"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def order_value_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month, without interpolating between orders."""
    orders_df = staged_df.groupBy(
        month_of("invoice_date").alias("month"), "invoice_no"
    ).agg(total("revenue").alias("value"))
    quantiles = F.percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_df = orders_df.groupBy("month").agg(
        F.count("*").alias("order_count"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return monthly_df.select(
        month_key("month").alias("month_key"), "order_count", *quantile_cols
    )


def frequent_products(
    staged_df: DataFrame, min_share: float = 0.002, *, tasks_per_merge: int = 512
) -> DataFrame:
    """Find every product on at least ``min_share`` of all lines, in a single pass with bounded memory.

    Counts are never underestimated, and are overestimated by at most 0.03% of all lines. Per-task sketches are
    merged in two stages so that no single task has to merge them all.
    """
    bucketed_df = staged_df.withColumn(
        "merge_group", integer_divide(F.spark_partition_id(), tasks_per_merge)
    )
    sketches_df = bucketed_df.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(stock_code, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.count("*").alias("lines"),
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which Spark fails to serialize.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    estimates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_PRODUCTS})) AS (stock_code, lines_estimate)",
        "total_lines",
    )
    return estimates_df.filter(
        safe_divide(F.col("lines_estimate"), F.col("total_lines")) >= min_share
    )


def stratified_sample(
    rfm_df: DataFrame, per_segment: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample customers from each segment, weighting each row by the number of customers it represents.

    Sampling uses a hash of the customer ID, so it is independent of partitioning and row order.
    """
    sample_key = F.xxhash64(F.lit(seed), "customer_id")
    sampled_df = top_n_per_group(
        rfm_points(rfm_df).withColumn("lot", sample_key),
        ["segment"],
        per_segment,
        ["lot", "customer_id"],
    )
    weight = safe_divide(F.count("*"), F.least(F.count("*"), F.lit(per_segment)))
    # Safe to broadcast: there is only one row per segment.
    weights_df = F.broadcast(rfm_df.groupBy("segment").agg(weight.alias("weight")))
    return sampled_df.join(weights_df, "segment").select(
        *rfm_points(rfm_df).columns, "weight"
    )
