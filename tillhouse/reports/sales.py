"""Sales reports by period, region and invoice."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_key, month_of
from tillhouse.functions.measures import as_total, safe_divide, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.marts import latest_sale_time
from tillhouse.operators.series import fill_missing_dates, trailing_sum
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import TOTAL

TRAILING_DAYS = (7, 28)
_SALES_MEASURES = ("units", "revenue")


def star_rollup(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate the fact table by month, quarter, year and overall, with a cube over region and segment.

    A null region or segment marks a subtotal across that dimension. Order counts are exact in every row. Nearly all
    invoices fall in a single month, region and segment, so their counts are additive; only the rest carry their
    invoice number into the sixteen groupings for a distinct count.
    """
    cell_keys = ["month", "region", "customer_segment"]
    sum_exprs = [
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    ]
    lines_df = fact_df.withColumns(
        {
            "month": month_of("date_key"),
            "region": F.col("country"),
            "line_count": F.lit(1),
            "units": F.col("quantity"),
        }
    )
    # The customer dimension is too large to broadcast at scale, so pre-aggregate lines before the join.
    subtotals_df = materialize(
        lines_df.groupBy("invoice_no", "customer_id", "month", "region").agg(*sum_exprs)
    )
    segments_df = customers_df.select("customer_id", "customer_segment")
    orders_df = (
        lookup_join(subtotals_df, segments_df, ["customer_id"], spread_by="invoice_no")
        .groupBy("invoice_no", *cell_keys)
        .agg(*sum_exprs)
    )

    spans_multiple_cells = F.count("*").over(Window.partitionBy("invoice_no")) > 1
    cells_df = (
        orders_df.withColumn(
            "shared_invoice", F.when(spans_multiple_cells, F.col("invoice_no"))
        )
        .groupBy("shared_invoice", *cell_keys)
        .agg(*sum_exprs, F.count_if(F.isnull("shared_invoice")).alias("own_orders"))
    )

    year = F.date_format("month", "yyyy")
    period_keys = F.array(
        month_key("month"),
        F.concat(year, F.date_format("month", "-'Q'Q")),
        year,
        F.lit("all"),
    )
    grouping_sets = [
        ["period_key", *a, *b]
        for a, b in product([["region"], []], [["customer_segment"], []])
    ]
    return (
        cells_df.withColumn("period_key", F.explode(period_keys))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *sum_exprs,
            (F.sum("own_orders") + F.countDistinct("shared_invoice")).alias(
                "order_count"
            ),
        )
    )


def daily_revenue(
    fact_df: DataFrame, bounds: Column, trailing_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute revenue and orders per country for every day within ``date_bounds``, with trailing revenue totals."""
    daily_df = fact_df.groupBy("country", "date_key").agg(
        total("revenue").alias("revenue"),
        F.countDistinct("invoice_no").alias("order_count"),
    )
    trailing_cols = {
        f"revenue_{n}d": as_total(trailing_sum("revenue", n, ["country"]))
        for n in trailing_days
    }
    return fill_missing_dates(daily_df, ["country"], bounds).withColumns(trailing_cols)


def invoice_totals(staged_df: DataFrame) -> DataFrame:
    """Total each invoice under its first line's customer and country, flagging mixed customers, countries or days."""
    subtotals_df = staged_df.groupBy(
        "invoice_no", "customer_id", "country", day_of("invoice_date")
    ).agg(
        F.min("load_seq").alias("load_seq"),
        F.min("invoice_date").alias("time"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        total("revenue").alias("revenue"),
    )
    # Count distinct products separately, or Spark would shuffle all the other aggregates by invoice and product.
    product_counts_df = staged_df.groupBy("invoice_no").agg(
        F.countDistinct("stock_code").alias("products")
    )
    by_invoice = subtotals_df.unionByName(
        product_counts_df, allowMissingColumns=True
    ).groupBy("invoice_no")
    return by_invoice.agg(
        F.min_by("customer_id", "load_seq").alias("customer_id"),
        F.min_by("country", "load_seq").alias("country"),
        F.min("time").alias("ordered_at"),
        F.sum("lines").alias("line_count"),
        F.sum("products").alias("product_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        (F.count("lines") > 1).alias("is_mixed"),
    )


def revenue_bridge(staged_df: DataFrame) -> DataFrame:
    """Decompose the revenue change from the prior calendar month into four components that sum to it exactly.

    ``gained_products`` covers products sold this month but not the prior one, and ``lost_products`` the reverse.
    For products sold in both, ``volume_effect`` is the change in units at the prior average price, rounded down
    to the penny, and ``price_effect`` is the remainder.
    """
    monthly_sales_df = staged_df.groupBy(
        month_of("invoice_date").alias("month"), "stock_code"
    ).agg(
        F.struct(
            F.sum("quantity").alias("units"), total("revenue").alias("revenue")
        ).alias("sold")
    )
    comparison_df = (
        monthly_sales_df.selectExpr(
            "stock_code",
            "stack(2, month, sold, NULL, add_months(month, 1), NULL, sold) AS (at, now, was)",
        )
        .groupBy("at", "stock_code")
        .agg(
            *[
                F.sum(f"{period}.{measure}").alias(f"{period}_{measure}")
                for period, measure in product(("now", "was"), _SALES_MEASURES)
            ]
        )
    )
    current_revenue = F.col("now_revenue")
    prior_revenue = F.col("was_revenue")
    units_delta = (F.col("now_units") - F.col("was_units")).cast("double")
    volume_effect = (
        F.floor(
            safe_divide(units_delta * (prior_revenue * 100), F.col("was_units"))
        ).cast(TOTAL)
        / 100
    )
    by_month = comparison_df.filter(
        F.col("at") <= month_of(latest_sale_time(staged_df))
    ).groupBy(F.col("at").alias("month_key"))
    return by_month.agg(
        total(prior_revenue).alias("prior_revenue"),
        total(F.when(prior_revenue.isNull(), current_revenue)).alias("gained_products"),
        total(F.when(current_revenue.isNull(), -prior_revenue)).alias("lost_products"),
        total(volume_effect).alias("volume_effect"),
        total(
            current_revenue - prior_revenue - F.coalesce(volume_effect, F.lit(0))
        ).alias("price_effect"),
        total(current_revenue).alias("revenue"),
    ).withColumn("month_key", month_key("month_key"))
