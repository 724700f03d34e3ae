"""Customer and monthly data marts. Both aggregate all staged lines, including those excluded from the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_days, month_key, month_of
from tillhouse.functions.measures import is_repeat, order_segment, safe_divide, total
from tillhouse.operators.star import last_load_seq


def latest_sale_time(staged: DataFrame) -> Column:
    """Return the latest sale timestamp. Recency is measured from it so results do not depend on the run date."""
    return staged.agg(F.max("invoice_date")).scalar()


def customer_totals(staged: DataFrame) -> DataFrame:
    """Return the last purchase timestamp, distinct invoice count and total revenue per customer."""
    return staged.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.countDistinct("invoice_no").alias("frequency"),
        total("revenue").alias("monetary"),
        last_load_seq(),
    )


def rfm_columns(as_of: Column) -> list[Column]:
    """Return the expressions that derive the customer mart's columns from ``customer_totals``."""
    return [
        F.col("customer_id"),
        elapsed_days("last_purchase", as_of).alias("recency_days"),
        F.col("frequency"),
        F.col("monetary"),
        is_repeat(F.col("frequency")).alias("is_repeat_customer"),
        order_segment(F.col("frequency")).alias("segment"),
    ]


def latest_purchase_time(totals: DataFrame) -> Column:
    """Return the same timestamp as ``latest_sale_time``, computed from stored ``customer_totals``."""
    return totals.agg(F.max("last_purchase")).scalar()


def customer_rfm(staged: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer. The segment depends only on frequency."""
    return customer_totals(staged).select(*rfm_columns(latest_sale_time(staged)))


def sales_monthly(staged: DataFrame) -> DataFrame:
    """Compute monthly revenue, order count and average order value. An invoice spanning two months counts in both."""
    monthly_totals = staged.groupBy(month_of("invoice_date").alias("month")).agg(
        total("revenue").alias("revenue"),
        F.countDistinct("invoice_no").alias("order_count"),
        last_load_seq(),
    )
    monthly_sales = monthly_totals.select(
        month_key("month").alias("month_key"), "revenue", "order_count", "load_seq"
    )
    return with_average_order_value(monthly_sales)


def with_average_order_value(monthly_sales: DataFrame) -> DataFrame:
    return monthly_sales.withColumn(
        "avg_order_value", safe_divide(F.col("revenue"), F.col("order_count"))
    )
