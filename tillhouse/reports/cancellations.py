"""Reports on the impact of cancellations on sales. They read raw rows because staging excludes cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_days, month_key, month_of
from tillhouse.functions.measures import safe_divide, total
from tillhouse.functions.parsing import line_revenue, to_money, truncate
from tillhouse.operators import quality
from tillhouse.operators.asof import asof_join
from tillhouse.runtime.scratch import materialize
from tillhouse.operators.ordering import first_per_key
from tillhouse.schemas import SALES_VALID


def transaction_lines(raw: DataFrame) -> DataFrame:
    """Return deduplicated sale and cancellation lines, including guest transactions, with their absolute ``value``."""
    quantity = F.abs("parsed_quantity")
    price = F.col("parsed_price")
    transactions = quality.with_parsed_values(raw).filter(
        ~quality.invalid_unit_price()
        & (quality.cancelled_order() | ~quality.invalid_quantity())
    )
    lines = transactions.filter(
        truncate(quantity, "int").isNotNull() & to_money(price).isNotNull()
    ).select(
        "id",
        "invoice_no",
        "stock_code",
        F.col("parsed_time").alias("invoice_date"),
        line_revenue(quantity, price).alias("value"),
        quality.missing_customer_id().alias("is_guest"),
    )
    return first_per_key(lines.dropna(), SALES_VALID.key, "id")


def net_revenue(raw: DataFrame) -> DataFrame:
    """Compute monthly revenue including guest sales and net of cancellations, both of which staging excludes."""
    value = F.col("value")
    is_guest = F.col("is_guest")
    is_cancellation = quality.cancelled_order()
    by_month = transaction_lines(raw).groupBy(
        month_of("invoice_date").alias("month_key")
    )
    return by_month.agg(
        total(F.when(~is_cancellation & ~is_guest, value)).alias("customer_revenue"),
        total(F.when(~is_cancellation & is_guest, value)).alias("guest_revenue"),
        total(F.when(is_cancellation, value)).alias("cancelled_value"),
        total(F.when(is_cancellation, -value).otherwise(value)).alias("net_revenue"),
    ).withColumn("month_key", month_key("month_key"))


def return_rates(raw: DataFrame) -> DataFrame:
    """Compute sold and cancelled line counts and values per product, and the return rate by value (null if unsold)."""
    value = F.col("value")
    is_cancellation = quality.cancelled_order()
    by_product = transaction_lines(raw).groupBy("stock_code")
    return by_product.agg(
        F.count_if(~is_cancellation).alias("sold_lines"),
        total(F.when(~is_cancellation, value)).alias("sold_value"),
        F.count_if(is_cancellation).alias("cancelled_lines"),
        total(F.when(is_cancellation, value)).alias("cancelled_value"),
    ).withColumn(
        "return_rate", safe_divide(F.col("cancelled_value"), F.col("sold_value"))
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Match each cancellation line to the latest valid sale at or before it for the same customer and product."""
    columns = [
        "id",
        "stock_code",
        truncate(F.col("parsed_customer")).alias("customer"),
        "parsed_time",
    ]
    valid_or_cancelled = quality.classify(raw).filter(
        F.isnull("reject_reason") | quality.cancelled_order()
    )
    lines = materialize(valid_or_cancelled.select(*columns, "invoice_no"))
    cancellations = lines.filter(quality.cancelled_order()).drop("invoice_no")
    sales = lines.filter(~quality.cancelled_order())
    return asof_join(
        cancellations, sales, ["customer", "stock_code"], "parsed_time", spread_by="id"
    ).select(
        F.col("id").alias("cancel_id"),
        F.col("event.id").alias("sale_id"),
        F.col("event.invoice_no").alias("sale_invoice_no"),
        elapsed_days("event.parsed_time", "parsed_time").alias("days_elapsed"),
    )
