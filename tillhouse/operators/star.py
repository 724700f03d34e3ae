"""Build the star schema from staged lines.

Each dimension row stores the maximum ``load_seq`` of its source lines, so that it can be merged
incrementally with aggregates of newer lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_name, day_of, month_name
from tillhouse.functions.measures import order_segment, total
from tillhouse.operators.grouping import shuffle_by_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.ranges import number_selected_rows
from tillhouse.schemas import FACT_SALES


def last_load_seq() -> Column:
    return F.max("load_seq").alias("load_seq")


def aggregate_daily_orders(staged: DataFrame) -> DataFrame:
    """Aggregate lines by invoice, customer, country and day, keeping the latest timestamp.

    Aggregations that do not involve products give the same results on this smaller dataset as on the staged lines.
    """
    orders = staged.groupBy(
        "invoice_no", "customer_id", "country", day_of("invoice_date").alias("date_key")
    )
    return orders.agg(
        F.max("invoice_date").alias("invoice_date"),
        total("revenue").alias("revenue"),
        F.min("load_seq").alias("first_seq"),
        last_load_seq(),
    )


def dim_date(staged: DataFrame) -> DataFrame:
    """Build the date dimension with one row per sale date. Dates without sales are not filled in."""
    dates = staged.groupBy(day_of("invoice_date").alias("date_key")).agg(
        last_load_seq()
    )
    return dates.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        month_name("date_key").alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        day_name("date_key").alias("day_of_week"),
        "load_seq",
    )


def dim_geography(staged: DataFrame) -> DataFrame:
    """Build the geography dimension with one row per distinct country spelling. ``region`` equals ``country``."""
    countries = staged.groupBy("country").agg(last_load_seq())
    return countries.select("country", F.col("country").alias("region"), "load_seq")


def description_counts(staged: DataFrame) -> DataFrame:
    return staged.groupBy("stock_code", "description").agg(
        F.count("*").alias("line_count"), last_load_seq()
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, ignoring nulls and breaking ties by lowest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def choose_descriptions(counts: DataFrame) -> DataFrame:
    """Build the product dimension from ``description_counts``."""
    top_description = most_frequent("description", "line_count").alias("description")
    return counts.groupBy("stock_code").agg(top_description, last_load_seq())


def dim_product(staged: DataFrame) -> DataFrame:
    """Build the product dimension with each stock code's most frequent description, or null if it has none."""
    return choose_descriptions(description_counts(staged))


def dim_customer(staged: DataFrame) -> DataFrame:
    """Build the customer dimension. The country comes from the last loaded line, not the latest purchase."""
    customers = staged.groupBy("customer_id").agg(
        F.max_by("country", "load_seq").alias("country"),
        day_of(F.min("invoice_date")).alias("first_purchase_date"),
        day_of(F.max("invoice_date")).alias("last_purchase_date"),
        F.countDistinct("invoice_no").alias("total_orders"),
        last_load_seq(),
    )
    return with_customer_segment(customers)


def with_customer_segment(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "customer_segment", order_segment(F.col("total_orders"))
    )


def fact_lines(staged: DataFrame) -> DataFrame:
    """Return fact rows without ids, keeping the first loaded line per invoice, product and day.

    Staging deduplicates by timestamp instead, so the fact table can hold less revenue than staging and the marts.
    """
    return first_per_key(_select_fact_columns(staged), FACT_SALES.key, "load_seq")


def fact_sales(
    staged: DataFrame,
    existing_df: DataFrame | None = None,
    first_id: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Return ``fact_lines`` with consecutive ids in load order, excluding keys already in ``existing_df``.

    Each partition holds a contiguous ``load_seq`` range and therefore spans few sales months. Pass the staged
    row count as ``size`` if known.
    """
    lines = _select_fact_columns(staged)
    size = lines.count() if size is None else size
    keys_df = lines.select(*FACT_SALES.key, "load_seq")
    if existing_df is not None:
        keys_df = keys_df.unionByName(
            existing_df.select(*FACT_SALES.key), allowMissingColumns=True
        )
    first_seq_if_new = F.when(
        F.count("load_seq") == F.count("*"), F.min("load_seq")
    ).alias("load_seq")
    by_key = shuffle_by_key(keys_df, FACT_SALES.key, size).groupBy(*FACT_SALES.key)
    selected_seqs = by_key.agg(first_seq_if_new).filter("load_seq IS NOT NULL")
    return number_selected_rows(
        lines, selected_seqs, "load_seq", "id", start=first_id, size=size
    )


def sales_with_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Left join fact rows to the product dimension to add the description."""
    descriptions = products.select("stock_code", "description")
    sales = lookup_join(
        fact, descriptions, ["stock_code"], "left", spread_by="invoice_no"
    )
    return sales.select(
        "invoice_no",
        "quantity",
        "unit_price",
        "revenue",
        "country",
        "date_key",
        "description",
    )


def _select_fact_columns(staged: DataFrame) -> DataFrame:
    columns = [name for name in FACT_SALES.columns if name != "id"]
    return staged.withColumn("date_key", day_of("invoice_date")).select(*columns)
