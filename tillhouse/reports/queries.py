"""Entry points for running reports against a snapshot or a live warehouse.

Each function takes a Spark session and the snapshot or warehouse directory. Reports read the stored star schema and
marts if they are up to date. Otherwise they derive their inputs from staging, so results are never stale.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import star
from tillhouse.operators.quality import classify, rejected_rows
from tillhouse.operators.series import date_bounds
from tillhouse.operators.staging import source_files
from tillhouse.reports import cancellations, customers, estimates, products, sales
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import (
    CUSTOMER_RFM,
    DAILY_SUMMARIES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    RFM_SNAPSHOTS,
    SALES_MONTHLY,
    Table,
)
from tillhouse.sources.snapshot import (
    new_warehouse,
    read_derived,
    read_raw,
    read_staged,
)


def sales_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its description from the product dimension."""
    return star.sales_with_product(
        *read_derived(spark, data_dir, FACT_SALES, DIM_PRODUCT)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return customers.cohort_retention(read_staged(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customers, orders and revenue by new, retained and reactivated buyers."""
    return customers.buyer_types(read_staged(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, median and longest interval between orders for each repeat customer."""
    return customers.purchase_intervals(read_staged(spark, data_dir))


def rfm_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end snapshots of the customer mart for every month with a sale."""
    return _write_and_read(
        RFM_SNAPSHOTS, customers.month_end_snapshots(read_staged(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers who stay in or move between segments each month."""
    return customers.segment_migration(read_staged(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active customer counts per day and over trailing 7-, 30- and 90-day windows."""
    return customers.active_customers(read_staged(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country."""
    return customers.country_history(read_staged(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration by customer value decile."""
    return customers.value_deciles(*read_derived(spark, data_dir, CUSTOMER_RFM))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value for campaign targeting."""
    return customers.rfm_scores(
        materialize(*read_derived(spark, data_dir, CUSTOMER_RFM))
    )


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by calendar period, region and customer segment, with all subtotals."""
    return sales.star_rollup(*read_derived(spark, data_dir, FACT_SALES, DIM_CUSTOMER))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per country, with trailing 7-day and 28-day totals."""
    fact_df, dates_df = read_derived(spark, data_dir, FACT_SALES, DIM_DATE)
    return sales.daily_revenue(fact_df, date_bounds(dates_df, dates_df["date_key"]))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines by invoice, flagging invoices that span multiple customers, countries or days."""
    return sales.invoice_totals(read_staged(spark, data_dir))


def revenue_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into gained products, lost products, volume and price."""
    return sales.revenue_bridge(read_staged(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cancelled value as a share of its sales."""
    return cancellations.return_rates(read_raw(spark, data_dir))


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue including guest sales and net of cancellations."""
    return cancellations.net_revenue(read_raw(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the latest prior sale with the same product and customer."""
    return cancellations.match_cancellations(read_raw(spark, data_dir))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue for each country and month."""
    return products.top_products_by_country_month(
        *read_derived(spark, data_dir, FACT_SALES, DIM_PRODUCT)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by fact table revenue and assign ABC classes by cumulative share."""
    return products.abc_classes(*read_derived(spark, data_dir, FACT_SALES))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each product's effective price."""
    return products.price_history(read_staged(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together on at least five invoices, with confidence and lift."""
    return products.basket_pairs(read_staged(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles."""
    return products.frequent_product_sets(read_staged(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions to track recoded and renamed products."""
    return products.group_stock_codes_by_description(read_staged(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per period and country from stored daily summaries."""
    return estimates.distinct_rollup(
        _write_and_read(
            DAILY_SUMMARIES, estimates.daily_summaries(read_staged(spark, data_dir))
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return estimates.order_value_quantiles(read_staged(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.2% of all lines, with estimated counts."""
    return estimates.frequent_products(read_staged(spark, data_dir))


def rfm_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 100 customers per segment for plotting."""
    return estimates.stratified_sample(
        materialize(*read_derived(spark, data_dir, CUSTOMER_RFM))
    )


def _write_and_read(table: Table, rows: DataFrame) -> DataFrame:
    warehouse = new_warehouse(rows.sparkSession)
    warehouse.replace(table, rows)
    return warehouse.read(table)
