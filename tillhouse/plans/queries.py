"""Entry points that run the batch jobs on a snapshot.

Each function takes a Spark session and the snapshot directory, runs a job against a new warehouse in scratch
storage, and returns the job's stored output. The snapshot is never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import marts, star
from tillhouse.operators.quality import classify
from tillhouse.operators.staging import (
    assign_load_seq,
    new_lines,
    source_files,
    typed_values,
    unstaged_rows,
)
from tillhouse.plans.backfill import (
    WORKBOOK_ORDER,
    backfill,
    union_sheets,
    export_by_month,
)
from tillhouse.plans.corrections import recover_dates, reload_files
from tillhouse.plans.erasure import erase_customers
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize, new_location, scratch_scope
from tillhouse.schemas import (
    CUSTOMER_RFM,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    INGESTION_LOG,
    LINE_FIELDS,
    ORDER_KEYS,
    REJECTED_RECORDS,
    SALES_MONTHLY,
    SALES_RAW,
    SALES_VALID,
    UNSTORABLE_RECORDS,
    Table,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.monthly_csv import read_months
from tillhouse.sources.snapshot import (
    LANDING_UPDATES,
    new_landing,
    new_warehouse,
    read_archive,
    read_erasure_requests,
    read_raw,
    read_sheets,
    read_staged,
    read_table,
    restore,
)
from tillhouse.sources.task_files import unpack_files
from tillhouse.sources.warehouse import Warehouse

_SNAPSHOT_TABLES = (INGESTION_LOG, SALES_RAW, SALES_VALID)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, restore the snapshot tables, rerun creation, and return each registered table's row count."""
    warehouse = new_warehouse(spark).create()
    prefix = f"tillhouse_{uuid.uuid4().hex[:8]}_"
    restore(warehouse, data_dir, *_SNAPSHOT_TABLES)
    databases = warehouse.create().register(prefix)
    counts = [
        spark.table(f"{database}.{table.tableName}").selectExpr(
            f"'{database.removeprefix(prefix)}' AS layer",
            f"'{table.tableName}' AS table_name",
            "count(*) AS row_count",
        )
        for database in databases
        for table in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not table.isTemporary
    ]
    row_counts = materialize(reduce(DataFrame.unionByName, counts))
    for database in databases:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return row_counts


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per day with sales."""
    return _build_table(spark, data_dir, DIM_DATE, star.dim_date)


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: one row per country with sales."""
    return _build_table(spark, data_dir, DIM_GEOGRAPHY, star.dim_geography)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: each stock code with its most frequent description."""
    return _build_table(spark, data_dir, DIM_PRODUCT, star.dim_product)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: country, first and last purchase dates, order count and segment."""
    return _build_table(spark, data_dir, DIM_CUSTOMER, star.dim_customer)


def build_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM mart: recency, frequency, monetary value, repeat flag and segment."""
    return _build_table(spark, data_dir, CUSTOMER_RFM, marts.customer_rfm)


def build_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales mart: revenue, order count and average order value."""
    return _build_table(spark, data_dir, SALES_MONTHLY, marts.sales_monthly)


def reload_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the current contents of previously staged landing files and return the change to each staged line."""
    return reload_files(*_restore_with_landing(spark, data_dir, SALES_RAW, SALES_VALID))


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source sheets as monthly landing files and read them back."""
    sheets = read_sheets(spark, data_dir)
    folder = new_landing(spark).folder
    export_by_month(sheets, folder)
    return read_months(folder, union_sheets(sheets).drop(*WORKBOOK_ORDER).schema)


def initial_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from the source sheets and return the customer RFM mart."""
    warehouse = new_warehouse(spark)
    backfill(warehouse, read_sheets(spark, data_dir), new_landing(spark).folder)
    return _read_published_table(warehouse, CUSTOMER_RFM)


def _restore_with_landing(
    spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[Warehouse, Landing]:
    landing = new_landing(spark)
    return restore(new_warehouse(spark), data_dir, *tables, landing=landing), landing


def _read_published_table(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).drop("load_seq")


def _make_table_writer(
    table: Table, derive: Callable[[DataFrame], DataFrame]
) -> Callable[[Warehouse, DataFrame], None]:
    return lambda warehouse, staged: warehouse.replace(table, derive(staged))


def _store_orders(warehouse: Warehouse, staged: DataFrame) -> None:
    warehouse.replace(ORDER_KEYS, star.aggregate_daily_orders(staged))


def _build_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = new_warehouse(spark)
    warehouse.replace(table, derive(read_staged(spark, data_dir)))
    return _read_published_table(warehouse, table)
