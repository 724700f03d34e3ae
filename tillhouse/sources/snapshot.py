"""Snapshots: the state of a warehouse between two runs, stored as a folder of Parquet tables.

Snapshots are read-only. Reports read them in place; jobs first restore the tables they
need into a new warehouse in the shared scratch folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import marts, star
from tillhouse.runtime.files import Folder
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import new_location
from tillhouse.runtime.writing import is_clustered
from tillhouse.schemas import (
    CUSTOMER_RFM,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    SALES_MONTHLY,
    SALES_RAW,
    SALES_VALID,
    Table,
    ddl,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.task_files import unpack_files
from tillhouse.sources.warehouse import Warehouse

# Tables of archived files: the landing folder's contents and the next incremental delivery.
LANDING_FILES = "landing_files"
LANDING_UPDATES = "landing_updates"
# The sheets of the source workbook, in order.
SHEETS = ("workbook_year1", "workbook_year2")

_DERIVATIONS = {
    FACT_SALES: star.fact_lines,
    DIM_CUSTOMER: star.dim_customer,
    DIM_DATE: star.dim_date,
    DIM_PRODUCT: star.dim_product,
    CUSTOMER_RFM: marts.customer_rfm,
    SALES_MONTHLY: marts.sales_monthly,
}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a snapshot, or from a live warehouse if ``data_dir`` is a warehouse root."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.folder(table).exists():
        return warehouse.read(table)
    return spark.read.schema(ddl(table.columns)).parquet(
        _path(spark, data_dir, table.name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_RAW)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_VALID)


def read_derived(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read star schema and mart tables from a live warehouse if all are current, or else derive them from staging."""
    warehouse = Warehouse(spark, data_dir).pinned()
    if all(map(warehouse.is_current, tables)):
        return [warehouse.read(table) for table in tables]
    staged_df = read_staged(spark, data_dir)
    return [_DERIVATIONS[table](staged_df) for table in tables]


def read_archive(
    spark: SparkSession, data_dir: str, name: str = LANDING_FILES
) -> DataFrame:
    return spark.read.schema("file_name string, content string").parquet(
        _path(spark, data_dir, name)
    )


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("customer_id bigint").parquet(
        _path(spark, data_dir, "erasure_requests")
    )


def read_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(_path(spark, data_dir, name)) for name in SHEETS]


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in scratch storage. Its tables do not exist until written or explicitly created."""
    return Warehouse(spark, new_location(spark, "warehouse"))


def new_landing(spark: SparkSession) -> Landing:
    return Landing(Folder(spark, new_location(spark, "landing")))


def restore(
    warehouse: Warehouse, data_dir: str, *tables: Table, landing: Landing | None = None
) -> Warehouse:
    """Copy snapshot tables into a new warehouse, and optionally unpack archived files into ``landing``."""
    spark = warehouse.spark

    def copy_table(table: Table) -> None:
        df = read_table(spark, data_dir, table)
        warehouse.append(table, df, clustered=is_clustered(table, df))

    copy_actions = [partial(copy_table, table) for table in tables]
    if landing:
        copy_actions.append(
            partial(unpack_files, read_archive(spark, data_dir), landing.folder)
        )
    run_concurrently(spark, warehouse.create, *copy_actions)
    return warehouse


def _path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{Folder(spark, data_dir).pattern}/{name}.parquet"
