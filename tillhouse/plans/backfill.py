"""Backfill historical sales by exporting source sheets as monthly landing files and running the daily pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.plans.daily import DailyReport, run_daily
from tillhouse.runtime.files import Folder
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.sources.monthly_csv import ROWS_PER_FILE, exported_files, write_months
from tillhouse.sources.warehouse import Warehouse

# Maps source sheet headers (lowercased, without spaces) to standard column names.
STANDARD_COLUMN_NAMES = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "price": "unit_price",
    "customerid": "customer_id",
    "country": "country",
}
WORKBOOK_ORDER = ("sheet_no", "sheet_row")
UNDATED_SUBFOLDER = "_undated"


def standardize_column_names(sheet: DataFrame) -> DataFrame:
    return sheet.toDF(
        *[
            STANDARD_COLUMN_NAMES.get(name.lower().replace(" ", ""), name)
            for name in sheet.columns
        ]
    )


def union_sheets(sheets: Sequence[DataFrame]) -> DataFrame:
    """Union sheets by column name, filling missing columns with null. Each sheet must have a ``sheet_row`` column."""
    numbered = [
        standardize_column_names(sheet).withColumn("sheet_no", F.lit(n))
        for n, sheet in enumerate(sheets)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), numbered)


def export_by_month(
    sheets: Sequence[DataFrame], folder: Folder, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the sheets as monthly CSV files, overwriting any previous export, and return the row count per month.

    Rows with a null date cannot be assigned to a month and are written as Parquet to the ``_undated`` subfolder.
    """
    lines = union_sheets(sheets)
    dated = lines.filter("invoice_date IS NOT NULL")
    undated = lines.filter("invoice_date IS NULL")
    with scratch_scope(folder.spark):
        run_concurrently(
            folder.spark,
            partial(write_months, dated, WORKBOOK_ORDER, folder, rows_per_file),
            partial(
                undated.write.parquet,
                (folder / UNDATED_SUBFOLDER).location,
                mode="overwrite",
            ),
        )
    return dated.groupBy(month_key("invoice_date").alias("month_key")).agg(
        F.count("*").alias("row_count")
    )


def backfill(
    warehouse: Warehouse, sheets: Sequence[DataFrame], folder: Folder
) -> DailyReport:
    """Export the sheets as monthly files and load them through raw and staging into the star schema and marts.

    For duplicates across sheets, the earlier sheet takes precedence. The load is idempotent: a rerun skips every file.
    """
    export_by_month(sheets, folder)
    return run_daily(warehouse, exported_files(folder))
