"""Customer data erasure for right-to-be-forgotten requests.

The affected rows are spread across nearly every file, including superseded directories and earlier releases, so the
warehouse is rewritten under a new root with only the remaining customers' current rows. This library never deletes
existing data: to complete the erasure, the owner must point the jobs at the new root and delete the old one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_number, truncate
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.rebuild import rebuild, stored_totals
from tillhouse.plans.validate import staged_files
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize, materialize_with_cleanup
from tillhouse.runtime.writing import is_clustered
from tillhouse.schemas import (
    DERIVED_TABLES,
    INGESTION_LOG,
    REJECTED_RECORDS,
    SALES_RAW,
    SALES_VALID,
    STAGED_FILES,
    UNSTORABLE_RECORDS,
    VALIDATION_LOG,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

_BASE_TABLES = (
    INGESTION_LOG,
    SALES_RAW,
    SALES_VALID,
    REJECTED_RECORDS,
    UNSTORABLE_RECORDS,
    VALIDATION_LOG,
)
_REPORTED_TABLES = (SALES_RAW, SALES_VALID, REJECTED_RECORDS, *DERIVED_TABLES)


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, successor: Warehouse
) -> DataFrame:
    """Copy ``warehouse`` to the new warehouse ``successor``, excluding rows whose ``customer_id`` is in ``requests``.

    String customer IDs are parsed as numbers before matching. Loads and merges resume in the new warehouse where they
    left off. Returns each table's ``rows_before``, ``rows_removed``, ``rows_after`` and ``revenue_after``.
    """
    if successor.root.exists():
        raise FileExistsError(f"{successor.root.location} exists already")
    return materialize_with_cleanup(
        warehouse.spark,
        partial(_erase_customers, warehouse, requests, successor.create()),
    )


def _erase_customers(
    warehouse: Warehouse, requests: DataFrame, successor: Warehouse
) -> DataFrame:
    ids_to_erase = materialize(
        requests.selectExpr("customer_id AS customer").dropna().distinct()
    )

    def copy_retained_rows(table: Table) -> None:
        rows = warehouse.read(table)
        customer_id = F.col("customer_id")
        clustered = is_clustered(table, rows)
        if "customer_id" in table.columns:
            join_key = (
                truncate(parse_number(customer_id))
                if table.columns["customer_id"] == "string"
                else customer_id
            )
            keyed_rows = rows.withColumn("customer", join_key)
            rows = lookup_join(
                keyed_rows,
                ids_to_erase,
                ["customer"],
                "left_anti",
                spread_by=table.sequence,
            )
        successor.append(
            table, rows, clustered=clustered, up_to=warehouse.highest(table)
        )

    run_concurrently(
        warehouse.spark, *[partial(copy_retained_rows, table) for table in _BASE_TABLES]
    )
    successor.replace(STAGED_FILES, staged_files(warehouse))
    rebuild(successor)

    counts_before = warehouse.row_counts(_REPORTED_TABLES).withColumnRenamed(
        "row_count", "rows_before"
    )
    return counts_before.join(
        stored_totals(successor, _REPORTED_TABLES), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - row_count AS rows_removed",
        "row_count AS rows_after",
        "revenue AS revenue_after",
    )
