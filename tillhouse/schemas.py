"""Explicit schemas for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The eight fields of an invoice line, in standard order.
LINE_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

PRICE = "decimal(12,2)"
LINE_VALUE = "decimal(14,2)"
TOTAL = "decimal(24,2)"

LOAD_STEP = "load_step"


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class DatePartition(NamedTuple):
    """A date partition ``column``, derived from each row by the SQL ``expression``."""

    column: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's layer, schema and storage layout.

    Tables with ``is_ledger`` are appended to; all others are published as versioned releases. With ``in_steps``, each
    write gets its own ``load_step`` partition. The warehouse tracks the high-water mark of the ``sequence`` column.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition: DatePartition | None = None
    sequence: str | None = None
    is_ledger: bool = False
    in_steps: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def folder_columns(self) -> Mapping[str, str]:
        step_columns = {LOAD_STEP: "bigint"} if self.in_steps else {}
        return (
            {**step_columns, self.partition.column: "date"}
            if self.partition
            else step_columns
        )

    @property
    def stored_columns(self) -> Mapping[str, str]:
        return {**self.columns, **self.folder_columns}


_RAW_LINE_COLUMNS = dict.fromkeys(LINE_FIELDS, "string")
_PROVENANCE = {"source_file": "string", "loaded_at": "timestamp_ntz"}
_LOAD_LEDGER_OPTIONS = {
    "key": ("id",),
    "partition": DatePartition("load_date", "CAST(loaded_at AS DATE)"),
    "sequence": "id",
    "is_ledger": True,
    "in_steps": True,
}

INGESTION_LOG = Table(
    "meta",
    "ingestion_log",
    {
        "id": "bigint",
        "source_file": "string",
        "extraction_date": "timestamp_ntz",
        "row_count": "bigint",
        "status": "string",
        "error_message": "string",
    },
    key=("source_file", "status"),
    sequence="id",
    is_ledger=True,
)

SALES_RAW = Table(
    "raw",
    "sales_raw",
    {"id": "bigint", **_RAW_LINE_COLUMNS, **_PROVENANCE, "row_seq": "bigint"},
    **_LOAD_LEDGER_OPTIONS,
)

SALES_VALID = Table(
    "staging",
    "sales_valid",
    {
        "load_seq": "bigint",
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "int",
        "invoice_date": "timestamp_ntz",
        "unit_price": PRICE,
        "customer_id": "bigint",
        "country": "string",
        "revenue": LINE_VALUE,
        **_PROVENANCE,
        "raw_id": "bigint",
    },
    key=("invoice_no", "stock_code", "invoice_date"),
    partition=DatePartition("sale_month", "trunc(CAST(invoice_date AS DATE), 'MM')"),
    sequence="load_seq",
    is_ledger=True,
    in_steps=True,
)

# A rejected or unstorable line keeps the id of its raw row.
REJECTED_RECORDS = Table(
    "staging",
    "rejected_records",
    {"id": "bigint", **_RAW_LINE_COLUMNS, "reject_reason": "string", **_PROVENANCE},
    **_LOAD_LEDGER_OPTIONS,
)

# In tables derived from staging, load_seq identifies the latest staged line that contributed to a row.
# Its maximum is the high-water mark from which an incremental merge resumes.
DIM_CUSTOMER = Table(
    "dw",
    "dim_customer",
    {
        "customer_id": "bigint",
        "country": "string",
        "first_purchase_date": "date",
        "last_purchase_date": "date",
        "total_orders": "bigint",
        "customer_segment": "string",
        "load_seq": "bigint",
    },
    key=("customer_id",),
    sequence="load_seq",
)

DIM_PRODUCT = Table(
    "dw",
    "dim_product",
    {"stock_code": "string", "description": "string", "load_seq": "bigint"},
    key=("stock_code",),
    sequence="load_seq",
)

DIM_DATE = Table(
    "dw",
    "dim_date",
    {
        "date_key": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "day_of_week": "string",
        "load_seq": "bigint",
    },
    key=("date_key",),
    sequence="load_seq",
)

DIM_GEOGRAPHY = Table(
    "dw",
    "dim_geography",
    {"country": "string", "region": "string", "load_seq": "bigint"},
    key=("country",),
    sequence="load_seq",
)

FACT_SALES = Table(
    "dw",
    "fact_sales",
    {
        "id": "bigint",
        "invoice_no": "string",
        "customer_id": "bigint",
        "stock_code": "string",
        "date_key": "date",
        "country": "string",
        "quantity": "int",
        "unit_price": PRICE,
        "revenue": LINE_VALUE,
        "load_seq": "bigint",
    },
    key=("invoice_no", "stock_code", "date_key"),
    partition=DatePartition("sale_month", "trunc(date_key, 'MM')"),
    sequence="load_seq",
)

CUSTOMER_RFM = Table(
    "mart",
    "customer_rfm",
    {
        "customer_id": "bigint",
        "recency_days": "bigint",
        "frequency": "bigint",
        "monetary": TOTAL,
        "is_repeat_customer": "boolean",
        "segment": "string",
    },
    key=("customer_id",),
)

SALES_MONTHLY = Table(
    "mart",
    "sales_monthly",
    {
        "month_key": "string",
        "revenue": TOTAL,
        "order_count": "bigint",
        "avg_order_value": "double",
        "load_seq": "bigint",
    },
    key=("month_key",),
    sequence="load_seq",
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_GEOGRAPHY)
MARTS = (CUSTOMER_RFM, SALES_MONTHLY)
DERIVED_TABLES = (*DIMENSIONS, FACT_SALES, *MARTS)
TABLES = (INGESTION_LOG, SALES_RAW, SALES_VALID, REJECTED_RECORDS, *DERIVED_TABLES)
LAYERS = tuple(dict.fromkeys(table.layer for table in TABLES))

# Internal work tables are stored alongside the five published layers and are created on first write.
WORK_AREA = "work"

UNSTORABLE_RECORDS = Table(
    WORK_AREA,
    "unstorable_records",
    {
        "id": "bigint",
        **_RAW_LINE_COLUMNS,
        "unfit_columns": "array<string>",
        **_PROVENANCE,
    },
    **_LOAD_LEDGER_OPTIONS,
)

VALIDATION_LOG = Table(
    WORK_AREA,
    "validation_log",
    {
        "validated_at": "timestamp_ntz",
        "last_raw_id": "bigint",
        "valid_rows": "bigint",
        "rejected_rows": "bigint",
        "unstorable_rows": "bigint",
    },
    key=("validated_at",),
    sequence="last_raw_id",
    is_ledger=True,
)

STAGED_FILES = Table(
    WORK_AREA, "staged_files", {"source_file": "string"}, key=("source_file",)
)

# The load sequence range in which each order appeared. Merges use it to distinguish new orders from existing ones.
ORDER_KEYS = Table(
    WORK_AREA,
    "order_keys",
    {
        "invoice_no": "string",
        "customer_id": "bigint",
        "date_key": "date",
        "first_seq": "bigint",
        "load_seq": "bigint",
    },
    key=("first_seq", "load_seq"),
    sequence="load_seq",
)

DESCRIPTION_COUNTS = Table(
    WORK_AREA,
    "description_counts",
    {
        "stock_code": "string",
        "description": "string",
        "line_count": "bigint",
        "load_seq": "bigint",
    },
    key=("stock_code", "description"),
    sequence="load_seq",
)

CUSTOMER_SPEND = Table(
    WORK_AREA,
    "customer_spend",
    {
        "customer_id": "bigint",
        "last_purchase": "timestamp_ntz",
        "monetary": TOTAL,
        "load_seq": "bigint",
    },
    key=("customer_id",),
    sequence="load_seq",
)

RFM_SNAPSHOTS = Table(
    WORK_AREA,
    "customer_rfm_snapshots",
    {"month_key": "string", **CUSTOMER_RFM.columns},
    key=("month_key", "customer_id"),
    partition=DatePartition("sale_month", "CAST(month_key AS DATE)"),
)

DAILY_SUMMARIES = Table(
    WORK_AREA,
    "daily_summaries",
    {
        "date_key": "date",
        "country": "string",
        "line_count": "bigint",
        "orders": "binary",
        "customers": "binary",
    },
    key=("date_key", "country"),
)

REJECT_RATES = Table(
    WORK_AREA,
    "reject_rates",
    {
        "load_date": "date",
        "outcome": "string",
        "row_count": "bigint",
        "row_share": "double",
    },
    key=("load_date", "outcome"),
)
