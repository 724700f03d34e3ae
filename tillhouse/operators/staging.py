"""Cast and deduplicate classified raw rows for the staging table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import line_revenue, to_money, truncate
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_new_key
from tillhouse.operators.quality import valid_rows
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import SALES_VALID

# Required staging columns that can still be null in a valid row: missing text, or numbers that overflow.
REQUIRED_TEXT_COLUMNS = ("invoice_no", "stock_code")
BOUNDED_NUMERIC_COLUMNS = ("quantity", "unit_price", "revenue")
REQUIRED_STAGING_COLUMNS = (
    *REQUIRED_TEXT_COLUMNS,
    *BOUNDED_NUMERIC_COLUMNS,
    "invoice_date",
    "customer_id",
    "country",
)


def source_files(df: DataFrame) -> DataFrame:
    return df.select("source_file").distinct()


def unstaged_rows(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return raw rows from source files that have no rows in staging."""
    return lookup_join(
        raw, source_files(staged), ["source_file"], "left_anti", spread_by="id"
    )


def typed_values() -> dict[str, Column]:
    """Map staging column names to expressions over classified rows. Numeric overflow yields null."""
    quantity = F.col("parsed_quantity")
    price = F.col("parsed_price")
    return {
        "raw_id": F.col("id"),
        "invoice_no": F.col("invoice_no"),
        "stock_code": F.col("stock_code"),
        "description": F.col("description"),
        "quantity": truncate(quantity, "int"),
        "invoice_date": F.col("parsed_time"),
        "unit_price": to_money(price),
        "customer_id": truncate(F.col("parsed_customer")),
        "country": F.col("country"),
        "revenue": line_revenue(quantity, price),
        "source_file": F.col("source_file"),
    }


def unstorable_columns(columns: Sequence[str] = REQUIRED_STAGING_COLUMNS) -> Column:
    """Return an array of the names in ``columns`` whose value is missing or overflows in a classified row."""
    exprs = typed_values()
    return F.array_compact(
        F.array(*[F.when(exprs[name].isNull(), name) for name in columns])
    )


def is_storable() -> Column:
    exprs = typed_values()
    return reduce(and_, [exprs[name].isNotNull() for name in REQUIRED_STAGING_COLUMNS])


def typed_lines(classified: DataFrame) -> DataFrame:
    """Cast all valid rows to the staging types, including rows with nulls in required columns."""
    return valid_rows(classified).select(
        *[expr.alias(name) for name, expr in typed_values().items()]
    )


def storable_lines(classified: DataFrame) -> DataFrame:
    """Return typed lines with no nulls in required columns, without deduplicating."""
    return typed_lines(classified).dropna(subset=REQUIRED_STAGING_COLUMNS)


def new_lines(classified: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the lines to insert into staging: the first storable line per invoice, product and timestamp.

    Duplicates are dropped, not summed, and existing staged lines always take precedence.
    """
    return first_per_new_key(
        materialize(storable_lines(classified)), SALES_VALID.key, "raw_id", staged
    )


def assign_load_seq(
    lines: DataFrame, last_load_seq: int | None, first_raw_id: int
) -> DataFrame:
    """Assign ``load_seq`` values after ``last_load_seq`` in raw id order. Gaps are allowed, so no sort is needed."""
    return lines.withColumn(
        "load_seq", F.col("raw_id") - first_raw_id + ((last_load_seq or 0) + 1)
    )
