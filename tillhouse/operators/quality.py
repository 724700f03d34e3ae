"""Data quality rules for validating raw sales rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import TIME_FORMAT, parse_number, parse_time

Rules = Mapping[str, Callable[[], Column]]

CANCELLATION_PREFIX = "C"


def cancelled_order() -> Column:
    return F.col("invoice_no").isNotNull() & F.col("invoice_no").startswith(
        CANCELLATION_PREFIX
    )


def invalid_quantity() -> Column:
    return F.col("parsed_quantity").isNull() | (F.col("parsed_quantity") <= 0)


def invalid_unit_price() -> Column:
    return F.col("parsed_price").isNull() | (F.col("parsed_price") <= 0)


def missing_customer_id() -> Column:
    return F.col("parsed_customer").isNull()


def invalid_invoice_date() -> Column:
    return F.col("parsed_time").isNull()


def missing_country() -> Column:
    return F.col("country").isNull()


# Reject reasons in priority order. Each predicate is true or false, never null.
RULES: Rules = {
    "cancelled_order": cancelled_order,
    "invalid_quantity": invalid_quantity,
    "invalid_unit_price": invalid_unit_price,
    "missing_customer_id": missing_customer_id,
    "invalid_invoice_date": invalid_invoice_date,
    "missing_country": missing_country,
}


def with_parsed_values(
    raw: DataFrame, time_formats: Sequence[str] = (TIME_FORMAT,)
) -> DataFrame:
    """Add ``parsed_quantity``, ``parsed_price``, ``parsed_customer`` and ``parsed_time`` to raw rows.

    A single-row generator ensures that each string is parsed once. With a plain projection, predicate
    pushdown would copy the parsing expressions into every downstream filter that references them.
    """
    parsed = F.struct(
        parse_number(F.col("quantity")).alias("parsed_quantity"),
        parse_number(F.col("unit_price")).alias("parsed_price"),
        parse_number(F.col("customer_id")).alias("parsed_customer"),
        parse_time(F.col("invoice_date"), time_formats).alias("parsed_time"),
    )
    return raw.select("*", F.inline(F.array(parsed)))


def classify(
    raw: DataFrame, rules: Rules = RULES, time_formats: Sequence[str] = (TIME_FORMAT,)
) -> DataFrame:
    """Add the parsed values and ``reject_reason``: the first rule that a row violates, or null if it is valid."""
    reject_reason = F.coalesce(
        *[F.when(is_violated(), name) for name, is_violated in rules.items()]
    )
    return with_parsed_values(raw, time_formats).withColumn(
        "reject_reason", reject_reason
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull())


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull())


def validation_counts(classified: DataFrame) -> DataFrame:
    """Return one row with the batch's counts of files, valid rows and rejected rows before deduplication."""
    return classified.agg(
        F.countDistinct("source_file").alias("file_count"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_rows"),
        F.count("reject_reason").alias("rejected_rows"),
    )
