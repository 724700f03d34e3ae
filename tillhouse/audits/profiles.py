"""Profiling of incoming data: header drift, raw column statistics and quality rule violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ends_in_quotes, first_record, split_fields
from tillhouse.functions.parsing import parse_number, parse_time
from tillhouse.operators.csv_records import missing_columns
from tillhouse.operators.quality import RULES, Rules, with_parsed_values
from tillhouse.operators.star import most_frequent
from tillhouse.runtime.files import FileEntry
from tillhouse.runtime.scratch import materialize_all
from tillhouse.schemas import LINE_FIELDS
from tillhouse.sources.landing import Landing, is_landing_name, strip_byte_order_mark
from tillhouse.sources.manifest import in_steps

_NUMERIC_FIELDS = ("quantity", "unit_price", "customer_id")


def detect_archived_header_drift(archive: DataFrame) -> DataFrame:
    """Detect header drift for each landing file in an archive of ``file_name`` and ``content`` rows."""
    files = archive.filter(is_landing_name(F.col("file_name")))
    return _detect_header_drift(
        files.withColumn(
            "record", first_record(strip_byte_order_mark(F.col("content")))
        )
    )


def detect_folder_header_drift(landing: Landing) -> DataFrame:
    """Detect header drift for each file currently in a landing folder, whether or not it has been loaded."""

    def read_headers(file_batch: Sequence[FileEntry]) -> DataFrame:
        chunks = landing.read(file_batch, omit_unreadable=True).withColumn(
            "record", first_record(F.col("text"))
        )
        return (
            chunks.filter("record != ''")
            .groupBy("source_file")
            .agg(F.min_by("record", "piece").alias("record"))
        )

    files = landing.files()
    schema = "source_file string, record string"
    headers = materialize_all(
        landing.folder.spark, map(read_headers, in_steps(files)), schema
    )
    return _detect_header_drift(
        files.join(headers, "source_file", "left").withColumnRenamed(
            "source_file", "file_name"
        )
    )


def _detect_header_drift(records: DataFrame) -> DataFrame:
    expected_header = F.lit(list(LINE_FIELDS))
    header = F.col("header")
    has_header = (F.col("record") != "") & ~ends_in_quotes(F.col("record"))
    headers = records.withColumn(
        "header", F.when(has_header, split_fields(F.col("record"))).otherwise(F.array())
    )

    def is_extra_column(name, position):
        return ~name.isin(*LINE_FIELDS) | (F.array_position(header, name) <= position)

    return headers.select(
        "file_name",
        F.size(header).alias("column_count"),
        missing_columns(header).alias("missing_columns"),
        F.filter(header, is_extra_column).alias("extra_columns"),
        (header == expected_header).alias("is_standard"),
    )


def count_rule_overlaps(raw: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count rows per combination of violated rules, since a reject reason records only the first violation."""
    violation_flags = [is_violated().alias(name) for name, is_violated in rules.items()]
    return (
        with_parsed_values(raw)
        .groupBy(*violation_flags)
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile the eight raw fields: null, unparseable and distinct counts, maximum length and most frequent value.

    Values are aggregated first, so each distinct string is parsed and measured only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    value_counts = (
        raw.unpivot([], list(LINE_FIELDS), "column_name", "value")
        .groupBy(column_name, value)
        .count()
    )
    all_fields = raw.sparkSession.tvf.explode(F.lit(list(LINE_FIELDS))).toDF(
        "column_name"
    )
    is_unparseable = value.isNotNull() & (
        (column_name.isin(*_NUMERIC_FIELDS) & parse_number(value).isNull())
        | ((column_name == "invoice_date") & parse_time(value).isNull())
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(column_name)
        .agg(
            F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias(
                "null_count"
            ),
            F.coalesce(F.sum(F.when(is_unparseable, count)), F.lit(0)).alias(
                "unreadable_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )
