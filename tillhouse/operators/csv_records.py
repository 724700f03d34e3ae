"""Validate and parse many CSV files at once, each with its own header.

The input is file text in chunks: rows of ``source_file``, ``piece``, ``file_size`` and ``text``, where ``piece``
orders a file's chunks and each chunk holds only complete records. A small file is a single chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ends_in_quotes, split_fields, split_records
from tillhouse.functions.parsing import MISSING_VALUE_MARKERS, null_if_missing
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LINE_FIELDS

PIECE_KEY = ["source_file", "piece"]
NO_HEADER_ERROR = "no header could be read"


def parse_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one row per record, headers included, with its ``position`` in the chunk and its ``fields``.

    Validation inputs have their own columns, so that column pruning can skip the stored ``fields``. A chunk
    without records produces one row with a null position, which shows that it was read.
    """
    checked = chunks.withColumn("is_utf8", F.is_valid_utf8("text"))
    exploded_records = F.posexplode_outer(split_records(F.col("text"))).alias(
        "position", "record"
    )
    records = checked.select(
        *PIECE_KEY, "file_size", "is_utf8", exploded_records
    ).select(
        *PIECE_KEY,
        "file_size",
        "position",
        "is_utf8",
        ends_in_quotes(F.col("record")).alias("is_cut_off"),
        split_fields(F.col("record")).alias("fields"),
    )
    return records.selectExpr(
        "*", "size(fields) AS width", "if(position = 0, fields, NULL) AS opening"
    )


def missing_columns(header: Column, required: Sequence[str] = LINE_FIELDS) -> Column:
    return F.array_except(F.lit(list(required)), header)


def validate_files(
    records: DataFrame, required: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Return one row per chunk with its offset (``records_before``), ``is_first`` and its file's validation result.

    The result is the ``file_size`` as read, the ``header``, the ``row_count`` and an ``error_message`` that is
    null for a valid file. Only a file's chunk summaries are shuffled to a single task, never its records.
    """
    chunk_stats = records.groupBy(*PIECE_KEY, "file_size").agg(
        F.count("position").alias("records"),
        F.max("width").alias("width"),
        F.bool_or("is_cut_off").alias("is_cut_off"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    first_records = records.filter("position = 0").select(*PIECE_KEY, "opening")

    running_window = Window.partitionBy("source_file").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_stats = chunk_stats.join(first_records, PIECE_KEY, "left").select(
        *PIECE_KEY,
        "file_size",
        (F.row_number().over(running_window) == 1).alias("is_first"),
        (F.sum("records").over(running_window) - F.col("records")).alias(
            "records_before"
        ),
        F.first("opening", True).over(file_window).alias("header"),
        (F.sum("records").over(file_window) - 1).alias("row_count"),
        F.max("width").over(file_window).alias("width"),
        F.bool_or("is_cut_off").over(file_window).alias("is_cut_off"),
        F.bool_and("is_utf8").over(file_window).alias("is_utf8"),
    )
    return file_stats.select(
        *PIECE_KEY,
        "file_size",
        "is_first",
        "records_before",
        "header",
        "row_count",
        _file_error_message(required),
    )


def bind_columns(
    records: DataFrame,
    validation_results: DataFrame,
    columns: Sequence[str] = LINE_FIELDS,
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Return the data records of valid files as string ``columns``, with ``row_seq`` counting from 1 per file.

    Columns are resolved by header name, using the first match for a duplicate name. Empty fields,
    missing trailing fields and values in ``markers`` become null.
    """
    field_indices = [
        (F.array_position("header", name) - 1).cast("int").alias(f"_at_{name}")
        for name in columns
    ]
    layouts = validation_results.filter(F.col("error_message").isNull()).select(
        *PIECE_KEY, "records_before", *field_indices
    )
    joined = lookup_join(records, layouts, PIECE_KEY, spread_by="position")
    row_seq = F.col("records_before") + F.col("position")
    values = [
        null_if_missing(F.get("fields", f"_at_{name}"), markers).alias(name)
        for name in columns
    ]
    return joined.filter(row_seq > 0).select(
        "source_file", row_seq.alias("row_seq"), *values
    )


def _file_error_message(required: Sequence[str]) -> Column:
    missing = missing_columns(F.col("header"), required)
    header_width = F.size("header")
    return (
        F.when(~F.col("is_utf8"), "the file is not valid UTF-8")
        .when(F.col("header").isNull(), NO_HEADER_ERROR)
        .when(F.col("is_cut_off"), "a quoted field is never closed")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("the header lacks "), F.array_join(missing, ", ")),
        )
        .when(
            F.col("width") > header_width,
            F.format_string(
                "a record has %d fields, the header %d", "width", header_width
            ),
        )
        .alias("error_message")
    )
