"""Split large CSV files into chunks of complete records so that one file can be parsed in parallel.

Spark can split a text file at any line feed, but a line feed may lie inside a quoted field, which depends
on all the preceding text. Each chunk of lines is therefore first scanned independently for both possible
start states: inside and outside quotes. A prefix scan over these small summaries then resolves the actual
state at each boundary, and the remainder of a record that crosses one is appended to the chunk where it began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ends_in_quotes, length_to_line_end
from tillhouse.operators.csv_records import PIECE_KEY
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

# The reader strips any byte order mark, and the last line gets a line feed whether or not the file has one.
_BOM_BYTES = 3
_SURPLUS_IF_EXACT = (0, -_BOM_BYTES)
_SURPLUS_IF_PADDED = (1, 1 - _BOM_BYTES)
# Each chunk is a row of 1 MB or more. By default, Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def pieces_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble lines into chunks of complete CSV records.

    ``lines`` has ``source_file``, ``file_size``, ``piece`` (the id of a bounded chunk of consecutive lines),
    ``line_no`` (the order within the chunk) and ``line`` (the text without its line feed). The output ``file_size``
    is null if the bytes read do not match it, for example after a truncated read.

    Records of any length are reassembled unless the file ends inside quotes. Such a file fails anyway, and
    reassembling it would send everything after the unclosed quote to a single task.
    """
    text = F.concat(_concat_ordered("line_no", "line", "\n"), F.lit("\n"))
    text_in_quotes = F.concat(F.lit('"'), F.col("text"))
    chunks = materialize(
        lines.groupBy(*PIECE_KEY, "file_size")
        .agg(text.alias("text"))
        .select(
            "*",
            F.length("text").alias("length"),
            F.octet_length("text").alias("bytes"),
            ends_in_quotes(F.col("text")).alias("opens"),
            ends_in_quotes(text_in_quotes).alias("stays_open"),
            (length_to_line_end(text_in_quotes) - 1).alias("overhang"),
        ),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    repairs = materialize(_chunks_to_repair(chunks))
    flagged = lookup_join(
        chunks.select(*PIECE_KEY, "file_size", "text"),
        repairs,
        PIECE_KEY,
        "left",
        spread_by="piece",
    )
    flagged = flagged.withColumn(
        "text", F.coalesce(F.left("text", "true_length"), "text")
    )

    continuations = (
        flagged.filter("overhang IS NOT NULL AND NOT (is_cut_off OR is_short)")
        .withColumn("text", F.left("text", "overhang"))
        .groupBy("source_file", "owner")
        .agg(_concat_ordered("piece", "text", "").alias("rest"))
        .withColumnRenamed("owner", "piece")
    )
    trimmed_text = F.substr("text", F.coalesce("overhang", F.lit(0)) + 1)
    joined = lookup_join(flagged, continuations, PIECE_KEY, "left", spread_by="piece")
    file_size = F.when(~F.coalesce("is_short", F.lit(False)), F.col("file_size")).alias(
        "file_size"
    )
    return joined.select(
        *PIECE_KEY, file_size, F.concat_ws("", trimmed_text, "rest").alias("text")
    )


def _chunks_to_repair(chunks: DataFrame) -> DataFrame:
    """Return chunks that start inside quotes, end with an added line feed, or belong to a partially read file.

    Chunks that start inside quotes have ``overhang`` (the length of the continued record in this chunk) and
    ``owner`` (the chunk where that record began). Chunks with an added line feed have ``true_length``. All rows
    flag whether the file ends inside quotes (``is_cut_off``) or has a size mismatch (``is_short``).
    """
    chunk_window = Window.partitionBy("source_file").orderBy("piece")
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")

    # A chunk preserves, toggles or resets the quote state. Its end state is the last reset plus the toggles since.
    toggle_count = F.count_if(opens & ~stays_open).over(chunk_window)
    reset_offset = F.when(opens == stays_open, opens.cast("int") - F.col("flips"))
    ends_open = (
        F.coalesce(F.last(reset_offset, True).over(chunk_window), F.lit(0))
        + F.col("flips")
    ) % 2 == 1
    has_record_start = ~F.col("starts_open") | (F.col("overhang") < F.col("length"))
    extra_bytes = F.sum("bytes").over(file_window) - F.col("file_size")
    is_padded = F.lead("piece").over(chunk_window).isNull() & extra_bytes.isin(
        *_SURPLUS_IF_PADDED
    )
    return (
        chunks.withColumns(
            {
                "flips": toggle_count,
                "true_length": F.when(is_padded, F.col("length") - 1),
            }
        )
        .withColumn("ends_open", ends_open)
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(chunk_window))
        .withColumn(
            "last_beginning",
            F.last(F.when(has_record_start, F.col("piece")), True).over(chunk_window),
        )
        .withColumn("owner", F.lag("last_beginning").over(chunk_window))
        .withColumn("is_cut_off", F.last("ends_open").over(file_window))
        .withColumn(
            "is_short", ~extra_bytes.isin(*_SURPLUS_IF_EXACT, *_SURPLUS_IF_PADDED)
        )
        .filter("starts_open OR is_short OR true_length IS NOT NULL")
        .withColumn("overhang", F.when(F.col("starts_open"), F.col("overhang")))
        .select(
            *PIECE_KEY, "overhang", "owner", "true_length", "is_cut_off", "is_short"
        )
    )


def _concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], separator
    )
