"""Streaming aggregations that maintain the marts and data quality metrics, regardless of arrival order.

Running totals are kept in Spark's state store. Distinct orders are counted with one state entry per order, so
the orders of a high-volume month or customer are distributed across tasks rather than collected into one set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import day_of, month_key, month_of
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.marts import (
    latest_purchase_time,
    rfm_columns,
    with_average_order_value,
)
from tillhouse.operators.quality import classify
from tillhouse.runtime.files import Folder, StateFile
from tillhouse.schemas import (
    CUSTOMER_RFM,
    LOAD_STEP,
    REJECT_RATES,
    SALES_MONTHLY,
    SALES_RAW,
    SALES_VALID,
)
from tillhouse.sources.warehouse import Warehouse, WarehouseError
from tillhouse.streaming.runner import start, state_layout

_BATCHES_PER_DEDUPLICATION = 100


def stream_sales_monthly(
    warehouse: Warehouse,
    staged: DataFrame,
    checkpoint: str,
    *,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Overwrite the monthly mart after each micro-batch of staged lines."""
    visible_df = _exclude_withdrawn_lines(warehouse, staged, checkpoint)
    lines_df = visible_df.select(
        month_of("invoice_date").alias("month"), "invoice_no", "revenue"
    )
    by_month = _add_order_markers(lines_df, "month").groupBy("month")
    totals_df = by_month.agg(
        total("revenue").alias("revenue"), F.count("opens_order").alias("order_count")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        _require_no_withdrawal(warehouse, checkpoint)
        # Lines can arrive out of order, so the mart has no load_seq high-water mark.
        monthly_df = batch_df.withColumns(
            {"month_key": month_key("month"), "load_seq": F.lit(None)}
        )
        warehouse.replace(SALES_MONTHLY, with_average_order_value(monthly_df))

    with state_layout(warehouse.spark, partitions):
        return start(totals_df, write_batch, checkpoint, mode="complete", every=every)


def stream_customer_rfm(
    warehouse: Warehouse,
    staged: DataFrame,
    checkpoint: str,
    *,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's customer totals into the state store, and rebuild the RFM mart from that state.

    A new sale changes every customer's recency, so the mart is rewritten in full. Nothing else is, and only
    customers with new purchases are shuffled.
    """
    visible_df = _exclude_withdrawn_lines(warehouse, staged, checkpoint)
    lines_df = visible_df.select("customer_id", "invoice_no", "invoice_date", "revenue")
    by_customer = _add_order_markers(lines_df, "customer_id").groupBy("customer_id")
    totals_df = by_customer.agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("opens_order").alias("frequency"),
        total("revenue").alias("monetary"),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        _require_no_withdrawal(warehouse, checkpoint)
        customers_df = batch_df.persist()
        try:
            warehouse.replace(
                CUSTOMER_RFM,
                customers_df.select(*rfm_columns(latest_purchase_time(customers_df))),
            )
        finally:
            customers_df.unpersist()

    with state_layout(warehouse.spark, partitions):
        return start(totals_df, write_batch, checkpoint, mode="complete", every=every)


def stream_reject_rates(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    *,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write the share of valid rows and of each reject reason per load date, after each micro-batch of raw rows.

    Rows are counted per load step, so that steps superseded by a later load can be excluded.
    """
    outcome = F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    counts_df = (
        classify(raw)
        .groupBy(LOAD_STEP, day_of("loaded_at").alias("load_date"), outcome)
        .count()
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        visible_df = batch_df.filter(warehouse.visible_rows(SALES_RAW))
        daily_df = visible_df.groupBy("load_date", "outcome").agg(
            F.sum("count").alias("row_count")
        )
        share = safe_divide(
            F.col("row_count"), F.sum("row_count").over(Window.partitionBy("load_date"))
        )
        warehouse.replace(REJECT_RATES, daily_df.withColumn("row_share", share))

    with state_layout(warehouse.spark, partitions):
        return start(counts_df, write_batch, checkpoint, mode="complete", every=every)


def _exclude_withdrawn_lines(
    warehouse: Warehouse, staged: DataFrame, checkpoint: str
) -> DataFrame:
    """Filter out lines that were already withdrawn when the stream first started."""
    _require_no_withdrawal(warehouse, checkpoint)
    return staged.filter(warehouse.visible_rows(SALES_VALID))


def _require_no_withdrawal(warehouse: Warehouse, checkpoint: str) -> None:
    """Fail if staged lines were withdrawn since the stream first started, as running totals cannot retract them."""
    state_file = StateFile(Folder(warehouse.spark, checkpoint), "staging")
    superseded = warehouse.superseded_folders(SALES_VALID)
    if not state_file.read():
        state_file.update({"superseded": superseded})
    elif state_file.read()["superseded"] != superseded:
        raise WarehouseError(
            "staged lines were withdrawn since this stream began; start it with a new checkpoint"
        )


def _add_order_markers(lines_df: DataFrame, group_key: str) -> DataFrame:
    """Add one ``opens_order`` marker row the first time an invoice appears in each group.

    On a stream, ``dropDuplicates`` shuffles every row. Deduplicating within each task first avoids the skew
    of sending all the lines of a very large invoice to one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_DEDUPLICATION):
            arrow_table = pa.Table.from_batches(chunk)
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    orders_df = lines_df.select(group_key, "invoice_no")
    markers_df = (
        orders_df.mapInArrow(deduplicate_batches, orders_df.schema)
        .dropDuplicates()
        .withColumn("opens_order", F.lit(True))
    )
    return lines_df.unionByName(markers_df, allowMissingColumns=True)
