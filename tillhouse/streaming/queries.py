"""Streaming queries replayed from a snapshot.

Each function takes a session and the snapshot's folder. It feeds one snapshot table to a stream in increments,
restarting the stream between them, and returns what the stream wrote to a new warehouse in scratch storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import new_location
from tillhouse.runtime.session import choose_partition_count
from tillhouse.schemas import (
    CUSTOMER_RFM,
    FACT_SALES,
    INGESTION_LOG,
    LINE_FIELDS,
    REJECT_RATES,
    SALES_MONTHLY,
    SALES_RAW,
    SALES_VALID,
    Table,
)
from tillhouse.sources.snapshot import (
    new_landing,
    new_warehouse,
    read_archive,
    read_table,
    restore,
)
from tillhouse.sources.task_files import unpack_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import marts
from tillhouse.streaming.landing import stream_landing
from tillhouse.streaming.runner import split_into_increments, read_stream, replay
from tillhouse.streaming.staging import stream_into_warehouse

StreamStarter = Callable[..., StreamingQuery]

INCREMENTS = 3
_LOAD_ORDER = {SALES_RAW: "id", SALES_VALID: "load_seq"}


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream the landing files in arbitrary order and return the ingested raw rows."""
    warehouse = restore(new_warehouse(spark), data_dir, INGESTION_LOG)
    landing = new_landing(spark)
    replay(
        split_into_increments(
            read_archive(spark, data_dir), F.hash("file_name"), increments
        ),
        partial(unpack_files, folder=landing.folder),
        partial(stream_landing, warehouse, landing, new_location(spark, "checkpoint")),
    )
    return warehouse.read(SALES_RAW).select("source_file", "row_seq", *LINE_FIELDS)


def stream_to_warehouse(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream raw rows in load order into a warehouse with staged history, and return the fact table."""
    warehouse = restore(new_warehouse(spark), data_dir, SALES_VALID)
    _replay_table(warehouse, data_dir, SALES_RAW, stream_into_warehouse, increments)
    return warehouse.read(FACT_SALES).drop("id", "load_seq")


def stream_sales_monthly(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream the staged lines and return the resulting monthly mart."""
    warehouse = _replay_with_state(
        spark, data_dir, SALES_VALID, marts.stream_sales_monthly, increments
    )
    return warehouse.read(SALES_MONTHLY).drop("load_seq")


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream the staged lines and return the resulting customer RFM mart."""
    return _replay_with_state(
        spark, data_dir, SALES_VALID, marts.stream_customer_rfm, increments
    ).read(CUSTOMER_RFM)


def stream_reject_rates(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream the raw rows and return the share of each reject reason per load date."""
    return _replay_with_state(
        spark, data_dir, SALES_RAW, marts.stream_reject_rates, increments
    ).read(REJECT_RATES)


def _replay_with_state(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    start: StreamStarter,
    increments: int,
) -> Warehouse:
    """Replay a table through a stateful query, choosing the number of state partitions from its row count."""
    warehouse = new_warehouse(spark)
    partitions = choose_partition_count(
        spark, read_table(spark, data_dir, table).count()
    )
    _replay_table(
        warehouse, data_dir, table, partial(start, partitions=partitions), increments
    )
    return warehouse


def _replay_table(
    warehouse: Warehouse,
    data_dir: str,
    table: Table,
    start: StreamStarter,
    increments: int,
) -> None:
    spark = warehouse.spark
    input_folder = Folder(spark, new_location(spark, "inbox"))
    checkpoint = new_location(spark, "checkpoint")
    replay(
        split_into_increments(
            read_table(spark, data_dir, table), F.col(_LOAD_ORDER[table]), increments
        ),
        lambda df: df.write.parquet(input_folder.location, mode="append"),
        lambda: start(warehouse, read_stream(input_folder, table), checkpoint),
    )
