"""Helpers for reading, starting and replaying streams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ranges import sample_range_bounds
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.session import settings
from tillhouse.schemas import LOAD_STEP, Table, ddl

# Use RocksDB because the state never expires and would outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def read_stream(folder: Folder, table: Table) -> DataFrame:
    """Read a folder of Parquet files as a stream, using a table's declared schema.

    Partition columns are included. Files outside a load step folder are assigned step 0.
    """
    reader = folder.spark.readStream.schema(ddl(table.columns)).option(
        "recursiveFileLookup", True
    )
    step_digits = F.regexp_extract(
        F.substring_index("_metadata.file_path", "/", -3),
        rf"^{LOAD_STEP}=(\d{{1,18}})/",
        1,
    )
    # The leading zero makes an empty match cast to 0. A failed cast would incur an exception for every row.
    partition_columns = (
        {LOAD_STEP: F.concat(F.lit("0"), step_digits).cast("bigint")}
        if table.in_steps
        else {}
    )
    if table.partition:
        partition_columns[table.partition.column] = F.expr(table.partition.expression)
    return reader.parquet(folder.pattern).withColumns(partition_columns)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, which must be idempotent.

    The query processes the available data and stops, unless given a trigger interval such as ``every="5 minutes"``.
    When restarted with the same ``checkpoint``, it resumes where it left off.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


@contextmanager
def state_layout(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use the RocksDB state store for queries started inside the block, unless the session is configured otherwise.

    The number of state ``partitions`` defaults to the shuffle partition count, and is fixed when a query first starts.
    """
    with _query_start_lock:
        overrides = {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        with settings(spark, overrides):
            yield


def split_into_increments(
    df: DataFrame, sort_key: Column, max_increments: int
) -> list[DataFrame]:
    """Split rows into at most ``max_increments`` similarly sized, ascending ranges of a non-null integer key."""
    bounds = sample_range_bounds(df, df.count(), sort_key, max_increments)
    bound_conditions = [
        F.lit(True),
        *[sort_key >= bound for bound in bounds],
        F.lit(False),
    ]
    return [
        df.filter(at_least_lower & ~at_least_upper)
        for at_least_lower, at_least_upper in pairwise(bound_conditions)
    ]


def replay(
    increments: Iterable[DataFrame],
    write_input: Callable[[DataFrame], None],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Replay historical data like scheduled runs: write each increment, then run the query until it finishes."""
    for increment_df in increments:
        write_input(increment_df)
        start_query().awaitTermination()
