"""Helpers for writing partitioned output without a sort or shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Table

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet writer has its own buffers. A task that exceeds this limit falls back to sorting its remaining rows.
_OPEN_FILES = 32
_MIN_ROWS_PER_FILE = 10_000

_active_writes: Counter = Counter()
_active_writes_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks can skip sorting, unless the session already configures them.

    Multiple threads may use this context at once. The setting is unset when the last one exits.
    """
    session = spark._jsparkSession
    with _active_writes_lock:
        if (
            manages_setting := session in _active_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _active_writes[session] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _active_writes_lock:
                _active_writes[session] -= 1
                if not _active_writes[session]:
                    del _active_writes[session]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def is_clustered(table: Table, df: DataFrame) -> bool:
    """Return whether materialized rows can be written without repartitioning.

    Each task must write to few partitions, and output files must be large enough on average.
    The check scans one column, which is much cheaper than shuffling full rows.
    """
    if not table.partition:
        return True
    partitions_df = df.select(
        F.spark_partition_id().alias("task"),
        F.expr(table.partition.expression).alias("folder"),
    )
    file_stats_df = partitions_df.groupBy("task", "folder").count()
    task_stats_df = file_stats_df.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    meets_thresholds = (F.max("files") < _OPEN_FILES) & (
        F.sum("rows") >= F.sum("files") * _MIN_ROWS_PER_FILE
    )
    return bool(task_stats_df.agg(meets_thresholds).first()[0])
