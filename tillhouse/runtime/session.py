"""SparkSession setup for the CLI, and session helpers used by the jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles several hundred plans, and a stream compiles the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every stream would recompile its plans and look up classes remotely.
    "spark.sql.artifact.isolation.enabled": "false",
}
MIN_ROWS_PER_TASK = 25_000
_AMPLE_ROWS_PER_TASK = 2_000_000
# Callers keep a sample or total per partition, so cap the partition count and let partitions grow instead.
_MAX_TASKS = 50_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings default to the spark-submit configuration."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block retains the overrides."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession,
    row_count: int,
    min_rows: int = MIN_ROWS_PER_TASK,
    target_rows: int = _AMPLE_ROWS_PER_TASK,
) -> int:
    """Choose a partition count for shuffles that adaptive query execution cannot tune.

    Use one partition per core, limited by ``spark.sql.shuffle.partitions`` and ``min_rows`` per partition.
    Larger inputs get one partition per ``target_rows`` rows.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
        row_count // min_rows,
    )
    return max(parallelism, min(row_count // target_rows, _MAX_TASKS), 2)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's process, disks and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
