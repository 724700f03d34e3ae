"""Streaming ingestion from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.ingest import ingest
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.sources.landing import (
    SPECIAL_NAME_PATTERN,
    Landing,
    is_landing_name,
    relative_path,
)
from tillhouse.sources.manifest import FILES_PER_STEP
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start

# The file source stops tracking, and then ignores, files this much older than the newest one it has seen.
_MAX_FILE_AGE_DAYS = 7
_DAY_MILLISECONDS = 24 * 60 * 60 * 1000


def stream_landing(
    warehouse: Warehouse,
    landing: Landing,
    checkpoint: str,
    *,
    every: str | None = None,
    files_per_load: int = FILES_PER_STEP,
) -> StreamingQuery:
    """Ingest each new landing file once, using the same checks, raw table and ingestion log as the batch load.

    The stream tracks new files and passes up to ``files_per_load`` of them at a time to the batch load.
    The log makes micro-batch replays idempotent, and lets streaming and batch runs alternate on one folder. The
    stream emits each file only once, so a failed file that has been repaired must be retried by the batch load.

    Spark's file source skips empty files, hidden files and files with an old modification time. A single listing
    picks them up at startup, so any that arrive while the stream runs wait for the next restart or batch load.
    """
    with scratch_scope(warehouse.spark):
        ingest(
            warehouse,
            landing,
            _find_files_skipped_by_stream(landing.files()),
            files_per_load=files_per_load,
        )

    reader = warehouse.spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        maxFilesPerTrigger=files_per_load,
        maxFileAge=f"{_MAX_FILE_AGE_DAYS}d",
    )
    typed_reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    new_files_df = typed_reader.load(landing.folder.pattern).select(
        relative_path(landing.folder).alias("source_file"),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified"),
    )
    if not landing.recursive:
        new_files_df = new_files_df.filter(is_landing_name(F.col("source_file")))
    return start(
        new_files_df,
        lambda batch_df, _: ingest(warehouse, landing, batch_df),
        checkpoint,
        every=every,
    )


def _find_files_skipped_by_stream(files_df: DataFrame) -> DataFrame:
    reference_time_ms = F.greatest(
        files_df.agg(F.max("modified")).scalar(), F.unix_millis(F.current_timestamp())
    )
    is_old = (
        F.col("modified")
        < reference_time_ms - (_MAX_FILE_AGE_DAYS - 1) * _DAY_MILLISECONDS
    )
    return files_df.filter(
        (F.col("size") == 0) | F.col("source_file").rlike(SPECIAL_NAME_PATTERN) | is_old
    )
