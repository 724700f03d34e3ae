"""File manifests: folder listings stored as tables, so that the driver holds at most one page in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import integer_divide
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime.files import FileEntry, Folder
from tillhouse.runtime.scratch import (
    materialize_all,
    materialize_with_metrics,
    new_location,
)

MANIFEST_SCHEMA = "source_file string, size bigint, modified bigint"
# Spark needs every file path to plan a scan, so large folders are read in batches of this size.
FILES_PER_STEP = 50_000


def list_files(folder: Folder, recursive: bool = False) -> DataFrame:
    """Materialize a folder listing in scratch storage. Raises ``FileNotFoundError`` if the folder is missing."""
    pages = (
        as_manifest(folder.spark, page)
        for page in batched(folder.files(recursive), FILES_PER_STEP)
    )
    return materialize_all(folder.spark, pages, MANIFEST_SCHEMA)


def as_manifest(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Convert a non-empty page or batch of file entries to a manifest DataFrame."""
    return spark.createDataFrame(
        pa.table(list(zip(*files)), names=["source_file", "size", "modified"])
    ).coalesce(1)


def in_steps(
    manifest_df: DataFrame, batch_size: int = FILES_PER_STEP
) -> Iterator[list[FileEntry]]:
    """Yield a manifest's files in name order, in batches of ``batch_size``. Each batch is collected lazily."""
    spark = manifest_df.sparkSession
    files_df, metrics = materialize_with_metrics(manifest_df, files=F.count("*"))
    batch_count = ceil(metrics["files"] / batch_size)
    if batch_count > 1:
        folder = Folder(spark, new_location(spark, "steps"))
        numbered_df = with_row_number(files_df, "step", ["source_file"])
        numbered_df.withColumn(
            "step", integer_divide(F.col("step") - 1, batch_size)
        ).write.parquet(folder.location, None, "step")
    for index in range(batch_count):
        batch_df = (
            spark.read.schema(MANIFEST_SCHEMA).parquet(
                (folder / f"step={index}").pattern
            )
            if batch_count > 1
            else files_df
        )
        yield sorted(map(FileEntry, *batch_df.toArrow().to_pydict().values()))
