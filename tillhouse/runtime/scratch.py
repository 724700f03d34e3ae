"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor and cuts lineage. Unlike a cache it also tells the
optimizer its true size, and lets later steps read only the columns they need.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillhouse.runtime.files import Folder
from tillhouse.runtime.session import is_local_mode


class ScratchFolder(Folder):
    """A temporary folder with a random name. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "tillhouse"):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder if the JVM is still running. Errors are ignored so that cleanup cannot fail a job."""
        with suppress(Py4JError, OSError):
            self._storage.delete(self._path, True)


_active_scope: ContextVar[ScratchFolder | None] = ContextVar("open_scope", default=None)
_application_folders: dict[str, ScratchFolder] = {}


def shared_location(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = ScratchFolder(spark, tempfile.gettempdir())
    atexit.register(temp_folder.remove)
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the active ``scratch_scope`` exits or, if none, at application exit."""
    parent = _active_scope.get() or _application_folder(spark)
    return f"{parent.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created inside the block on exit."""
    with ScratchFolder(spark, shared_location(spark)) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(
    df: DataFrame, location: str | None = None, **parquet_options: int
) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back.

    To let the result outlive a ``scratch_scope``, pass a ``new_location`` obtained before entering the scope.
    """
    location = location or new_location(df.sparkSession, "table")
    df.write.options(**parquet_options).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return the named aggregates, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def materialize_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    """Append DataFrames to a single table sequentially, so that only one query plan is held at a time."""
    folder = Folder(spark, new_location(spark, "table"))
    folder.create()
    for df in dfs:
        df.write.parquet(folder.location, mode="append")
    return spark.read.schema(schema).parquet(folder.pattern)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    location = new_location(spark, "table")
    with scratch_scope(spark):
        return materialize(compute(), location)


def _application_folder(spark: SparkSession) -> ScratchFolder:
    checkpoint_dir = shared_location(spark)
    if checkpoint_dir not in _application_folders:
        folder = _application_folders[checkpoint_dir] = ScratchFolder(
            spark, checkpoint_dir
        )
        atexit.register(folder.remove)
    return _application_folders[checkpoint_dir]
