"""Write, copy and rename files on executors using exact file names, which Spark's writers do not support.

Remote storage is opened through Hadoop's native client with the session's Hadoop settings, so tasks use the same
connectors and credentials as Spark. Executors without that client fall back to PyArrow's own connectors.
"""

from __future__ import annotations

import posixpath
import re
import shutil
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.files import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STORAGE_SETTINGS = r"^(fs|dfs|hadoop\.security)\."


def unpack_files(archive: DataFrame, folder: Folder) -> None:
    """Write each row's ``content`` to ``file_name`` in the folder. Task retries are idempotent.

    Names that are not file paths inside the folder, such as ``../notes.csv``, are skipped.
    """

    def write_file(row: dict, filesystem: fs.FileSystem) -> None:
        with _open_output_stream(filesystem, row["file_name"]) as output_stream:
            output_stream.write(row["content"])

    folder.create()
    valid_df = archive.filter(
        ~F.arrays_overlap(F.split("file_name", "/"), F.lit(["", ".", ".."]))
    )
    _for_each_row(
        valid_df.select("file_name", F.col("content").cast("binary")),
        write_file,
        folder,
    )


def copy_files(
    names_df: DataFrame, source: Folder, target: Folder, *, ignore_errors: bool = False
) -> None:
    """Copy each row's file from ``name`` in the source folder to ``new_name`` in the target folder.

    With ``ignore_errors``, an unreadable file results in a truncated or missing copy.
    """

    def copy_file(
        row: dict, source_fs: fs.FileSystem, target_fs: fs.FileSystem
    ) -> None:
        with (
            suppress(*[OSError] * ignore_errors),
            source_fs.open_input_stream(
                f"/{row['name']}", compression=None
            ) as input_stream,
            _open_output_stream(target_fs, row["new_name"]) as output_stream,
        ):
            shutil.copyfileobj(input_stream, output_stream)

    target.create()
    _for_each_row(_repartition_files(names_df), copy_file, source, target)


def rename_files(names_df: DataFrame, folder: Folder) -> None:
    """Rename each row's file from ``name`` to ``new_name`` in the folder. Task retries skip files already renamed."""

    def rename_file(row: dict, filesystem: fs.FileSystem) -> None:
        source_info, target_info = filesystem.get_file_info(
            [row["name"], row["new_name"]]
        )
        if source_info.is_file or not target_info.is_file:
            filesystem.move(row["name"], row["new_name"])

    _for_each_row(_repartition_files(names_df), rename_file, folder)


def make_filesystem_factory(folder: Folder) -> Callable[[], fs.FileSystem]:
    """Return a factory that tasks can call to open a PyArrow file system rooted at ``folder``."""
    if folder.location.startswith("file:"):
        return partial(_open_filesystem, folder.location, {})
    hadoop_conf = folder.spark._jsparkSession.sessionState().newHadoopConf()
    return partial(
        _open_filesystem,
        folder.location,
        dict(hadoop_conf.getValByRegex(_STORAGE_SETTINGS)),
    )


def _open_filesystem(location: str, hadoop_settings: dict[str, str]) -> fs.FileSystem:
    fs_uri, path = re.fullmatch(r"(?s)([^:]+:(?://[^/]*)?)(.*)", location).groups()
    if fs_uri == "file:":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    try:
        filesystem = fs.HadoopFileSystem(
            "default", 0, extra_conf={**hadoop_settings, "fs.defaultFS": f"{fs_uri}/"}
        )
    except OSError:
        filesystem, path = fs.FileSystem.from_uri(
            quote(location, safe="/:@").replace("s3a:", "s3:", 1)
        )
    return fs.SubTreeFileSystem(path, filesystem)


def _repartition_files(names_df: DataFrame) -> DataFrame:
    """Repartition file names across all cores, since each row triggers far more I/O than its size suggests."""
    return names_df.repartition(
        names_df.sparkSession.sparkContext.defaultParallelism, "name"
    )


def _for_each_row(df: DataFrame, action: Callable[..., None], *folders: Folder) -> None:
    filesystem_factories = [make_filesystem_factory(folder) for folder in folders]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystems = [factory() for factory in filesystem_factories]
        for batch in batches:
            for row in batch.to_pylist():
                action(row, *filesystems)
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _open_output_stream(filesystem: fs.FileSystem, name: str) -> pa.NativeFile:
    if parent := posixpath.dirname(name):
        filesystem.create_dir(f"/{parent}")
    return filesystem.open_output_stream(f"/{name}", compression=None)
