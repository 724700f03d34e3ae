"""List and read CSV files in the landing folder."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import integer_divide
from tillhouse.operators.csv_splitting import pieces_from_lines
from tillhouse.runtime.files import FileEntry, Folder
from tillhouse.runtime.scratch import new_location
from tillhouse.runtime.session import settings
from tillhouse.sources.manifest import as_manifest, list_files
from tillhouse.sources.task_files import copy_files

# Spark's file sources skip names that start with a dot or underscore, and cannot open names containing a colon.
SPECIAL_NAME_PATTERN = r"(^|/)[._]|:"

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"
_BYTES_PER_TASK = 64 * 1024 * 1024
_BYTES_WORTH_AN_OPEN = 64 * 1024
_ERROR_LINE = re.compile(
    r"(?m)^(?:Caused by: |: )?(?:[\w.]+\.)?(\w+(?:Exception|Error): .*)"
)


def is_landing_name(path: Column) -> Column:
    """Check whether a relative path is a landing file: top-level, with a lowercase ``.csv`` extension."""
    return path.endswith(".csv") & ~path.contains("/")


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def relative_path(folder: Folder, uri_column: str = "_metadata.file_path") -> Column:
    """Convert the file URI in ``uri_column`` to a path relative to ``folder``."""
    path = F.regexp_replace(uri_column, _SCHEME_AND_HOST, "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        decoded,
        F.lit(len(re.sub(_SCHEME_AND_HOST, "", folder.location).rstrip("/")) + 2),
    )


@dataclass(frozen=True)
class Landing:
    """A landing folder for incoming CSV files, each identified by its relative path.

    Files up to ``whole_file_bytes`` are read as a single chunk. Larger files are split across tasks in
    chunks of about ``lines_per_piece`` lines. Neither setting affects what is loaded or which files fail.
    """

    folder: Folder
    recursive: bool = False
    whole_file_bytes: int = 16 * 1024 * 1024
    lines_per_piece: int = 10_000

    def files(self) -> DataFrame:
        """Return a manifest of the landing files. Raises ``FileNotFoundError`` if the folder is missing."""
        return list_files(self.folder, self.recursive).filter(
            F.col("source_file").endswith(".csv")
        )

    def read(
        self, files: Sequence[FileEntry], *, omit_unreadable: bool = False
    ) -> DataFrame:
        """Read the given files as record-aligned text chunks, without listing the folder. Empty files are skipped.

        With ``omit_unreadable``, a file that cannot be fully read does not raise. It produces either no chunks or
        chunks with a null ``file_size``, and the caller must report it.
        """
        regular_files = [
            entry
            for entry in files
            if entry.size and not re.search(SPECIAL_NAME_PATTERN, entry.name)
        ]
        special_files = [
            entry
            for entry in files
            if entry.size and re.search(SPECIAL_NAME_PATTERN, entry.name)
        ]
        chunks_df = self._read_pieces(self.folder, regular_files, omit_unreadable)
        return (
            chunks_df.unionByName(self._read_copies(special_files, omit_unreadable))
            if special_files
            else chunks_df
        )

    def read_error(self, file: FileEntry) -> str | None:
        """Re-read a file and return the root cause of the failure, or ``None`` if the read succeeds."""
        try:
            self.read([file]).write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            return [
                str(error).strip().splitlines()[0],
                *_ERROR_LINE.findall(str(error)),
            ][-1]
        return None

    def _read_copies(
        self, files: Sequence[FileEntry], omit_unreadable: bool
    ) -> DataFrame:
        spark = self.folder.spark
        temp_folder = Folder(spark, new_location(spark, "landing"))
        names_df = as_manifest(spark, files).selectExpr(
            "source_file AS name", "sha2(source_file, 256) AS new_name"
        )
        copy_files(names_df, self.folder, temp_folder, ignore_errors=omit_unreadable)
        copies = [
            entry._replace(name=sha256(entry.name.encode()).hexdigest())
            for entry in files
        ]
        chunks_df = self._read_pieces(
            temp_folder, copies, omit_unreadable
        ).withColumnRenamed("source_file", "new_name")
        # Safe to broadcast: the mapping holds at most one batch of file names.
        return (
            chunks_df.join(F.broadcast(names_df), "new_name")
            .drop("new_name")
            .withColumnRenamed("name", "source_file")
        )

    def _read_pieces(
        self, folder: Folder, files: Sequence[FileEntry], omit_unreadable: bool
    ) -> DataFrame:
        small_files = [entry for entry in files if entry.size <= self.whole_file_bytes]
        large_files = [entry for entry in files if entry.size > self.whole_file_bytes]
        # By default, Spark starts a task for every 32 files, however small they are.
        scan_cost_bytes = sum(
            entry.size + _BYTES_WORTH_AN_OPEN for entry in small_files
        )
        task_count = max(
            folder.spark.sparkContext.defaultParallelism,
            scan_cost_bytes // _BYTES_PER_TASK,
        )
        chunks_df = _read_whole_files(
            _scan(folder, small_files, omit_unreadable, wholetext=True)
        ).coalesce(task_count)
        if large_files:
            lines_df = _scan(folder, large_files, omit_unreadable, lineSep="\n")
            chunks_df = chunks_df.unionByName(
                _read_split_files(lines_df, self.lines_per_piece)
            )
        return chunks_df.withColumn("source_file", relative_path(folder, "source_file"))


def _scan(
    folder: Folder,
    files: Sequence[FileEntry],
    omit_unreadable: bool,
    **options: str | bool,
) -> DataFrame:
    spark = folder.spark
    reader = spark.read.options(
        ignoreCorruptFiles=omit_unreadable,
        ignoreMissingFiles=omit_unreadable,
        **options,
    )
    # By default, Spark would launch one file listing task per path.
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    try:
        with settings(spark, conf):
            return reader.format("text").load(
                [(folder / entry.name).pattern for entry in files]
            )
    except AnalysisException:
        existing_files = [entry for entry in files if folder.holds(entry.name)]
        if not omit_unreadable or len(existing_files) == len(files):
            raise
        return _scan(folder, existing_files, omit_unreadable, **options)


def _read_whole_files(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        *_chunk_columns(F.lit(0)), strip_byte_order_mark(F.col("value")).alias("text")
    )


def _read_split_files(text_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    lines_df = text_df.withColumn("line_no", F.monotonically_increasing_id())
    chunk_columns = _chunk_columns(integer_divide(F.col("line_no"), lines_per_chunk))
    return pieces_from_lines(
        lines_df.select(*chunk_columns, "line_no", F.col("value").alias("line"))
    )


def _chunk_columns(part: Column) -> list[Column]:
    chunk_id = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        part.cast("bigint").alias("part"),
    )
    return [
        F.col("_metadata.file_path").alias("source_file"),
        chunk_id.alias("piece"),
        F.col("_metadata.file_size"),
    ]
