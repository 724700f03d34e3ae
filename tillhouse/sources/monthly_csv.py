"""Write and read invoice lines as landing CSV files, partitioned by sale month.

Files are written to ``<folder>/monthly/<month>_<part>.csv``. File names and contents are deterministic,
so a load that tracks files by name can resume after a re-export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_key
from tillhouse.functions.measures import integer_divide
from tillhouse.functions.parsing import TIME_FORMAT
from tillhouse.operators.csv_records import bind_columns, validate_files, parse_records
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import materialize, materialize_all
from tillhouse.sources.landing import Landing
from tillhouse.sources.manifest import in_steps, list_files
from tillhouse.sources.task_files import rename_files

ROWS_PER_FILE = 100_000

_SUBFOLDER = "monthly"
_EXPORTED_NAME = r"([^/]+)_\d{8}\.csv"
# Spark's part file names contain a task number, a UUID and a file counter.
_WRITTEN_NAME = r"export_month=([^/]+)/part-(\d+)-[0-9a-f-]+\.c(\d+)\.csv"
# The landing CSV dialect. By default, Spark escapes with backslashes, trims values and writes ISO 8601 timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "compression": "none",
}


def exported_files(folder: Folder) -> Landing:
    """Return the folder's monthly files as a landing source."""
    return Landing(folder / _SUBFOLDER)


def write_months(
    lines: DataFrame,
    order: Sequence[str],
    folder: Folder,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite the folder's monthly files with ``lines``, which must have an invoice date.

    Within a month, rows are sorted by the ``order`` columns across files in name order. Those columns are not written.
    Large months are split across multiple tasks.
    """
    target = folder / _SUBFOLDER
    _require_only_exported_files(target)
    with_month_df = lines.withColumn("export_month", month_key("invoice_date"))
    numbered_df = with_row_number(
        with_month_df, "_position", order, keys=["export_month"], start=0
    )
    partitioned_df = numbered_df.repartitionByRange(
        "export_month", integer_divide(F.col("_position"), rows_per_file)
    )
    writer = (
        partitioned_df.sortWithinPartitions("export_month", "_position")
        .drop("_position", *order)
        .write
    )
    writer.options(
        maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy("export_month").mode("overwrite").format("csv").save(
        target.location
    )
    rename_files(_build_rename_mapping(list_files(target, recursive=True)), target)


def read_months(folder: Folder, schema: StructType) -> DataFrame:
    """Read exported lines, adding ``month_key`` from the file path and a 1-based ``row_seq`` within each month."""
    landing = exported_files(folder)
    batches = (
        parse_records(landing.read(batch)) for batch in in_steps(landing.files())
    )
    records_df = materialize_all(
        folder.spark, batches, parse_records(landing.read([])).schema
    )
    validation_df = materialize(validate_files(records_df, schema.names))
    if invalid_file := validation_df.filter("error_message IS NOT NULL").first():
        raise ValueError(
            f"{invalid_file.source_file} is not as it was exported: {invalid_file.error_message}"
        )

    month = F.regexp_extract("source_file", _EXPORTED_NAME, 1)
    row_offset = F.sum("row_count").over(
        Window.partitionBy(month).orderBy("source_file")
    ) - F.col("row_count")
    offsets_df = validation_df.filter("is_first").select(
        "source_file", month.alias("month_key"), row_offset.alias("rows_before")
    )
    raw_df = bind_columns(records_df, validation_df, schema.names, markers=())
    return lookup_join(raw_df, offsets_df, ["source_file"], spread_by="row_seq").select(
        "month_key",
        (F.col("rows_before") + F.col("row_seq")).alias("row_seq"),
        *[F.col(field.name).cast(field.dataType) for field in schema],
    )


def _require_only_exported_files(target: Folder) -> None:
    """Raise ``FileExistsError`` if overwriting the target would delete files not written by a previous export."""
    if target.exists():
        is_export_file = F.col("source_file").rlike(
            f"^(_SUCCESS|{_EXPORTED_NAME}|{_WRITTEN_NAME})$"
        )
        if (
            unexpected := list_files(target, recursive=True)
            .filter(~is_export_file)
            .first()
        ):
            raise FileExistsError(
                f"{target.location} holds files that no export wrote, such as {unexpected.source_file}"
            )


def _build_rename_mapping(manifest_df: DataFrame) -> DataFrame:
    """Map each part file's ``name`` to a ``new_name`` built from its month and its index within that month."""
    part_files_df = manifest_df.filter(F.col("source_file").rlike(_WRITTEN_NAME))
    month, task, counter = (
        F.regexp_extract("source_file", _WRITTEN_NAME, group) for group in (1, 2, 3)
    )
    index = (
        F.row_number().over(
            Window.partitionBy(month).orderBy(
                task.try_cast("int"), counter.try_cast("int")
            )
        )
        - 1
    )
    new_name = F.format_string("%s_%08d.csv", month, index)
    return part_files_df.select(
        F.col("source_file").alias("name"), new_name.alias("new_name")
    )
