"""Tests for the warehouse, monthly exports, databases and scratch storage."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyarrow.fs import LocalFileSystem

from tests.support import collect_sorted_rows, write_files
from tillhouse.plans.backfill import export_by_month
from tillhouse.plans.sql import EXPORTED_LINES
from tillhouse.runtime.files import Folder, StateFile
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.session import settings
from tillhouse.schemas import CUSTOMER_RFM, DIM_PRODUCT, SALES_RAW, TABLES, ddl
from tillhouse.sources.monthly_csv import read_months
from tillhouse.sources.snapshot import read_sheets
from tillhouse.sources.task_files import make_filesystem_factory
from tillhouse.sources.warehouse import Warehouse

DECLARED_TYPES = {table.name: table.columns for table in TABLES}
CUSTOMERS = [
    (-1, 0, 1, Decimal("0.01"), False, "One-time"),
    (7, 12, 3, Decimal("20.50"), True, "Repeat"),
    (2**62, 400, 9, Decimal("1234567890123456789012.34"), True, "Loyal"),
]


def create_raw_df(spark, *rows):
    """Create a raw sales DataFrame from (ID, source file, load day) tuples."""
    records = [
        {"id": row_id, "source_file": name, "loaded_at": datetime(2024, 1, day)}
        for row_id, name, day in rows
    ]
    return spark.createDataFrame(records, ddl(SALES_RAW.columns))


def test_new_tables_are_empty_and_match_declared_schemas(warehouse):
    assert {
        table.name: dict(warehouse.read(table).dtypes) for table in TABLES
    } == DECLARED_TYPES
    assert collect_sorted_rows(warehouse.row_counts(), "row_count") == [(0,)] * 11


def test_insert_absent_does_not_overwrite_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "odd [name] 100%").create()
    for rows in ([("A1", "first", 1)], [("A1", "second", 2), ("a1", None, 3)]):
        warehouse.insert_absent(
            DIM_PRODUCT, spark.createDataFrame(rows, ddl(DIM_PRODUCT.columns))
        )
    assert collect_sorted_rows(warehouse.read(DIM_PRODUCT)) == [
        ("A1", "first", 1),
        ("a1", None, 3),
    ]


def test_replace_files_supersedes_only_affected_partitions(spark, warehouse, tmp_path):
    warehouse.append(
        SALES_RAW,
        create_raw_df(spark, (1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "b", 3)),
    )
    warehouse.append(SALES_RAW, create_raw_df(spark, (5, "b", 1)))
    paths_before = set(tmp_path.glob("warehouse/raw/**/*.parquet"))
    files_df = spark.createDataFrame([("a",), ("c",)], "source_file string")
    warehouse.replace_files(SALES_RAW, files_df, create_raw_df(spark, (6, "a", 2)))
    assert collect_sorted_rows(warehouse.read(SALES_RAW), "id", "source_file") == [
        (2, "b"),
        (4, "b"),
        (5, "b"),
        (6, "a"),
    ]
    assert [name[-2:] for name in warehouse.superseded_folders(SALES_RAW)] == [
        "01",
        "02",
    ]
    assert paths_before < set(tmp_path.glob("warehouse/raw/**/*.parquet"))

    warehouse.register("replaced_")
    assert collect_sorted_rows(
        spark.table("replaced_raw.sales_raw")
    ) == collect_sorted_rows(warehouse.read(SALES_RAW))
    assert {
        t.name: dict(spark.table(f"replaced_{t.full_name}").dtypes) for t in TABLES
    } == DECLARED_TYPES


@pytest.mark.parametrize("notes_written", range(4))
def test_replacement_interrupted_at_any_state_update_does_not_lose_or_duplicate_rows(
    spark, warehouse, notes_written
):
    warehouse.append(SALES_RAW, create_raw_df(spark, (1, "a", 1), (2, "b", 1)))
    files_df = create_raw_df(spark, (0, "a", 1))
    allowed_updates = iter(range(notes_written))
    original_update = StateFile.update

    def update_or_fail(state_file, changes):
        next(allowed_updates)
        original_update(state_file, changes)

    with patch.object(StateFile, "update", update_or_fail), pytest.raises(
        StopIteration
    ):
        warehouse.replace_files(SALES_RAW, files_df, create_raw_df(spark, (3, "a", 2)))
    assert collect_sorted_rows(
        warehouse.read(SALES_RAW).filter("source_file = 'b'"), "id"
    ) == [(2,)]
    assert (
        warehouse.highest(SALES_RAW)
        == max(collect_sorted_rows(warehouse.read(SALES_RAW), "id"))[0]
    )
    warehouse.replace_files(SALES_RAW, files_df, create_raw_df(spark, (4, "a", 2)))
    assert collect_sorted_rows(warehouse.read(SALES_RAW), "id") == [(2,), (4,)]


@pytest.mark.parametrize("remains", [b"", b'{"version": 3, "con'])
def test_truncated_state_file_falls_back_to_previous_version(spark, tmp_path, remains):
    state_file = StateFile(Folder(spark, tmp_path), "marks")
    for changes in ({"a": 1}, {"b": 2}, {"a": 3}):
        state_file.update(changes)
    assert state_file.read() == {"a": 3, "b": 2}
    (tmp_path / "marks.odd.json").write_bytes(remains)
    assert state_file.read() == {"a": 1, "b": 2}


def test_tasks_open_remote_storage_with_hadoop_config(spark, tmp_path):
    remote_folder = Folder(spark, tmp_path)
    remote_folder.location = f"s3a://made-up-bucket{tmp_path}"
    with settings(spark, {"fs.s3a.endpoint": "storage.example"}):
        filesystem_factory = make_filesystem_factory(remote_folder)
    with patch(
        "pyarrow.fs.HadoopFileSystem", return_value=LocalFileSystem()
    ) as mock_hadoop_fs:
        filesystem_factory().create_dir("made")
    expected = {
        "fs.defaultFS": "s3a://made-up-bucket/",
        "fs.s3a.endpoint": "storage.example",
    }
    assert mock_hadoop_fs.call_args.kwargs["extra_conf"].items() >= expected.items()
    assert (tmp_path / "made").is_dir()


def test_export_does_not_overwrite_unrelated_files(spark, snapshots, tmp_path):
    write_files(tmp_path, {"monthly/budget.csv": "keep"})
    with pytest.raises(FileExistsError, match="budget.csv"):
        export_by_month(read_sheets(spark, snapshots["empty"]), Folder(spark, tmp_path))
    assert (tmp_path / "monthly/budget.csv").read_text() == "keep"


def test_reading_corrupt_export_raises(spark, tmp_path):
    write_files(
        tmp_path, {"monthly/2024-01_00000000.csv": 'id\n"cut off for this test'}
    )
    with pytest.raises(ValueError, match="never closed"):
        read_months(Folder(spark, tmp_path), spark.range(1).schema)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "not ours").write_text("")
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf), scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        assert all(
            tmp_path in Path(uri.removeprefix("file://")).parents
            for uri in materialized_df.inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
