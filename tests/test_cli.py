"""End-to-end CLI tests, from a landing folder or source sheets to saved and published results."""

import re
from decimal import Decimal

import pytest

from tests.samples import FIRST_BATCH_FILES
from tests.support import collect_sorted_rows, write_files
from tillhouse.cli import main
from tillhouse.plans.sql import BACKFILLED_CUSTOMER_RFM
from tillhouse.queries import QUERIES
from tillhouse.schemas import FACT_SALES, SALES_MONTHLY
from tillhouse.sources.snapshot import SHEETS
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(*arguments) -> str:
        assert main([str(argument) for argument in arguments], spark) == 0
        return capsys.readouterr().out

    return run_command


def test_steps_run_individually_and_reports_read_the_live_warehouse(
    spark, run, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", FIRST_BATCH_FILES)
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "out"
    assert "the header lacks country" in run(
        "ingest", "--warehouse", warehouse_dir, "--landing", landing_dir
    )
    assert "valid_rows=7, rejected_rows=7" in run(
        "validate", "--warehouse", warehouse_dir
    )
    run(
        "stream",
        "sales-monthly",
        "--warehouse",
        warehouse_dir,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read(SALES_MONTHLY), "order_count"
    ) == [(1,), (4,)]
    assert "28.01" in run("refresh", "--warehouse", warehouse_dir)
    assert "£28" in run("dashboard", "--warehouse", warehouse_dir)
    run(
        "query",
        "fact_mart_revenue_gap",
        "--data",
        warehouse_dir,
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/fact_mart_revenue_gap"), "revenue_gap"
    ) == [(0,), (Decimal("2.5"),)]


def test_streams_load_files_recursively_into_star_schema(spark, run, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {f"shop/{name}": text for name, text in FIRST_BATCH_FILES.items()},
    )
    warehouse_dir = tmp_path / "warehouse"
    run(
        "watch",
        "--warehouse",
        warehouse_dir,
        "--landing",
        landing_dir,
        "--recursive",
        "--checkpoint",
        tmp_path / "load",
    )
    run(
        "stream",
        "staging",
        "--warehouse",
        warehouse_dir,
        "--checkpoint",
        tmp_path / "staging",
    )
    run("check", "--warehouse", warehouse_dir)
    assert (
        sum(
            revenue
            for (revenue,) in collect_sorted_rows(
                Warehouse(spark, warehouse_dir).read(FACT_SALES), "revenue"
            )
        )
        * 100
        == 2801
    )


def test_export_reports_each_exported_month(run, snapshots, tmp_path):
    stdout = run(
        "export", f"{snapshots['awkward']}/{SHEETS[0]}.parquet", "--landing", tmp_path
    )
    months = sorted(path.name.split("_")[0] for path in tmp_path.glob("monthly/*.csv"))
    assert months
    assert re.findall(r"\d{4}-\d\d", stdout) == months


def test_headers_are_checked_without_loading(spark, run, tmp_path):
    run(
        "headers",
        "--landing",
        write_files(tmp_path / "landing", FIRST_BATCH_FILES),
        "--output",
        tmp_path,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/headers"),
        "file_name",
        "column_count",
        "extra_columns",
    ) == [
        ("2010-02.csv", 9, ["note"]),
        ("2010-03.csv", 7, []),
        ("2010-06.csv", 0, []),
    ]


def test_failed_job_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert (
        main(
            [
                "daily",
                "--warehouse",
                str(tmp_path),
                "--landing",
                str(tmp_path / "nowhere"),
            ],
            spark,
        )
        == 1
    )
    assert "no such folder" in capsys.readouterr().err


def test_lists_every_query_with_its_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == QUERIES.keys()
