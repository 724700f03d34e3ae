"""Command-line interface with one subcommand per job, for scheduled or manual runs. Failed jobs exit with status 1."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audits.profiles import detect_folder_header_drift
from tillhouse.functions.parsing import TIME_FORMAT
from tillhouse.plans.backfill import backfill, export_by_month
from tillhouse.plans.corrections import (
    FALLBACK_TIME_FORMATS,
    recover_dates,
    reload_files,
)
from tillhouse.plans.daily import run_daily
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.ingest import FAILED, ingest, summarize
from tillhouse.plans.merge import merge_all
from tillhouse.plans.publish import publish
from tillhouse.plans.rebuild import check_star, rebuild, stored_totals
from tillhouse.plans.validate import validate
from tillhouse.queries import QUERIES
from tillhouse.reports.dashboard import dashboard
from tillhouse.runtime.files import Folder
from tillhouse.runtime.session import build_session
from tillhouse.schemas import CUSTOMER_RFM, SALES_RAW, SALES_VALID, TABLES
from tillhouse.sources.database import URL_VARIABLE, Database
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse, WarehouseError
from tillhouse.streaming.landing import stream_landing
from tillhouse.streaming.marts import (
    stream_customer_rfm,
    stream_reject_rates,
    stream_sales_monthly,
)
from tillhouse.streaming.runner import read_stream
from tillhouse.streaming.staging import stream_into_warehouse

_TABLES_BY_NAME = {table.full_name: table for table in TABLES}
# Maps each streaming target to its source table and the function that starts the stream.
_TABLE_STREAMS = {
    "staging": (SALES_RAW, stream_into_warehouse),
    "reject-rates": (SALES_RAW, stream_reject_rates),
    "sales-monthly": (SALES_VALID, stream_sales_monthly),
    "customer-rfm": (SALES_VALID, stream_customer_rfm),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return 0
    try:
        options.run(spark or build_session(), options)
    except (WarehouseError, FileNotFoundError, FileExistsError) as error:
        print(f"tillhouse {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create any missing layers and tables, and show each table's row count."""
    _get_warehouse(spark, options).create().row_counts().show(truncate=False)


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Load new landing files, validate and stage them, then refresh the star schema and marts."""
    warehouse = _get_warehouse(spark, options)
    landing = _get_landing(spark, options)
    print(
        run_daily(
            warehouse,
            landing,
            incremental=options.incremental,
            time_formats=options.time_format,
        )
    )


def _headers(spark: SparkSession, options: Namespace) -> None:
    """Show or save the list of landing files with a non-standard header."""
    _write_or_show(
        "headers",
        detect_folder_header_drift(_get_landing(spark, options)).filter(
            "NOT is_standard"
        ),
        options,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load new landing files into the raw table."""
    outcomes_df = ingest(_get_warehouse(spark, options), _get_landing(spark, options))
    summarize(outcomes_df).show()
    failures_df = outcomes_df.filter(F.col("outcome") == FAILED).select(
        "source_file", "error_message"
    )
    failures_df.orderBy("source_file").show(options.rows, truncate=False)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate new raw rows, and stage those that pass."""
    print(
        validate(
            _get_warehouse(spark, options),
            time_formats=options.time_format,
            again=options.again,
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the star schema and marts from staging, and show their control totals."""
    warehouse = _get_warehouse(spark, options)
    refresh = merge_all if options.incremental else rebuild
    refresh(warehouse)
    stored_totals(warehouse).show(truncate=False)


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Reload staged files from their current contents, and show or save the lines that changed."""
    changes_df = reload_files(
        _get_warehouse(spark, options), _get_landing(spark, options)
    )
    _write_or_show(
        "reloaded_lines", changes_df.filter("change_kind != 'unchanged'"), options
    )


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Retry rows rejected for an invalid date using fallback formats, and show or save the results."""
    formats = [*options.time_format, *FALLBACK_TIME_FORMATS]
    _write_or_show(
        "recovered_dates",
        recover_dates(_get_warehouse(spark, options), formats),
        options,
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Write a new copy of the warehouse without the customers who requested erasure."""
    requests_df = spark.read.parquet(options.requests)
    target_warehouse = Warehouse(spark, options.successor)
    erase_customers(_get_warehouse(spark, options), requests_df, target_warehouse).show(
        truncate=False
    )
    print(
        f"Use {options.successor} from now on. The erasure is complete once you have deleted {options.warehouse}."
    )


def _check(spark: SparkSession, options: Namespace) -> None:
    """Fail if the stored star schema has duplicate keys, or its fact table has nulls or orphan rows."""
    check_star(_get_warehouse(spark, options))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export source sheets as monthly landing files to the 'monthly' subfolder."""
    months_df = export_by_month(
        _read_sheets(spark, options), Folder(spark, options.landing)
    )
    months_df.orderBy("month_key").show(options.rows)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the warehouse from source sheets via monthly landing files."""
    print(
        backfill(
            _get_warehouse(spark, options),
            _read_sheets(spark, options),
            Folder(spark, options.landing),
        )
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load landing files as a stream."""
    warehouse = _get_warehouse(spark, options)
    landing = _get_landing(spark, options)
    stream_landing(
        warehouse, landing, options.checkpoint, every=options.every
    ).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream from the raw or staging table to keep downstream tables up to date."""
    warehouse, (table, start_stream) = (
        _get_warehouse(spark, options),
        _TABLE_STREAMS[options.target],
    )
    stream_df = read_stream(warehouse.create().folder(table), table)
    start_stream(
        warehouse, stream_df, options.checkpoint, every=options.every
    ).awaitTermination()


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show or save every report of the sales dashboard."""
    for name, report_df in dashboard(_get_warehouse(spark, options)).items():
        _write_or_show(name, report_df, options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a table to the database configured in the environment, overwriting any previous copy."""
    database = Database.from_environment()
    if database is None:
        sys.exit(
            f"tillhouse publish: set {URL_VARIABLE} to the address of the database"
        )
    publish(_get_warehouse(spark, options), _TABLES_BY_NAME[options.table], database)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Show or save the result of a predefined query."""
    _write_or_show(options.name, QUERIES[options.name](spark, options.data), options)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _get_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing(Folder(spark, options.landing), recursive=options.recursive)


def _read_sheets(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in options.sheets]


def _write_or_show(name: str, df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(f"{options.output}/{name}")
    else:
        print(name)
        df.show(options.rows, truncate=60)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--landing": {"required": True, "help": "folder of the landing CSV files"},
    "--recursive": {
        "action": "store_true",
        "help": "also take the files in subfolders",
    },
    "--incremental": {
        "action": "store_true",
        "help": "merge newly staged lines instead of rebuilding",
    },
    "--again": {
        "action": "store_true",
        "help": "take another look at files that staged nothing",
    },
    "--time-format": {
        "action": "append",
        "default": [TIME_FORMAT],
        "help": "also accept times like 'd/M/yyyy H:mm'",
    },
    "--requests": {
        "required": True,
        "help": "Parquet table with the customer_id of each erasure request",
    },
    "--successor": {
        "required": True,
        "help": "root folder of the new warehouse, which must not exist yet",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "keep going at an interval such as '5 minutes' instead of stopping when idle"
    },
    "--table": {"choices": _TABLES_BY_NAME, "default": CUSTOMER_RFM.full_name},
    "--data": {
        "required": True,
        "help": "folder of a snapshot or, for reports, audits and models, of a warehouse",
    },
    "--output": {
        "help": "save each result whole, as a new Parquet table under this folder"
    },
    "--rows": {"type": int, "default": 30, "help": "number of rows to print"},
    "sheets": {
        "nargs": "+",
        "help": "Parquet tables of the source sheets, oldest first, each with a sheet_row",
    },
    "target": {"choices": _TABLE_STREAMS},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that 'tillhouse list' shows",
    },
}
_COMMANDS = {
    "create": (_create, "--warehouse"),
    "daily": (
        _daily,
        "--warehouse",
        "--landing",
        "--recursive",
        "--time-format",
        "--incremental",
    ),
    "headers": (_headers, "--landing", "--recursive", "--output", "--rows"),
    "ingest": (_ingest, "--warehouse", "--landing", "--recursive", "--rows"),
    "validate": (_validate, "--warehouse", "--time-format", "--again"),
    "refresh": (_refresh, "--warehouse", "--incremental"),
    "reload": (
        _reload,
        "--warehouse",
        "--landing",
        "--recursive",
        "--output",
        "--rows",
    ),
    "recover": (_recover, "--warehouse", "--time-format", "--output", "--rows"),
    "erase": (_erase, "--warehouse", "--requests", "--successor"),
    "check": (_check, "--warehouse"),
    "export": (_export, "sheets", "--landing", "--rows"),
    "backfill": (_backfill, "sheets", "--warehouse", "--landing"),
    "watch": (
        _watch,
        "--warehouse",
        "--landing",
        "--recursive",
        "--checkpoint",
        "--every",
    ),
    "stream": (_stream, "target", "--warehouse", "--checkpoint", "--every"),
    "dashboard": (_dashboard, "--warehouse", "--output", "--rows"),
    "publish": (_publish, "--warehouse", "--table"),
    "query": (_query, "name", "--data", "--output", "--rows"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
