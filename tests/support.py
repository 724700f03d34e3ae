"""Helpers shared by the tests."""

from __future__ import annotations

import io
import json
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.files import Folder

SNAPSHOT_TABLES = (
    "sales_raw",
    "sales_valid",
    "ingestion_log",
    "landing_files",
    "landing_updates",
    "workbook_year1",
    "workbook_year2",
    "erasure_requests",
)
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
_duckdb_lock = Lock()

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def open_snapshot(
    data_dir: Path | str, tables: Iterable[str] = SNAPSHOT_TABLES
) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with a view for each snapshot table. A lock serializes access across threads."""
    with _duckdb_lock, duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


def fetch_sql_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    with open_snapshot(data_dir) as connection:
        return connection.execute(statement).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(
    spark: SparkSession, kind: str, detail: Callable[[dict], object] = dict
) -> Iterator[list]:
    """Capture Spark events in the block. On exit, the yielded list holds ``detail(event)`` for each ``kind`` event."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.compress", "true")
    )
    with tempfile.TemporaryDirectory() as folder:
        log_dir_uri = jvm.java.net.URI(Path(folder).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_dir_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.listenerBus().addToEventLogQueue(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with io.BufferedReader(
            pa.input_stream(f"{folder}/events.zstd", compression="zstd")
        ) as lines:
            events += [
                detail(json.loads(line))
                for line in lines
                if f'{kind}"'.encode() in line[:100]
            ]


def capture_executed_plans(spark: SparkSession) -> AbstractContextManager[list[str]]:
    """Capture the physical plan of every query run in the block, including materialized intermediate results."""
    return logged_events(
        spark, "SQLExecutionStart", lambda event: event["physicalPlanDescription"]
    )


@contextmanager
def noted_listings() -> Iterator[list]:
    """Capture the directory listing calls (``Folder.files``) made in the block."""
    with patch.object(
        Folder, "files", autospec=True, side_effect=Folder.files
    ) as files_spy:
        yield files_spy.call_args_list


def assert_matches_sql(
    df: DataFrame,
    data_dir: Path | str,
    statement: str,
    tables: Iterable[str] = SNAPSHOT_TABLES,
) -> None:
    """Assert that ``df`` has the DuckDB query's schema and rows, ignoring row order. Only doubles use a tolerance."""
    with open_snapshot(data_dir, tables) as connection:
        result = connection.sql(statement)
        names = result.columns
        types = [str(dtype).lower() for dtype in result.types]
        expected = result.fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in zip(names, types)
    ]
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not all(map(_values_match, row, expected_row))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return folder


@contextmanager
def cases_started_together(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently on the parameters of every selected test that uses the calling fixture.

    Yields futures keyed by test name. Spark is mostly idle on small tables, so concurrency saves most of the run time.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {case.name: pool.submit(check, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or repr(
            actual
        ) == repr(expected)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
