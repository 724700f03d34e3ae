import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import generate_edge_case_tables, write_snapshot
from tillhouse.runtime.session import build_session
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


class Snapshots(dict):
    """Resolve external snapshot paths lazily, so tests that generate their own data don't need ``TEST_DATA_DIR``."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"set TEST_DATA_DIR to the folder that holds the snapshot {size}"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], size))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tables are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return snapshot paths by name: three scale factors from ``TEST_DATA_DIR``, plus edge-case and empty snapshots."""
    return Snapshots(
        awkward=write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).create()
