"""Test streaming queries, including recovery when a micro-batch is written but not committed to the checkpoint."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.samples import HEADER
from tests.support import (
    assert_matches_sql,
    cases_started_together,
    noted_listings,
    fetch_sql_rows,
    write_files,
)
from tillhouse.audits.sql import PENDING_BATCH_COUNTS
from tillhouse.plans import sql as jobs_sql
from tillhouse.runtime.files import Folder
from tillhouse.schemas import (
    CUSTOMER_RFM,
    FACT_SALES,
    REJECT_RATES,
    REJECTED_RECORDS,
    SALES_MONTHLY,
    SALES_RAW,
    SALES_VALID,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.snapshot import read_table, restore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import marts
from tillhouse.streaming import sql as streams_sql
from tillhouse.streaming.landing import stream_landing
from tillhouse.streaming.runner import split_into_increments, read_stream
from tillhouse.streaming.staging import stream_into_warehouse

# Stream name -> (start function, source table, arrival order, target table, SQL for the expected output).
STREAMS = {
    "warehouse": (
        stream_into_warehouse,
        SALES_RAW,
        "id",
        FACT_SALES,
        jobs_sql.MERGED_FACT_SALES,
    ),
    "monthly": (
        marts.stream_sales_monthly,
        SALES_VALID,
        "hash(load_seq)",
        SALES_MONTHLY,
        jobs_sql.SALES_MONTHLY,
    ),
    "customers": (
        marts.stream_customer_rfm,
        SALES_VALID,
        "-load_seq",
        CUSTOMER_RFM,
        jobs_sql.CUSTOMER_RFM,
    ),
    "rejects": (
        marts.stream_reject_rates,
        SALES_RAW,
        "hash(id)",
        REJECT_RATES,
        streams_sql.REJECT_RATES,
    ),
}


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


@pytest.fixture(scope="module")
def replays(request, spark, snapshots, tmp_path_factory):
    data_dir = snapshots["awkward"]
    root = tmp_path_factory.mktemp("streams")

    def replay(stream: str) -> None:
        start_stream, source, arrival_order, target, expected_sql = STREAMS[stream]
        warehouse = restore(
            Warehouse(spark, root / stream / "warehouse"), data_dir, SALES_VALID
        )
        input_dir = Folder(spark, root / stream / "inbox")
        checkpoint_dir = root / stream / "checkpoint"
        for batch_df in split_into_increments(
            read_table(spark, data_dir, source), F.expr(arrival_order), 2
        ):
            batch_df.write.parquet(input_dir.location, mode="append")
            start_stream(
                warehouse, read_stream(input_dir, source), str(checkpoint_dir)
            ).awaitTermination()

        delete_checkpoint_commit(checkpoint_dir, 1)
        query = start_stream(
            warehouse, read_stream(input_dir, source), str(checkpoint_dir)
        )
        query.awaitTermination()
        assert query.recentProgress[0].numInputRows > 0
        assert_matches_sql(
            warehouse.read(target).drop("load_seq"), data_dir, expected_sql
        )
        if target is FACT_SALES:
            assert (
                warehouse.read(REJECTED_RECORDS).count()
                == fetch_sql_rows(data_dir, PENDING_BATCH_COUNTS)[0][2]
            )

    with cases_started_together(request, replay) as futures:
        yield futures


@pytest.mark.parametrize("stream", STREAMS)
def test_micro_batch_replay_is_idempotent(replays, request, stream):
    replays[request.node.name].result()


def test_stream_with_trigger_interval_stays_active(
    spark, snapshots, warehouse, tmp_path
):
    staged_df = read_stream(warehouse.folder(SALES_VALID), SALES_VALID)
    query = marts.stream_sales_monthly(
        warehouse,
        staged_df,
        str(tmp_path / "checkpoint"),
        every="1 second",
        partitions=2,
    )
    try:
        restore(warehouse, snapshots["awkward"], SALES_VALID)
        # The first call can return based on a file listing that started before the rows were written.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.read(SALES_MONTHLY).drop("load_seq"),
        snapshots["awkward"],
        jobs_sql.SALES_MONTHLY,
    )


def test_stream_lists_once_and_ingests_new_files_with_old_mtime(
    spark, warehouse, tmp_path
):
    folder = write_files(
        tmp_path / "landing", {f"{n}.csv": HEADER + "1\n" for n in range(3)}
    )
    start_stream = partial(
        stream_landing,
        warehouse,
        Landing(Folder(spark, folder)),
        str(tmp_path / "checkpoint"),
    )
    with noted_listings() as listings:
        query = start_stream(files_per_load=1)
        query.awaitTermination()
    assert (len(query.recentProgress), len(listings)) == (3, 1)

    os.utime(write_files(folder, {"moved.csv": HEADER + "1\n"}) / "moved.csv", (0, 0))
    start_stream().awaitTermination()
    assert warehouse.read(SALES_RAW).count() == 4
