"""Streaming validation of raw rows and incremental warehouse updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.staging import source_files
from tillhouse.plans.merge import merge_all
from tillhouse.plans.validate import stage_batch
from tillhouse.runtime.files import StateFile
from tillhouse.runtime.scratch import materialize_with_metrics
from tillhouse.schemas import (
    REJECTED_RECORDS,
    SALES_RAW,
    SALES_VALID,
    UNSTORABLE_RECORDS,
    WORK_AREA,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start

_STAGED_AT_START = Table(
    WORK_AREA, "staged_at_start", {"source_file": "string"}, key=("source_file",)
)


def stream_into_warehouse(
    warehouse: Warehouse, raw: DataFrame, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Validate and stage each micro-batch of raw rows, then merge it into the star schema and the marts.

    Rows are deduplicated against the staging table, so duplicates are dropped however late they arrive, and
    micro-batch replays are idempotent. Files that had staged lines when the stream first started are skipped.
    That list is stored with the checkpoint, since a file may span two micro-batches.
    """
    checkpoint_store = Warehouse(warehouse.spark, checkpoint)
    if not checkpoint_store.is_complete(_STAGED_AT_START):
        checkpoint_store.replace(
            _STAGED_AT_START, source_files(warehouse.create().read(SALES_VALID))
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        _propagate_withdrawals(warehouse, StateFile(checkpoint_store.root, "raw"))
        visible_df = batch_df.filter(warehouse.visible_rows(SALES_RAW))
        stage_batch(
            warehouse,
            visible_df,
            checkpoint_store.read(_STAGED_AT_START),
            whole_files=False,
        )
        merge_all(warehouse)

    return start(raw, write_batch, checkpoint, every=every)


def _propagate_withdrawals(warehouse: Warehouse, state_file: StateFile) -> None:
    """Supersede the rejected and unstorable records of withdrawn raw rows, since a retried file gets new IDs."""
    superseded = warehouse.superseded_folders(SALES_RAW)
    if superseded != state_file.read().get("superseded", []):
        ids_df, id_bounds = materialize_with_metrics(
            warehouse.withdrawn_keys(SALES_RAW), first=F.min("id"), last=F.max("id")
        )
        for table in (REJECTED_RECORDS, UNSTORABLE_RECORDS):
            warehouse.supersede(
                table,
                ids_df,
                F.col("id").between(id_bounds["first"], id_bounds["last"]),
            )
        state_file.update({"superseded": superseded})
