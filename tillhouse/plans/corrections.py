"""Correction jobs for previously loaded data: reload edited files and reprocess rows rejected for an invalid date.

Both jobs are safe to rerun, and rerunning an interrupted job completes it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import decode_dates, encode_distinct_dates, month_of
from tillhouse.functions.parsing import TIME_FORMAT
from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.operators.quality import classify
from tillhouse.operators.staging import (
    assign_load_seq,
    is_storable,
    new_lines,
    source_files,
)
from tillhouse.plans.ingest import SUCCESS, read_checked
from tillhouse.plans.merge import merge_all
from tillhouse.plans.validate import quarantine_unstorable, stage_batch, staged_files
from tillhouse.runtime.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    materialize_with_cleanup,
)
from tillhouse.schemas import (
    REJECTED_RECORDS,
    SALES_RAW,
    SALES_VALID,
    STAGED_FILES,
    UNSTORABLE_RECORDS,
    ddl,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.manifest import in_steps
from tillhouse.sources.warehouse import Warehouse, load_time

# Alternative sale timestamp formats used by shops.
FALLBACK_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
)

_INVALID_DATE_REASON = "invalid_invoice_date"
_LINE_VALUE_COLUMNS = (
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
    "source_file",
)


def reload_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Reload the landing files that have staged lines, replacing all their rows, and refresh the star schema.

    A file that fails the ingestion checks keeps its existing rows, and other files' lines take precedence on key
    conflicts. Returns each old or new line of the reloaded files with its ``change_kind``: deleted, inserted, updated
    or unchanged.
    """
    return materialize_with_cleanup(
        warehouse.spark, lambda: _reload(warehouse, landing)
    )


def recover_dates(
    warehouse: Warehouse, time_formats: Sequence[str] = FALLBACK_TIME_FORMATS
) -> DataFrame:
    """Revalidate rows rejected for an invalid date, using ``time_formats`` as fallback formats.

    Rows that now pass validation are removed from the rejected records, and new lines are merged into the star schema
    and marts. Returns each row's ``raw_id``, reparsed ``invoice_date``, ``outcome`` and, if staged, ``revenue``.
    """
    return materialize_with_cleanup(
        warehouse.spark, lambda: _recover(warehouse, time_formats)
    )


def _reload(warehouse: Warehouse, landing: Landing) -> DataFrame:
    files = landing.files().join(staged_files(warehouse), "source_file", "left_semi")
    loaded = materialize_all(
        warehouse.spark,
        _iter_valid_file_batches(warehouse, landing, files),
        ddl(SALES_RAW.columns),
    )
    raw_rows = loaded.filter("id IS NOT NULL")
    valid_files, bounds = materialize_with_metrics(
        source_files(loaded), first=F.min("source_file"), last=F.max("source_file")
    )
    in_file_range = F.col("source_file").between(bounds["first"], bounds["last"])

    def snapshot_staged_lines(alias: str) -> DataFrame:
        lines = lookup_join(
            warehouse.read(SALES_VALID).filter(in_file_range),
            valid_files,
            ["source_file"],
            spread_by="load_seq",
        )
        return materialize(
            lines.select(*SALES_VALID.key, F.struct(*_LINE_VALUE_COLUMNS).alias(alias))
        )

    before = snapshot_staged_lines("old")
    warehouse.replace_files(SALES_RAW, valid_files, raw_rows)
    for table in (SALES_VALID, REJECTED_RECORDS, UNSTORABLE_RECORDS):
        warehouse.supersede(table, valid_files, in_file_range)
    stage_batch(warehouse, raw_rows, skipped_files=valid_files.limit(0))
    after = snapshot_staged_lines("new")
    unstaged_files = valid_files.join(
        after.select("new.source_file").distinct(), "source_file", "left_anti"
    )
    merge_all(warehouse)
    # Remove files from STAGED_FILES last, so that an interrupted reload picks them all up again on retry.
    warehouse.replace(
        STAGED_FILES,
        warehouse.read(STAGED_FILES).join(unstaged_files, "source_file", "left_anti"),
    )

    return before.join(after, list(SALES_VALID.key), "full").selectExpr(
        *SALES_VALID.key,
        "coalesce(new.source_file, old.source_file) AS source_file",
        "CASE WHEN new IS NULL THEN 'deleted' WHEN old IS NULL THEN 'inserted' "
        "WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change_kind",
        "old.revenue AS old_revenue",
        "new.revenue AS new_revenue",
    )


def _iter_valid_file_batches(
    warehouse: Warehouse, landing: Landing, files: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of raw rows from files that pass the ingestion checks, plus a null-id marker row per valid file."""
    last_id = warehouse.highest(SALES_RAW) or 0
    loaded_at = load_time()
    for batch in in_steps(files):
        attempts, rows = read_checked(landing, batch, last_id)
        valid_files = attempts.filter(F.col("status") == SUCCESS).select("source_file")
        yield rows.withColumn("loaded_at", loaded_at).unionByName(
            valid_files, allowMissingColumns=True
        )
        last_id += sum(file.size for file in batch)


def _recover(warehouse: Warehouse, time_formats: Sequence[str]) -> DataFrame:
    has_invalid_date = F.col("reject_reason") == _INVALID_DATE_REASON
    rejected = warehouse.read(REJECTED_RECORDS).filter(has_invalid_date)
    retried, metrics = materialize_with_metrics(
        classify(rejected, time_formats=[TIME_FORMAT, *time_formats]),
        first_id=F.min("id"),
        months=encode_distinct_dates(month_of("parsed_time")),
    )
    existing = build_bitmap_filter(retried, "invoice_no")(
        warehouse.read(SALES_VALID, decode_dates(metrics["months"]))
    )
    inserts = materialize(new_lines(retried, existing))

    # Update the rejected records last, because a retry relies on them to detect pending work.
    reparsed = retried.filter(F.col("parsed_time").isNotNull())
    if not reparsed.isEmpty():
        quarantine_unstorable(warehouse, reparsed, F.col("id") >= metrics["first_id"])
        sequenced = assign_load_seq(
            inserts, warehouse.highest(SALES_VALID), metrics["first_id"]
        )
        warehouse.insert_absent(
            STAGED_FILES, source_files(inserts), staged_files(warehouse)
        )
        warehouse.append(SALES_VALID, sequenced.withColumn("loaded_at", load_time()))
        still_rejected = reparsed.filter("reject_reason IS NOT NULL")
        warehouse.supersede(
            REJECTED_RECORDS,
            reparsed.select("id"),
            has_invalid_date,
            successors=still_rejected,
        )
    merge_all(warehouse)

    outcome = (
        F.when(~is_storable(), "unstorable")
        .when(F.isnull("revenue"), "duplicate")
        .otherwise("staged")
    )
    return retried.join(
        inserts.selectExpr("raw_id AS id", "revenue"), "id", "left"
    ).select(
        F.col("id").alias("raw_id"),
        F.col("parsed_time").alias("invoice_date"),
        F.coalesce("reject_reason", outcome).alias("outcome"),
        "revenue",
    )
