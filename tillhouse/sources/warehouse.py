"""The warehouse: Parquet tables with declared schemas, at ``<root>/<layer>/<table>``.

Plain Parquet has no transactions, so data visible to readers is never rewritten. New rows are written alongside the
existing ones, and a small state file then records which are visible:

- The *ledgers* (log, raw, staging, rejects) are append-only. To remove a source file's rows, their folders are marked
  as superseded.
- The star schema, the marts and the jobs' internal tables each have two storage slots. A *release* writes to the
  inactive slots, and publishes them atomically once they are complete.

A single writer is assumed.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from copy import copy
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.operators.ordering import first_per_new_key
from tillhouse.runtime.files import Folder, StateFile
from tillhouse.runtime.writing import unsorted_writes
from tillhouse.schemas import (
    DERIVED_TABLES,
    LAYERS,
    LOAD_STEP,
    SALES_VALID,
    TABLES,
    WORK_AREA,
    Table,
    ddl,
)

_STORAGE_SLOTS = ("a", "b")


class WarehouseError(RuntimeError):
    """The warehouse is missing, incomplete or inconsistent."""


def load_time() -> Column:
    """Return the current UTC time as a literal, so that all writes in a load can share one timestamp."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


class Warehouse:
    """Reads and writes the tables under a ``root`` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._releases = StateFile(self.root / f"{WORK_AREA}/notes", "release")
        self._pinned: dict[str, dict] | None = None
        self._drafted: dict[str, dict] | None = None

    def folder(self, table: Table) -> Folder:
        """Return the folder containing a table's current data."""
        slot = self._edition(table).get("side")
        return self._home(table) / slot if slot else self._home(table)

    def create(self) -> Warehouse:
        """Create the layers and tables that do not exist yet. Existing data is left unchanged."""
        for table in TABLES:
            self._home(table).create()
        return self

    def register(self, prefix: str = "") -> list[str]:
        """Register a database per layer and a view per table in Spark's catalog, and return the database names.

        The views are pinned to the current release, so call this again after each job.
        """
        for layer in LAYERS:
            # Dropping a database deletes its location, so it must not point at the layer's data folder.
            location = _sql_string_literal(
                (self.root / f"{WORK_AREA}/catalog/{prefix}{layer}").location
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {location}"
            )
        warehouse = self.pinned()
        for table in TABLES:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{prefix}{table.layer}`.`{table.name}` AS {warehouse._sql(table)}"
            )
        return [prefix + layer for layer in LAYERS]

    def pinned(self) -> Warehouse:
        """Return a copy pinned to the current release, for consistent reads across tables."""
        snapshot = copy(self)
        snapshot._pinned = (
            self._releases.read() if self._pinned is None else self._pinned
        )
        return snapshot

    @contextmanager
    def new_release(self) -> Iterator[Warehouse]:
        """Yield a draft whose writes are published atomically when the block exits without an error."""
        if self._drafted is not None:
            yield self
            return
        draft = copy(self)
        draft._pinned, draft._drafted = self._releases.read(), {}
        yield draft
        if draft._drafted:
            self._releases.update(draft._drafted)

    def read(self, table: Table, partitions: Sequence[date] | None = None) -> DataFrame:
        """Read a table's declared columns, optionally from the given partitions only."""
        stored_df = self._scan(table)
        if partitions is not None:
            stored_df = stored_df.filter(
                is_in_dates(table.partition.column, partitions)
            )
        return stored_df.selectExpr(*table.columns)

    def visible_rows(self, table: Table) -> str:
        """Return a SQL predicate that excludes superseded and unreleased rows."""
        if table.in_steps and (folders := self.superseded_folders(table)):
            names = ", ".join(map(_sql_string_literal, folders))
            return f"concat('{LOAD_STEP}=', {LOAD_STEP}) NOT IN ({names}) AND {_partition_path_sql(table)} NOT IN ({names})"
        max_seq = self._edition(table).get("highest")
        return (
            f"{table.sequence} <= {max_seq}"
            if table.sequence and max_seq is not None
            else "true"
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """Return a ledger's superseded subfolders. The library never deletes them, but their owner may."""
        return self._ledger_note(table).read().get("superseded", [])

    def withdrawn_keys(self, table: Table) -> DataFrame:
        """Return the keys found only in the superseded folders of a ledger partitioned by load step."""
        keys_df = (
            self._files(table)
            .filter(f"NOT ({self.visible_rows(table)})")
            .select(*table.key)
            .distinct()
        )
        return keys_df.join(
            build_bitmap_filter(keys_df, table.key[0])(self.read(table)),
            list(table.key),
            "left_anti",
        )

    def highest(self, table: Table) -> int | None:
        """Return the high-water mark of a table's sequence. A scan is needed only after an interrupted write.

        Return None for a derived table built from staged lines that have since been withdrawn.
        """
        metadata = (
            self._ledger_note(table).read() if table.is_ledger else self._edition(table)
        )
        if table.is_ledger and metadata.get("is_growing"):
            return _greatest(
                metadata["highest"],
                self.read(table).agg(F.max(table.sequence)).first()[0],
            )
        return None if metadata.get("is_outdated") else metadata.get("highest")

    def released_rows(self, table: Table) -> int | None:
        """Return the row count of a non-ledger table, or None if it has never been released."""
        return self._edition(table).get("rows")

    def is_complete(self, table: Table) -> bool:
        return self.released_rows(table) is not None

    def is_current(self, table: Table) -> bool:
        """Return whether a table is released and up to date with staging."""
        return self.is_complete(table) and self.highest(table) == self.highest(
            SALES_VALID
        )

    def require_built(self) -> None:
        """Raise ``WarehouseError`` unless the star schema and both marts are released, or there is no data yet."""
        missing = [
            table.full_name for table in DERIVED_TABLES if not self.is_complete(table)
        ]
        if missing and (
            len(missing) < len(DERIVED_TABLES) or self.highest(SALES_VALID) is not None
        ):
            raise WarehouseError(
                f"{self.root.location} lacks {', '.join(missing)}; has the daily run finished once?"
            )

    def row_counts(self, tables: Iterable[Table] = TABLES) -> DataFrame:
        warehouse = self.pinned()
        counts = [
            warehouse.read(table).agg(
                F.lit(table.full_name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in tables
        ]
        return reduce(DataFrame.unionByName, counts)

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        clustered: bool = False,
        up_to: int | None = None,
    ) -> None:
        """Append rows. Set ``clustered`` to skip rebalancing when each task holds rows for only a few partitions."""
        if table.is_ledger:
            state_file = self._ledger_note(table)
            previous_max = self.highest(table)
            state_file.update({"highest": previous_max, "is_growing": True})
            folder = (
                self._home(table) / _new_step_partition()
                if table.in_steps
                else self._home(table)
            )
            metrics = _write(table, df, folder, "append", clustered)
            state_file.update(
                {
                    "highest": _greatest(previous_max, metrics["highest"], up_to),
                    "is_growing": False,
                }
            )
        elif self.is_complete(table):
            with self.new_release() as draft:
                draft._extend(table, df, clustered, up_to)
        else:
            self.replace(table, df, clustered=clustered, up_to=up_to)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        clustered: bool = False,
        up_to: int | None = None,
    ) -> None:
        """Release ``df`` as the new contents of a non-ledger table. It may read from the table being replaced.

        ``up_to`` is the highest ``load_seq`` that the rows cover, for when it cannot be derived from them.
        """
        if table.is_ledger:
            raise ValueError(f"{table.full_name} can only be added to")
        with self.new_release() as draft:
            slot = _STORAGE_SLOTS[
                draft._pinned.get(table.full_name, {}).get("side") == _STORAGE_SLOTS[0]
            ]
            metrics = _write(
                table, df, self._home(table) / slot, "overwrite", clustered
            )
            draft._drafted[table.full_name] = {
                **metrics,
                "side": slot,
                "highest": _greatest(metrics["highest"], up_to),
            }

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        existing_df: DataFrame | None = None,
        *,
        first_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Insert rows whose key is not yet in the table. Existing rows are never updated.

        Keys must be unique, unless ``first_by`` names the ordering column used to keep the first row per key.
        If only some stored rows can have matching keys, pass them as ``existing_df`` to avoid a full scan.
        """
        existing_df = self.read(table) if existing_df is None else existing_df
        key = list(table.key)
        new_df = (
            first_per_new_key(df, key, first_by, existing_df)
            if first_by
            else df.join(existing_df, key, "left_anti")
        )
        self.append(table, new_df, clustered=clustered)

    def replace_files(self, table: Table, files_df: DataFrame, df: DataFrame) -> None:
        """Write the rows of one load, replacing any earlier rows from the source files in ``files_df``."""
        if self.highest(table) is not None:
            min_file, max_file = files_df.agg(
                F.min("source_file"), F.max("source_file")
            ).first()
            # File names tend to sort chronologically, so Parquet min/max statistics skip most of the history.
            self.supersede(
                table,
                files_df.select("source_file"),
                F.col("source_file").between(min_file, max_file),
            )
        self.append(table, df, clustered=True)

    def supersede(
        self,
        table: Table,
        keys_df: DataFrame,
        predicate: Column,
        successors: DataFrame | None = None,
    ) -> None:
        """Withdraw the rows matching ``keys_df`` from a ledger partitioned by load step.

        The keys must be distinct, and all matching rows must satisfy ``predicate``. The affected folders (usually
        none) are atomically swapped for a copy of their remaining rows, together with any ``successors``.
        """
        stored_df = self._scan(table)
        folder = F.expr(_partition_path_sql(table))
        matched_df = lookup_join(
            stored_df.filter(predicate),
            keys_df,
            keys_df.columns,
            "left_semi",
            spread_by=table.sequence,
        )
        if affected_folders := matched_df.agg(F.collect_set(folder)).first()[0]:
            state_file = self._ledger_note(table)
            superseded = self.superseded_folders(table)
            step = _new_step_partition()
            state_file.update({"superseded": [*superseded, step]})
            affected_df = stored_df.filter(folder.isin(affected_folders))
            retained_df = lookup_join(
                affected_df,
                keys_df,
                keys_df.columns,
                "left_anti",
                spread_by=table.sequence,
            )
            if successors is not None:
                retained_df = retained_df.select(*table.columns).union(
                    successors.select(*table.columns)
                )
            _write(
                table, retained_df, self._home(table) / step, "append", clustered=True
            )
            if table is SALES_VALID:
                release = self._releases.read()
                self._releases.update(
                    {
                        name: {**metadata, "is_outdated": True}
                        for name, metadata in release.items()
                    }
                )
            state_file.update({"superseded": [*superseded, *sorted(affected_folders)]})

    def _extend(
        self, table: Table, df: DataFrame, clustered: bool, up_to: int | None
    ) -> None:
        """Append to a table's active slot. The rows are above its high-water mark, so they stay hidden until released.

        An interrupted or rejected draft leaves uncommitted rows there. A retry produces the same rows and skips them.
        """
        name = table.full_name
        metadata = self._edition(table)
        if metadata.get("is_growing"):
            uncommitted_df = self._files(table).filter(
                f"NOT ({self.visible_rows(table)})"
            )
            df = df.join(uncommitted_df, list(table.key), "left_anti")
            metadata = _merge_metrics(
                metadata, uncommitted_df.agg(*_metric_columns(table)).first().asDict()
            )
        elif name not in self._drafted:
            self._releases.update({name: {**metadata, "is_growing": True}})
        self._drafted[name] = _merge_metrics(
            metadata, _write(table, df, self.folder(table), "append", clustered), up_to
        )

    def _home(self, table: Table) -> Folder:
        return self.root / f"{table.layer}/{table.name}"

    def _ledger_note(self, table: Table) -> StateFile:
        return StateFile(self.root / f"{WORK_AREA}/notes", table.name)

    def _edition(self, table: Table) -> dict:
        """Return a table's release metadata: slot (``side``), row count (``rows``) and high-water mark (``highest``)."""
        if table.is_ledger:
            return {}
        release = self._releases.read() if self._pinned is None else self._pinned
        return (self._drafted or {}).get(table.full_name) or release.get(
            table.full_name, {}
        )

    def _scan(self, table: Table) -> DataFrame:
        exists = self._home(table).exists()
        if not exists and table.layer != WORK_AREA:
            raise WarehouseError(
                f"{self.root.location} lacks {table.full_name}; has the daily run finished once?"
            )
        warehouse = self if table.is_ledger else self.pinned()
        if exists and (table.is_ledger or warehouse.is_complete(table)):
            return warehouse._files(table).filter(warehouse.visible_rows(table))
        return self.spark.range(0).selectExpr(*_typed_nulls(table.stored_columns))

    def _files(self, table: Table) -> DataFrame:
        return self.spark.read.schema(ddl(table.stored_columns)).parquet(
            self.folder(table).pattern
        )

    def _sql(self, table: Table) -> str:
        if not (
            self.highest(table) is not None
            if table.is_ledger
            else self.released_rows(table)
        ):
            return f"SELECT {', '.join(_typed_nulls(table.columns))} WHERE false"
        escaped_path = self.folder(table).pattern.replace("`", "``")
        return f"SELECT {', '.join(table.columns)} FROM parquet.`{escaped_path}` WHERE {self.visible_rows(table)}"


def _write(
    table: Table, df: DataFrame, folder: Folder, mode: str, clustered: bool
) -> dict:
    """Write the declared columns, and return the write metrics defined by ``_metric_columns``."""
    output_df = df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
    )
    partition_columns = [table.partition.column] if table.partition else []
    observation = Observation()
    if table.partition:
        output_df = output_df.withColumn(
            table.partition.column, F.expr(table.partition.expression)
        )
        # Rebalancing keeps the file count per partition low, while splitting large partitions across tasks.
        output_df = (
            output_df if clustered else output_df.hint("rebalance", *partition_columns)
        )
    writer = output_df.observe(observation, *_metric_columns(table)).write.option(
        "partitionOverwriteMode", "static"
    )
    with unsorted_writes(df.sparkSession) if partition_columns else nullcontext():
        writer.parquet(folder.location, mode, partition_columns)
    return observation.get


def _metric_columns(table: Table) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.max(table.sequence or F.lit(None).cast("bigint")).alias("highest"),
    ]


def _merge_metrics(metadata: dict, metrics: dict, up_to: int | None = None) -> dict:
    max_seq = _greatest(metadata["highest"], metrics["highest"], up_to)
    return {
        "side": metadata["side"],
        "rows": metadata["rows"] + metrics["rows"],
        "highest": max_seq,
    }


def _greatest(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def _new_step_partition() -> str:
    return f"{LOAD_STEP}={time.time_ns() // 1000}"


def _partition_path_sql(table: Table) -> str:
    """Return a SQL expression for a stored row's partition path."""
    return (
        "concat_ws('/', "
        + ", ".join(f"concat('{name}=', {name})" for name in table.folder_columns)
        + ")"
    )


def _typed_nulls(columns: dict[str, str]) -> list[str]:
    return [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
