"""Contiguous shards of nearly equal size in bytes, cut from global prefix sums. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillhouse.runtime.session import MIN_ROWS_PER_TASK, choose_partition_count

_ADDED_COLUMNS = ("size", "byte_offset", "shard", "slot")
_SAMPLES_PER_PARTITION = 100


def text_size(column: str = "text") -> Column:
    """The bytes that a text takes in a shard: its UTF-8 form (none for null) and one separator."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    shards: int,
    *,
    order: str | Sequence[str] = "doc_id",
    size: Column | None = None,
    min_rows: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Lay the rows end to end along the columns ``order`` and cut them into ``shards`` stretches of equal size.

    Adds ``size`` (``text_size`` unless given), ``byte_offset`` (the sizes of all earlier rows), ``shard`` (from 0)
    and ``slot`` (from 0 within the shard, without gaps). A row goes to the shard that holds its middle byte, so no
    shard is further from the target than the largest row is long.

    The order is cut into partitions of at least about ``min_rows`` rows. Their totals, one row each, tell where
    each begins, and each adds up its own rows. Whole rows are shuffled once, and no task holds a whole shard. End
    the order with an id, as in ``["source", "doc_id"]``, and a dominant source is shared by many tasks too.

    Every row is placed, repeated ones too. Null keys come first, and rows with equal keys go by size. A size that
    is null or below 1 counts as 1. A row longer than the target can leave a shard empty. Columns with the added
    names are replaced, and an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    measured = F.greatest(
        (text_size() if size is None else size).cast("long"), F.lit(1)
    )
    columns = [order] if isinstance(order, str) else order
    key = F.struct(
        *[
            value.alias(f"key{n}")
            for n, value in enumerate([*map(F.col, columns), measured])
        ]
    )
    keyed = rows.select(
        key.alias("key"), measured.alias("size"), F.struct("*").alias("row")
    )
    sizes, figures = materialize_with_metrics(keyed.drop("row"), rows=F.count("*"))
    parts = choose_partition_count(rows.sparkSession, figures["rows"], min_rows)
    part = _range_partition_id(sizes, figures["rows"], parts)
    starts = materialize(_compute_partition_offsets(sizes.withColumn("part", part)))

    def placed(frame: DataFrame) -> DataFrame:
        return _with_shard(
            frame.withColumn("part", part).repartitionById(parts, "part"),
            starts,
            shards,
        )

    # One row per shard.
    firsts = F.broadcast(
        placed(sizes).groupBy("shard").agg(F.min("position").alias("first"))
    )
    slotted = (
        placed(keyed)
        .join(firsts, "shard")
        .withColumn("slot", F.col("position") - F.col("first"))
    )
    row = F.col("row")
    for name in _ADDED_COLUMNS:
        row = row.withField(name, F.col(name))
    return slotted.select(row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame,
    location: str,
    shards: int,
    *,
    order: str | Sequence[str] = "doc_id",
) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new folder, with a subfolder ``shard=N`` for each."""
    with scratch_scope(documents.sparkSession):
        placed = assign_shards(documents, shards, order=order).sortWithinPartitions(
            "shard", "slot"
        )
        placed.write.partitionBy("shard").parquet(location)


def _range_partition_id(sizes: DataFrame, count: int, parts: int) -> Column:
    """Which of ``parts`` similar stretches of the order a ``key`` is in, by binary search among sampled cuts."""
    sample = sizes.sample(
        min(_SAMPLES_PER_PARTITION * parts / max(count, 1), 1.0), seed=0
    )
    picks = f"transform(sequence(1L, {parts - 1}), part -> get(keys, int(size(keys) * part div {parts})))"
    (cuts,) = (
        sample.selectExpr("sort_array(collect_list(key)) AS keys")
        .select(F.to_json(F.expr(picks)))
        .first()
    )
    table = F.sort_array(
        F.from_json(F.lit(cuts), ArrayType(sizes.schema["key"].dataType))
    )
    steps = F.lit([1 << bit for bit in reversed(range(parts.bit_length()))])

    def advance(found: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(table, found + step) <= F.col("key"), found + step
        ).otherwise(found)

    return F.aggregate(steps, F.lit(0), advance)


def _compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    """The rows and bytes before each partition, and the bytes of all. One row for each, so never many."""
    totals = sizes.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    so_far = Window.orderBy("part")
    return totals.select(
        "part",
        (F.sum("rows").over(so_far) - F.col("rows")).alias("rows_before"),
        (F.sum("bytes").over(so_far) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )


def _with_shard(parts: DataFrame, starts: DataFrame, shards: int) -> DataFrame:
    so_far = (
        Window.partitionBy("part")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = parts.withColumns(
        {"rows": F.row_number().over(so_far), "bytes": F.sum("size").over(so_far)}
    )
    places = {
        "position": F.expr("rows_before + rows - 1"),
        "byte_offset": F.expr("bytes_before + bytes - size"),
    }
    shard = F.expr(
        f"CAST(2 * byte_offset + size AS DECIMAL(20)) * {int(shards)} div (2 * all_bytes)"
    ).cast("int")
    return (
        summed.join(F.broadcast(starts), "part")
        .withColumns(places)
        .withColumn("shard", shard)
    )
