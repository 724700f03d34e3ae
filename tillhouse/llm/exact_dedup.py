"""Exact duplicates: counting quotient filters find the fingerprints that repeat, and only their texts are compared."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.quotient_filter import (
    FILTER_SCHEMA,
    QuotientFilter,
    build_filter,
    merge_filters,
)
from tillhouse.llm.selection import filter_kept_documents
from tillhouse.llm.texts import map_text_batches, is_run_start
from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import choose_partition_count

# About how many fingerprints a task holds at once, when it builds filters and when it merges them.
_FILTER_ENTRIES = 1_000_000
_MAX_FINGERPRINT_BITS = 60


def find_exact_duplicates(
    documents: DataFrame, *, remainder_bits: int = 10
) -> DataFrame:
    """Group the documents whose texts are identical once A to Z are lower-cased. The largest id of a group stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, the SHA-256 of
    the lower-cased text.

    A text's fingerprint has ``remainder_bits`` more bits than it takes to number the rows. One that is counted once
    proves its text unique. The other texts are grouped by their whole bytes, so the one unique text in about
    ``2 ** remainder_bits`` that shares a fingerprint costs a comparison and is never taken for a copy. However large
    a group is, a task passes on one counter and one text for it.

    Null counts as the empty text, and texts of any length count whole. Repeated rows are each returned and counted,
    and share their verdict. A row without an id is kept only if no row of its group has one. Other columns are
    ignored, and an empty table gives an empty result.
    """
    digest = map_text_batches(
        lambda texts: (sha256(text.lower()).digest() for text in texts), "binary"
    )
    rows = materialize(documents.select("doc_id", digest.alias("digest")))
    count = rows.count()
    slice_bits = (
        max(choose_partition_count(rows.sparkSession, count), count // _FILTER_ENTRIES)
        - 1
    ).bit_length()
    bits = min(
        max(count.bit_length() + remainder_bits, slice_bits + 1), _MAX_FINGERPRINT_BITS
    )
    leading = F.conv(
        F.substring(F.hex("digest"), 1, _MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    prints = rows.select(
        "doc_id",
        F.shiftright(leading, _MAX_FINGERPRINT_BITS - bits).alias("fingerprint"),
    )

    repeated = materialize(
        find_duplicate_fingerprints(prints.select("fingerprint"), bits, slice_bits)
    )
    suspects = materialize(
        lookup_join(
            prints, repeated, ["fingerprint"], "left_semi", spread_by="doc_id"
        ).select("doc_id")
    )
    groups = materialize(
        _verify_duplicate_groups(documents.select("doc_id", "text"), suspects)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(rows, groups, ["digest"], "left", spread_by="doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the largest id of each group, with all its columns, as ``kept_documents`` does."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, slice_bits: int
) -> DataFrame:
    """The values of the column ``fingerprint``, of so many ``bits``, that occur more than once.

    Every partition counts its own into one filter for each value of the leading ``slice_bits``. Only filters are
    shuffled, and those of one slice are merged by one task, so the merged filter is never whole in one place.
    """
    inner_bits = bits - slice_bits
    stored = StructType.fromDDL(f"slice int, {FILTER_SCHEMA}")
    arrow_schema = to_arrow_schema(stored)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_sorted_chunks(batches):
            slices, inner = np.divmod(values, 1 << inner_bits)
            firsts = np.flatnonzero(is_run_start(slices))
            filters = (
                build_filter(part, inner_bits) for part in np.split(inner, firsts[1:])
            )
            records = [
                {"slice": number, **one._asdict()}
                for number, one in zip(slices[firsts].tolist(), filters)
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def merge(key: tuple[pa.Scalar, ...], filters: pa.Table) -> pa.Table:
        parts = (
            QuotientFilter(**record)
            for record in filters.drop_columns("slice").to_pylist()
        )
        values, counts = merge_filters(parts, inner_bits).entries()
        return pa.table(
            {"fingerprint": key[0].as_py() << inner_bits | values[counts > 1]}
        )

    filters = fingerprints.mapInArrow(build, stored).repartitionById(
        1 << slice_bits, "slice"
    )
    return filters.groupBy("slice").applyInArrow(merge, "fingerprint long")


def _iter_sorted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held, count = [], 0
    for batch in batches:
        held.append(batch["fingerprint"].to_numpy())
        count += len(batch)
        if count >= _FILTER_ENTRIES:
            yield np.sort(np.concatenate(held))
            held, count = [], 0
    if count:
        yield np.sort(np.concatenate(held))


def _verify_duplicate_groups(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """The groups of two or more among the suspected documents. Each is named by the digest of its text.

    The sieve keeps most other texts out of the shuffle when the suspects are too many to broadcast.
    """
    likely = build_bitmap_filter(suspects, "doc_id")(texts)
    chosen = likely.join(
        suspects, texts["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi"
    )
    lowered = chosen.select(
        "doc_id",
        map_text_batches(lambda group: map(bytes.lower, group), "binary").alias(
            "bytes"
        ),
    )
    groups = lowered.groupBy("bytes").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return groups.where("group_size > 1").select(
        F.unhex(F.sha2("bytes", 256)).alias("digest"), "keep_id", "group_size"
    )
