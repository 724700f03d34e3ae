"""Write pages as WARC files and read WARC archives, recovering the valid records from corrupt ones."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.byte_source import ByteSource
from tillhouse.llm.texts import batch_texts, utf8_bytes
from tillhouse.llm.warc_format import (
    GZIP_WBITS,
    Gap,
    Record,
    serialize_record,
    recover_records,
    sha1_base32,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.sources.manifest import list_files
from tillhouse.sources.task_files import make_filesystem_factory, rename_files

# An extension field that other WARC readers ignore.
PAGE_ID_HEADER = "WARC-Page-ID"

_SCAN_SCHEMA = (
    "archive string, part long, start long, end long, problem string, record_type string, record_id string, "
    "refers_to string, url string, fields map<string, string>, payload_bytes long, payload_digest string, "
    "payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 4 << 20
_PARTS_PER_TASK = 4


class RecoveryResult(NamedTuple):
    """Recovered records and corrupt byte ranges. Both tables have ``archive``, ``start`` and ``end`` (exclusive).

    ``records`` adds ``record_type``, ``record_id``, ``refers_to``, ``url``, all header ``fields`` keyed by lowercase
    name, and the ``payload`` with its computed ``payload_bytes`` and ``payload_digest`` (base32 SHA-1).
    ``gaps`` logs the quarantined byte ranges and adds ``problem``, the first validation error in each.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to a new folder, with one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response,
    and its duplicates as revisit records that refer to it. Each record is its own gzip member, compressed at ``level``.

    Files are written with Spark's built-in writer, so failed and retried tasks leave no partial output, and are then
    renamed to ``.warc.gz``.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Spaces, control characters and non-ASCII
    characters in a URL are percent-encoded. A page with a null id is a response only if none of its duplicates has an
    id. Ties on id are broken by URL, and exact duplicate rows produce identical records. Other columns are ignored,
    and empty input produces no records.
    """
    payload = utf8_bytes("html")
    page = F.struct("page_id", F.col("url").cast("string").alias("url"))
    hashed = pages.select(
        page.alias("page"),
        F.sha2(payload, 256).alias("sha256"),
        payload.alias("payload"),
    )
    by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("sha256")
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = iter(batch.drop_columns("payload").to_pylist())
            for payloads in batch_texts(batch["payload"]):
                records = (
                    _build_page_record(body, timestamp, **next(metadata))
                    for body in payloads
                )
                yield pa.record_batch(
                    {
                        "value": [
                            _gzip_without_trailing_zero(record, level)
                            for record in records
                        ]
                    }
                )

    with_original = lookup_join(
        hashed, originals.drop("copies"), ["sha256"], "left", spread_by="page"
    )
    encoded = with_original.mapInArrow(encode_gzip_members, "value binary").select(
        F.col("value").cast("string")
    )
    encoded.write.text(location, compression="none", lineSep="\0")

    folder = Folder(pages.sparkSession, location)
    new_name = F.regexp_replace("name", r"\.txt$", ".warc.gz")
    output_files = (
        list_files(folder)
        .selectExpr("source_file AS name")
        .withColumn("new_name", new_name)
    )
    rename_files(output_files.where("name != new_name"), folder)


def read_warc(
    spark: SparkSession,
    location: str,
    *,
    payloads: bool = True,
    part_bytes: int = 64 << 20,
) -> RecoveryResult:
    """Recover all valid records from the plain or gzipped archives under a folder, and log the corrupt byte ranges.

    Corruption never fails the job, and only the affected records are lost. Archives are read in splits of
    ``part_bytes``, so a large one is spread over many tasks. A task finds a split's first record the same way it
    resynchronizes after corruption, and holds about one record in memory at a time. The result does not depend on the
    split size. It is materialized to scratch storage, so pass ``payloads=False`` if only an index is needed: payloads
    are then validated and measured, but returned as null.

    Empty and hidden files are skipped, duplicate records are preserved, and an empty folder gives two empty tables.
    """
    folder = Folder(spark, location)
    files = list_files(folder, recursive=True).where(
        (F.col("size") > 0) & ~F.col("source_file").rlike("(^|/)[._]")
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(part_bytes))
    ).alias("part")
    splits, metrics = materialize_with_metrics(
        files.select("source_file", "size", split_starts), count=F.count("*")
    )
    num_tasks = max(
        min(metrics["count"], spark.sparkContext.defaultParallelism),
        metrics["count"] // _PARTS_PER_TASK,
        1,
    )
    filesystem_factory = make_filesystem_factory(folder)

    def read_splits(batch: pa.RecordBatch) -> Iterator[dict]:
        filesystem = filesystem_factory()
        for name, size, start in zip(*batch.to_pydict().values()):
            with filesystem.open_input_file(f"/{name}") as file:
                archive = ByteSource(
                    size, lambda offset, end: file.read_at(end - offset, offset)
                )
                for entry in recover_records(archive, start, start + part_bytes):
                    yield _to_row(name, start, entry) | (
                        {} if payloads else {"payload": None}
                    )

    return _run_recovery(splits.repartition(num_tasks), read_splits)


def recover_archives(files: DataFrame) -> RecoveryResult:
    """Like ``read_warc``, but read archives from ``path`` and ``content`` rows, such as those from ``binaryFile``.

    Null content is treated as empty, duplicate rows are each read, and other columns are ignored.
    """

    def read_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(*batch.columns):
            yield from (
                _to_row(path.as_py(), 0, entry)
                for entry in recover_records(ByteSource.of(content.as_py() or b""))
            )

    return _run_recovery(files.select("path", "content"), read_rows)


def _run_recovery(
    inputs: DataFrame, read_batch: Callable[[pa.RecordBatch], Iterator[dict]]
) -> RecoveryResult:
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (row for batch in batches for row in read_batch(batch)):
            rows.append(row)
            batch_bytes += row.get("payload_bytes", 0) + 1024
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    entries = _drop_nested_records(
        materialize(inputs.mapInArrow(scan_partition, schema))
    )
    gaps = entries.where("problem IS NOT NULL").select(
        "archive", "start", "end", "problem"
    )
    return RecoveryResult(entries.where("problem IS NULL").drop("problem"), gaps)


def _drop_nested_records(entries: DataFrame) -> DataFrame:
    """Drop nested records, which are misread as top-level when a split starts in a payload that is itself a WARC."""
    extents = entries.groupBy("archive", "part").agg(
        F.min("start").alias("first"), F.max("end").alias("reach")
    )
    preceding_splits = (
        Window.partitionBy("archive")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping = extents.withColumn(
        "taken", F.max("reach").over(preceding_splits)
    ).where("first < taken")
    joined = lookup_join(
        entries,
        overlapping.drop("first", "reach"),
        ["archive", "part"],
        "left",
        spread_by="start",
    )
    return joined.where("taken IS NULL OR start >= taken").drop("part", "taken")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """List the captured pages, resolving each revisit to the payload size and digest of the response it refers to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's page id),
    ``url``, ``archive`` and ``start``. The three columns taken from the response are null if that record is missing.
    """
    page_id = F.col("fields")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    page_metadata = F.struct(page_id, "payload_bytes", "payload_digest").alias("own")
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = captures.select(
        page_metadata,
        "record_type",
        "record_id",
        "refers_to",
        "url",
        "archive",
        "start",
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")

    referenced = responses.join(
        revisits.selectExpr("refers_to AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    originals = referenced.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("own").alias("original")
    )
    resolved = lookup_join(
        revisits, originals, ["refers_to"], "left", spread_by="start"
    )
    payload_source = F.when(F.col("record_type") == "response", F.col("own")).otherwise(
        F.col("original")
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "own.page_id",
        *[
            payload_source[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        "archive",
        "start",
    )


def _build_page_record(
    payload: bytes, timestamp: str, *, page: dict, sha256: str, original: dict | None
) -> bytes:
    def target_uri(capture: dict) -> str:
        return quote(capture["url"] or "about:blank", safe=punctuation)

    def record_id(capture: dict) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([target_uri(capture), str(capture['page_id']), timestamp, sha256]))}>"

    is_revisit = original not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": timestamp,
        "WARC-Target-URI": target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_HEADER] = quote(str(page["page_id"]))
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(original)
        fields["WARC-Refers-To-Target-URI"] = target_uri(original)
        fields["WARC-Refers-To-Date"] = timestamp
    return serialize_record(
        fields, _HTTP_HEADERS % len(payload) + (b"" if is_revisit else payload)
    )


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the high byte of the record's length. If that is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level, GZIP_WBITS)
    return (member + zlib.compress(b"", level, GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _to_row(archive: str, split_start: int, entry: Record | Gap) -> dict:
    base_row = {
        "archive": archive,
        "part": split_start,
        "start": entry.start,
        "end": entry.end,
    }
    if isinstance(entry, Gap):
        return {**base_row, "problem": entry.problem}
    return {
        **base_row,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "url": entry.fields.get("warc-target-uri"),
        "fields": list(entry.fields.items()),
        "payload_bytes": len(entry.payload),
        "payload_digest": sha1_base32(entry.payload),
        "payload": entry.payload,
    }
