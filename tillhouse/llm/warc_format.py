"""Serialize WARC 1.1 records (ISO 28500), and recover the valid records from a corrupt archive."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode, b64encode
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from tillhouse.llm.byte_source import ByteSource

# Terminates a record, and separates headers from the block or payload that follows.
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = rb"([!-9;-~]++):((?:[^\r\n]++|\r\n[ \t])*+)\r\n"
_HEADER = re.compile(rb"%b((?:%b)++)\r\n" % (_VERSION_LINE.pattern, _FIELD))
_HEADER_TERMINATOR = re.compile(rb"\r\n\r\n|\r[^\n]|[^\r]\n|\x00")
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
_INFLATE_CHUNK_BYTES = 1 << 13
# Members that decompress to more than this are not buffered. They are decompressed twice: to validate, then to read.
_MAX_BUFFERED_MEMBER_BYTES = 16 << 20


class Record(NamedTuple):
    """A valid record, with the byte range that it or its gzip member occupies in the archive.

    ``fields`` is keyed by lowercase header name. ``payload`` is the block without any HTTP headers.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range of an archive that contains no valid record, with the first validation error in it."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length. ``fields`` must not contain line breaks."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in all_fields.items()
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def recover_records(
    archive: ByteSource, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped archive and the gaps between them. Together they cover every byte.

    Each record's gzip CRC, header syntax, length, terminator and digests are validated. After a failure, reading
    resumes at the next gzip member or version line that passes validation.

    A split from ``start`` up to ``stop`` owns the records that begin in it and the gaps that follow them.
    """

    def read_entries(position: int) -> tuple[int, Iterator[Record | Gap]]:
        if archive.read(position, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            return _parse_record(archive, position)
        end, content = _read_gzip_member(archive, position)
        member_entries = _scan(
            content, _VERSION_LINE, partial(_parse_record, content), 0, content.size
        )
        return end, (
            entry._replace(start=position, end=end) for entry in member_entries
        )

    return _scan(
        archive,
        _MEMBER_OR_VERSION_LINE,
        read_entries,
        start,
        archive.size if stop is None else stop,
    )


def _scan(
    data: ByteSource,
    sync_pattern: re.Pattern,
    read_entries: Callable,
    position: int,
    stop: int,
) -> Iterator[Record | Gap]:
    gap, owns_gaps = None, position == 0
    while position < (limit := data.size if owns_gaps else stop):
        try:
            end, entries = read_entries(position)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, data.size, str(error))
            position = data.find(sync_pattern, position + 1, limit)
            continue
        if gap and owns_gaps:
            yield gap._replace(end=position)
        if position >= stop:
            return
        yield from entries
        position, gap, owns_gaps = end, None, True
    if gap and owns_gaps:
        yield gap


def _read_gzip_member(archive: ByteSource, start: int) -> tuple[int, ByteSource]:
    """Validate a gzip member and return its end offset and decompressed content."""
    chunks, size, end = [], 0, start
    for end, chunk in _inflate_chunks(archive, start):
        size += len(chunk)
        chunks += [chunk] if size <= _MAX_BUFFERED_MEMBER_BYTES else []
    if size <= _MAX_BUFFERED_MEMBER_BYTES:
        return end, ByteSource.of(b"".join(chunks))
    return end, ByteSource.of_stream(
        size, lambda: (chunk for _, chunk in _inflate_chunks(archive, start))
    )


def _inflate_chunks(archive: ByteSource, position: int) -> Iterator[tuple[int, bytes]]:
    """Decompress a gzip member incrementally, yielding the current archive offset with each chunk."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        compressed = archive.read(position, _INFLATE_CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("the gzip member is cut off")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError(
                f"the gzip member is corrupt: {str(error).rpartition(': ')[2]}"
            ) from None
        position += len(compressed) - len(decompressor.unused_data)
        yield position, chunk


def _parse_record(data: ByteSource, start: int) -> tuple[int, Iterator[Record]]:
    if not _VERSION_LINE.match(data.read(start, 16)):
        raise _CorruptRecordError("there is no version line")
    block_start = data.find(_HEADER_TERMINATOR, start, data.size) + len(BLANK_LINE)
    header = _HEADER.fullmatch(data.read(start, block_start - start))
    if not header:
        raise _CorruptRecordError("the header is malformed")
    fields = {
        name.decode()
        .lower(): value.replace(b"\r\n", b"")
        .strip()
        .decode(errors="replace")
        for name, value in re.findall(_FIELD, header[1])
    }
    length = fields.get("content-length", "")
    if not (
        re.fullmatch("[0-9]{1,18}", length)
        and "warc-type" in fields
        and "warc-record-id" in fields
    ):
        raise _CorruptRecordError("the header lacks a type, an id or a length")

    block_end = block_start + int(length)
    if data.read(block_end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("the record does not end where its length says")
    block = data.read(block_start, int(length))
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("the block does not match its digest")
    is_partial = fields["warc-type"] == "revisit" or fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and not _verify_digest(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("the payload does not match its digest")
    end = block_end + len(BLANK_LINE)
    return end, iter([Record(start, end, fields, payload)])


def _verify_digest(expected_digest: str, data: bytes) -> bool:
    """Check ``data`` against a base32, hex or base64 digest. A missing digest or unknown algorithm is accepted."""
    algorithm, _, value = expected_digest.rstrip("=").partition(":")
    if algorithm.lower() not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm.lower(), data).digest()
    base32_digest, base64_digest = (
        encode(digest).decode().rstrip("=") for encode in (b32encode, b64encode)
    )
    return (
        value.upper() in (base32_digest, digest.hex().upper()) or value == base64_digest
    )
