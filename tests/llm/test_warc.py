"""The corrupt archives in these tests are intentionally malformed."""

import gzip
import tracemalloc
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, write_files
from tillhouse.llm.byte_source import ByteSource
from tillhouse.llm.warc import read_warc, resolve_revisits, recover_archives, write_warc
from tillhouse.llm.warc_format import Gap, Record, serialize_record, recover_records
from tillhouse.runtime.session import settings

PAGE_SCHEMA = "page_id long, url string, html string"
MANIFEST_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAYLOADS = [
    f"{generate_text(seed, 40)}\r\n\r\nWARC/1.0\r\n".encode() for seed in range(5)
]
UNCOMPRESSED_RECORDS = [
    serialize_record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:{n}>"}, payload)
    for n, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(record) for record in UNCOMPRESSED_RECORDS]


def recover_payloads(archive):
    return [
        entry.payload
        for entry in recover_records(ByteSource.of(archive))
        if isinstance(entry, Record)
    ]


def gaps(archive):
    return [
        entry
        for entry in recover_records(ByteSource.of(archive))
        if isinstance(entry, Gap)
    ]


def expected_manifest_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def round_trip(spark, pages, folder, **options):
    write_warc(
        with_conflicting_columns(create_documents_df(spark, pages, PAGE_SCHEMA)),
        str(folder / "warc"),
        **options,
    )
    return read_warc(spark, str(folder / "warc"))


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIP_MEMBERS]),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=30),
)
def test_recovers_all_records_outside_the_corrupt_range(
    chunks, offset_fraction, num_removed, inserted_bytes
):
    intact_archive = b"".join(chunks)
    offsets = list(accumulate(map(len, chunks), initial=0))
    start = int(offset_fraction * len(intact_archive))
    archive = (
        intact_archive[:start] + inserted_bytes + intact_archive[start + num_removed :]
    )
    intact_payloads = [
        payload
        for payload, begin, end in zip(PAYLOADS, offsets, offsets[1:])
        if end <= start or begin >= start + num_removed
    ]
    assert set(intact_payloads) <= set(recover_payloads(archive)) <= set(PAYLOADS)
    entries = list(recover_records(ByteSource.of(archive)))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(archive),
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 1"),
            "does not end where",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"),
            "lacks",
        ),
        (UNCOMPRESSED_RECORDS[1].replace(b"WARC-Type:", b"WARC-Type"), "malformed"),
        (
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1], PAYLOADS[1].swapcase()),
            "digest",
        ),
        (b"noise \x1f\x8b\x08 WARC/1.1\r\n noise", "no version line"),
        (GZIP_MEMBERS[1][:-8] + b"\0" * 8, "corrupt"),
    ],
    ids=["length", "negative length", "header", "block", "noise", "checksum"],
)
def test_gap_is_reported_once_with_byte_range_and_cause(damaged, problem):
    archive = GZIP_MEMBERS[0] + damaged + UNCOMPRESSED_RECORDS[2]
    (gap,) = gaps(archive)
    assert (archive[gap.start : gap.end], recover_payloads(archive)) == (
        damaged,
        [PAYLOADS[0], PAYLOADS[2]],
    )
    assert problem in gap.problem


def test_reads_third_party_format_variants():
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nNote: one\r\n two\r\nContent-Length: 2\r\n"
    digest = b"WARC-Block-Digest: sha1:%b\r\n" % sha1(b"hi").hexdigest().encode()
    (record,) = recover_records(ByteSource.of(header + digest + b"\r\nhi\r\n\r\n"))
    assert (record.fields["note"], record.payload) == ("one two", b"hi")
    assert (
        recover_payloads(
            gzip.compress(
                b"".join([UNCOMPRESSED_RECORDS[0], b"noise", *UNCOMPRESSED_RECORDS[1:]])
            )
        )
        == PAYLOADS
    )
    assert recover_payloads(
        serialize_record(
            {"WARC-Type": "resource", "WARC-Record-ID": "<urn:b>"},
            UNCOMPRESSED_RECORDS[0],
        )
    ) == [UNCOMPRESSED_RECORDS[0]]


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    pages = [
        (
            n,
            f"http://example.org/{n}",
            "<p>same</p>" if n % 3 == 0 else generate_text(n),
        )
        for n in range(100)
    ]
    with settings(spark, LARGE_DATA_CONF):
        records_df, gaps_df = round_trip(spark, pages, tmp_path)
        manifest_rows = collect_sorted_rows(
            resolve_revisits(records_df), *MANIFEST_COLUMNS
        )
    assert manifest_rows == [
        expected_manifest_row(n, html, 99 if n % 3 == 0 and n < 99 else None)
        for n, _, html in pages
    ]
    expected_responses = {
        (url, html.encode()) for n, url, html in pages if n % 3 or n == 99
    }
    assert (
        set(
            collect_sorted_rows(
                records_df.filter("record_type = 'response'"), "url", "payload"
            )
        )
        == expected_responses
    )
    assert gaps_df.isEmpty()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(b"<p>same</p>"),
    ) == (100, 1)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "a", "é"), (2, "b", "é"), (3, "c", "éé"), (4, "d", "éé")]
    manifest_rows = collect_sorted_rows(
        resolve_revisits(
            round_trip(spark, pages, tmp_path, min_revisit_bytes=4).records
        ),
        *MANIFEST_COLUMNS,
    )
    assert manifest_rows == [
        expected_manifest_row(1, "é"),
        expected_manifest_row(2, "é"),
        expected_manifest_row(3, "éé", 4),
        expected_manifest_row(4, "éé"),
    ]


def test_revisit_is_kept_when_its_response_is_missing(spark, tmp_path):
    records_df = round_trip(
        spark, [(1, "a", "same"), (2, "b", "same")], tmp_path
    ).records
    assert collect_sorted_rows(
        resolve_revisits(records_df.filter("url = 'a'")), *MANIFEST_COLUMNS
    ) == [(1, None, None, "revisit", None)]


def test_recovers_records_from_multiple_corrupt_files(spark, tmp_path):
    files = {
        "a.warc.gz": GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50],
        "old/b.warc": b"noise" + UNCOMPRESSED_RECORDS[2],
        "c.warc": b"",
    }
    records_df, gaps_df = read_warc(spark, str(write_files(tmp_path, files)))
    assert collect_sorted_rows(records_df, "payload") == sorted(
        [(PAYLOADS[0],), (PAYLOADS[2],)]
    )
    assert collect_sorted_rows(gaps_df) == [
        (
            "a.warc.gz",
            len(GZIP_MEMBERS[0]),
            len(GZIP_MEMBERS[0]) + 50,
            "the gzip member is cut off",
        ),
        ("old/b.warc", 0, 5, "there is no version line"),
    ]


@pytest.mark.parametrize("part_bytes", [37, 500, 2000])
def test_split_read_matches_sequential_read(spark, tmp_path, part_bytes):
    nested_record = serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:c>"},
        b"".join([*UNCOMPRESSED_RECORDS, *GZIP_MEMBERS]),
    )
    chunks = [
        b"noise",
        *GZIP_MEMBERS,
        GZIP_MEMBERS[0][:90],
        nested_record,
        b"x" * 3000,
        gzip.compress(nested_record, 0),
        *UNCOMPRESSED_RECORDS,
        UNCOMPRESSED_RECORDS[0][:-3],
    ]
    records_df, gaps_df = read_warc(
        spark,
        str(write_files(tmp_path, {"a": b"".join(chunks)})),
        part_bytes=part_bytes,
    )
    assert [
        row[1] for row in collect_sorted_rows(records_df, "start", "payload")
    ] == recover_payloads(b"".join(chunks))
    assert collect_sorted_rows(gaps_df.drop("archive")) == gaps(b"".join(chunks))
    assert (records_df.count(), gaps_df.count()) == (12, 4)


def test_large_single_member_archive_is_read_with_bounded_memory():
    record = serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:d>"}, b"x" * (1 << 20)
    )
    bad_length_record = UNCOMPRESSED_RECORDS[0].replace(
        b"Content-Length: ", b"Content-Length: 99999"
    )
    archive = ByteSource.of(
        gzip.compress(record * 20 + bad_length_record + record * 180, 1)
    )
    tracemalloc.start()
    try:
        type_counts = Counter(type(entry) for entry in recover_records(archive))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
    assert type_counts == {Record: 200, Gap: 1}


def test_edge_case_rows(spark, tmp_path):
    large_html = "x" * (17 << 20)
    pages = [
        (None, "a", "one"),
        (1, None, None),
        (2, "b\r\nWARC-Type: é", ""),
        *[(3, "c", "two")] * 2,
        (4, "", large_html),
    ]
    records_df = round_trip(spark, [*pages, (5, "d", "one")], tmp_path).records
    expected = [
        expected_manifest_row(None, "one", 5),
        expected_manifest_row(1, "", 2),
        expected_manifest_row(2, ""),
        *[expected_manifest_row(3, "two")] * 2,
        expected_manifest_row(4, large_html),
    ]
    assert collect_sorted_rows(resolve_revisits(records_df), *MANIFEST_COLUMNS) == [
        *expected,
        expected_manifest_row(5, "one"),
    ]
    assert {("about:blank",), ("b%0D%0AWARC-Type:%20%C3%A9",)} <= set(
        collect_sorted_rows(records_df, "url")
    )


def test_empty_tables(spark, tmp_path):
    assert resolve_revisits(round_trip(spark, [], tmp_path).records).count() == 0
    result = recover_archives(
        create_documents_df(spark, [(None, None)], "path string, content binary")
    )
    assert (result.records.count(), result.gaps.count()) == (0, 0)
