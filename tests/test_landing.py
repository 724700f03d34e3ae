"""Test landing file reads against a character-by-character reference parser. Malformed files are synthetic."""

import zlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.samples import BYTE_ORDER_MARK, HEADER
from tests.support import collect_sorted_rows, write_files
from tillhouse.operators.csv_records import bind_columns, validate_files, parse_records
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import settings
from tillhouse.sources.landing import Landing
from tillhouse.sources.manifest import in_steps

WHOLE = {}
SPLIT = {"whole_file_bytes": 0, "lines_per_piece": 2}


def reference_parse_csv(text):
    """Parse CSV text and return its records and whether it ends inside a quoted field."""
    records = []
    fields = [""]
    state = "fresh"
    start = 0
    for position, character in enumerate(text):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1])
                if character == '"'
                else (state, fields[-1] + character)
            )
        elif character == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif character == ",":
            state, fields = "fresh", [*fields, ""]
        elif character == "\n":
            records += [fields] * bool(
                text[start:position].removesuffix("\r").strip(" \t")
            )
            state, fields, start = "fresh", [""], position + 1
        elif not text.startswith("\r\n", position):
            state, fields[-1] = "plain", fields[-1] + character
    return records + [fields] * bool(text[start:].strip(" \t")), state == "quoted"


def parse_landing_files(spark, folder, files, **options):
    landing = Landing(Folder(spark, write_files(folder, files)), **options)
    return materialize(parse_records(landing.read(next(in_steps(landing.files())))))


@pytest.mark.parametrize("options", [WHOLE, SPLIT], ids=["whole", "split"])
def test_csv_parsing_matches_reference_on_random_input(spark, tmp_path, options):
    rng = Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "\\",
        "\N{WRAPPED PRESENT}",
    ]
    files = {
        f"{n} [a]+%.csv": "".join(rng.choices(tokens, k=rng.randrange(150))) + "z"
        for n in range(30)
    }
    files |= {
        "ended.csv": "a\nb\nc\n",
        "half ended.csv": "a\r\nb\r\nc\r",
        "quoted end.csv": 'a\n"b\nc"',
    }
    files |= {
        f"closed {name}": f'{text}"'
        for name, text in files.items()
        if reference_parse_csv(text)[1]
    }
    actual, truncated_files = defaultdict(list), set()
    records_df = parse_landing_files(spark, tmp_path, files, **options).filter(
        "position IS NOT NULL"
    )
    for record in records_df.orderBy("piece", "position").collect():
        actual[record.source_file].append(record.fields)
        truncated_files |= {record.source_file} if record.is_cut_off else set()
    assert truncated_files == {
        name for name, text in files.items() if reference_parse_csv(text)[1]
    }
    # A split file with an unterminated quoted field is rejected without reassembling its records.
    comparable_files = files.keys() - truncated_files if options is SPLIT else files
    assert {name: actual[name] for name in comparable_files} == {
        name: reference_parse_csv(files[name])[0] for name in comparable_files
    }


def test_quoted_field_is_reassembled_across_chunks_only_if_terminated(spark, tmp_path):
    field = "line\n" * 2000
    files = {
        "closed.csv": f'{HEADER}1,A1,"{field}"\n2\n',
        "open.csv": f'{HEADER}1,A1,"{field}',
    }
    records_df = parse_landing_files(
        spark, tmp_path, files, whole_file_bytes=0, lines_per_piece=10
    )
    validation_df = validate_files(records_df)
    assert collect_sorted_rows(
        bind_columns(records_df, validation_df), "invoice_no", "description"
    ) == [("1", field), ("2", None)]
    assert (
        dict(collect_sorted_rows(validation_df, "source_file", "error_message"))[
            "open.csv"
        ]
        == "a quoted field is never closed"
    )
    max_length = (
        records_df.filter("source_file = 'open.csv'")
        .agg(F.max(F.length(F.array_join("fields", ","))))
        .first()[0]
    )
    assert max_length < 100


def build_corrupt_checksum_file(content, corrupt_block_index):
    """Build a Hadoop checksum file that makes reads fail at the given 512-byte block."""
    checksums = [
        zlib.crc32(content[start : start + 512])
        for start in range(0, len(content), 512)
    ]
    checksums[corrupt_block_index] ^= 1
    return b"crc\0\0\0\2\0" + b"".join(checksum.to_bytes(4) for checksum in checksums)


def test_large_file_is_split_across_tasks_and_preserves_row_order(spark, tmp_path):
    text = (
        BYTE_ORDER_MARK
        + HEADER
        + "".join(f'{n},A1,"line\r\n""{n}""\n",1\r\n' for n in range(1, 301))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records_df = parse_landing_files(
            spark,
            tmp_path,
            {"large.csv": text},
            whole_file_bytes=1000,
            lines_per_piece=50,
        )
    assert records_df.select("piece.block").distinct().count() > 4
    rows = collect_sorted_rows(
        bind_columns(records_df, validate_files(records_df)),
        "row_seq",
        "invoice_no",
        "description",
        "country",
    )
    assert rows == [(n, str(n), f'line\r\n"{n}"\n', None) for n in range(1, 301)]


@pytest.mark.parametrize("options", [WHOLE, SPLIT], ids=["whole", "split"])
def test_validation_reports_error_for_each_invalid_file(spark, tmp_path, options):
    files = {
        "good.csv": HEADER + "1\n2\n3\n",
        "latin.csv": (HEADER + "1\n2\n3,café\n").encode("latin-1"),
        "open.csv": HEADER + '1\n2\n3,"A1\n4\n5\n',
        "spelt.csv": HEADER.replace("country", "Country"),
        "wide.csv": HEADER + "1\n2\n,,,,,,,,\n",
    }
    validation_df = validate_files(
        parse_landing_files(spark, tmp_path, files, **options)
    )
    assert dict(collect_sorted_rows(validation_df, "source_file", "error_message")) == {
        "good.csv": None,
        "latin.csv": "the file is not valid UTF-8",
        "open.csv": "a quoted field is never closed",
        "spelt.csv": "the header lacks country",
        "wide.csv": "a record has 9 fields, the header 8",
    }


def test_listing_is_sorted_by_name_and_recursive_only_on_request(spark, tmp_path):
    names = [
        "b.csv",
        "_a.csv",
        "B.csv",
        "c.CSV",
        "d.csv.tmp",
        "old/e.csv",
        "_temporary/f.csv",
    ]
    folder = Folder(spark, write_files(tmp_path, dict.fromkeys(names, "")))
    assert collect_sorted_rows(Landing(folder).files(), "source_file") == [
        ("B.csv",),
        ("_a.csv",),
        ("b.csv",),
    ]
    batches = in_steps(Landing(folder, recursive=True).files(), 3)
    assert [[entry.name for entry in batch] for batch in batches] == [
        ["B.csv", "_a.csv", "b.csv"],
        ["old/e.csv"],
    ]


def test_paginated_listing_returns_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.runtime.files._ENTRIES_PER_PAGE", 4)
    monkeypatch.setattr("tillhouse.sources.manifest.FILES_PER_STEP", 5)
    files = {f"{n:02}.csv": "x" * n for n in range(12)}
    listing_df = Landing(Folder(spark, write_files(tmp_path, files))).files()
    assert collect_sorted_rows(listing_df, "source_file", "size") == [
        (name, len(text)) for name, text in files.items()
    ]
