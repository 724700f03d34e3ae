"""All credentials in this module are fake test values."""

import bz2
import gzip
import json
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.decoding import iter_decoded_layers
from tillhouse.llm.secret_scan import (
    ACCESS,
    ASSIGN,
    HEX,
    KINDS,
    UNOPENED,
    find_secrets,
    mask_secrets,
    scan_secrets,
)

FAKE_ACCESS_KEY = b"AKIA" + b"MADEUP0000000000"
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "escapes": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": b64encode,
    "url-safe base64": lambda data: urlsafe_b64encode(b"\xff\xff\xfe" + data).rstrip(
        b"="
    ),
    "wrapped base64": lambda data: encodebytes(b"." * 50 + data).strip(),
    "UTF-16": lambda data: b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: b64encode(gzip.compress(data)),
    "zlib": lambda data: b64encode(zlib.compress(data)),
    "bzip2": lambda data: b64encode(bz2.compress(data)),
    "xz": lambda data: b64encode(lzma.compress(data + b" " * 200, preset=0)),
}
TEXT_FRAGMENTS = [
    *"token Api_Key passwd ſecret toKen : = \" ' é \N{GRINNING FACE} abc AKIA".split(),
    " ",
    "\n",
    "0" * 12,
]


def reference_find_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (ASSIGN, *match.span(2))
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    findings += [
        (ACCESS, *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        (HEX, *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def extract_secret_matches(text):
    return [
        (finding.kind, text[finding.start : finding.end], finding.encodings)
        for finding in find_secrets(text.encode())
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_plaintext_findings_match_regex_reference(text):
    assert [
        finding[:3] for finding in find_secrets(text.encode()) if not finding.encodings
    ] == reference_find_secrets(text)


@settings(deadline=None, database=None, max_examples=200)
@example(["wrapped base64", "UTF-16"])
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(encodings):
    encoded = FAKE_ACCESS_KEY
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    findings = [
        finding
        for finding in find_secrets("éé: ".encode() + encoded + b" end")
        if finding.kind == ACCESS
    ]
    assert findings
    assert all(
        4 <= finding.start < finding.end <= 4 + len(encoded) for finding in findings
    )


@pytest.mark.parametrize(
    ("text", "value", "encodings"),
    [
        ("é ?a=1&password%3Dhu%6Eter22&b=2", "hu%6Eter22", ("url",)),
        ("token%253Dabcdef!", "abcdef", ("url", "url")),
        (json.dumps(json.dumps({"token": "abcdef"})), "abcdef", ("unicode",)),
        ("é ｔｏｋｅｎ＝ａｂｃｄｅｆ é", "ａｂｃｄｅｆ", ("unicode",)),
        ("to\N{ZERO WIDTH SPACE}ken=abcdef", "abcdef", ("unicode",)),
        (
            "x/" + b64encode(b"token=abcdef").decode(),
            b64encode(b"abcdef").decode(),
            ("base64",),
        ),
    ],
)
def test_span_covers_only_the_encoded_value(text, value, encodings):
    assert extract_secret_matches(text) == [(ASSIGN, value, encodings)]


@pytest.mark.parametrize(
    ("width", "gap"), [(64, "\n    "), (76, " \r\n\t"), (40, "\n"), (7, "\n  ")]
)
def test_finds_key_at_every_offset_in_line_wrapped_base64(width, gap):
    for offset in range(60):
        encoded = b64encode(b"." * offset + FAKE_ACCESS_KEY + b"." * 50).decode()
        block = gap.join(
            encoded[start : start + width] for start in range(0, len(encoded), width)
        )
        matches = [
            (kind, span.replace(gap, ""), encodings)
            for kind, span, encodings in extract_secret_matches(
                f"é: |{gap}{block}\nnext: 1"
            )
        ]
        assert matches == [
            (
                ACCESS,
                encoded[
                    offset * 8 // 6 : ((offset + len(FAKE_ACCESS_KEY)) * 8 + 5) // 6
                ],
                ("base64",),
            )
        ]


def test_plaintext_secret_next_to_escapes_is_reported_once():
    assert extract_secret_matches("a%20b token=abcdef &amp;") == [
        (ASSIGN, "abcdef", ())
    ]


def test_decoding_depth_is_unlimited():
    findings = find_secrets(b"token%" + b"25" * 200 + b"3Dabcdef")
    assert [(finding.kind, len(finding.encodings)) for finding in findings] == [
        (HEX, 0),
        (ASSIGN, 201),
    ]


def test_decoding_stops_at_a_fixed_point():
    assert [layer.data for layer in iter_decoded_layers(b"&unknown;", 1000)] == [
        b"&unknown;"
    ] * 2


def test_finds_key_in_truncated_gzip_stream():
    stream = gzip.compress(FAKE_ACCESS_KEY + b" " + generate_text(1, 2000).encode())
    assert [finding.kind for finding in find_secrets(b64encode(stream[:1000]))] == [
        ACCESS
    ]


def test_reports_decompression_bomb_and_adjacent_secrets():
    bomb = b64encode(gzip.compress(b" " * 20_000_000))
    findings = find_secrets(
        b" ".join([FAKE_ACCESS_KEY, bomb, b64encode(FAKE_ACCESS_KEY)]),
        max_decoded_bytes=100_000,
    )
    assert [finding.kind for finding in findings if finding.kind != UNOPENED] == [
        ACCESS,
        ACCESS,
    ]
    assert (UNOPENED, 21, 21 + len(bomb.rstrip(b"="))) in [
        finding[:3] for finding in findings
    ]


def test_masking_merges_overlapping_findings(spark):
    texts = [
        f"é token='{'0' * 30}' {b64encode(FAKE_ACCESS_KEY + b'!').decode()}.",
        "clean",
        None,
    ]
    expected = [(0, "é token='[SECRET]' [SECRET]h."), (1, "clean"), (2, "")]
    assert (
        collect_sorted_rows(mask_secrets(create_documents_df(spark, enumerate(texts))))
        == expected
    )


def test_edge_case_rows(spark):
    scanned_df = scan_secrets(create_edge_case_documents(spark))
    assert scanned_df.columns == create_edge_case_documents(spark).columns
    assert collect_sorted_rows(scanned_df, "secrets") == [([],)] * len(EDGE_CASE_ROWS)
    (finding,) = (
        scan_secrets(
            create_documents_df(spark, [(1, LONG_TEXT + FAKE_ACCESS_KEY.decode())])
        )
        .first()
        .secrets
    )
    assert tuple(finding) == (ACCESS, len(LONG_TEXT), len(LONG_TEXT) + 20, [])


def test_empty_table(spark):
    assert scan_secrets(create_documents_df(spark, [])).count() == 0
