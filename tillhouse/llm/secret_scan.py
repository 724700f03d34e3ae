"""Detect and mask credentials in documents, including encoded ones, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.decoding import iter_decoded_layers
from tillhouse.llm.texts import map_text_batches

ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
# Finding kind for an encoded span that was too large to decode and may contain secrets.
UNOPENED = "unopened"
MAX_DECODED_BYTES = 64 << 20

_SECRET_ASSIGNMENT = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(rb"0" * 24 + b"0*")
_HEX_DIGITS_TO_ZERO = bytes.maketrans(b"0123456789abcdef", b"0" * 16)
_MIN_ASSIGNED_LENGTH = 6
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A detected secret: its span ``[start, end)`` in code points, and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def scan_secrets(
    documents: DataFrame,
    *,
    max_decoded_bytes: int = MAX_DECODED_BYTES,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the results of ``find_secrets`` on each document's full text.

    Null and empty texts have no findings. Rows are scanned independently, so null ids and duplicates have no effect.
    An existing ``secrets`` column is overwritten and the rest are preserved. Empty input gives an empty result.
    """
    scan_text = partial(
        find_secrets, max_decoded_bytes=max_decoded_bytes, with_names=with_names
    )
    return documents.withColumn(
        "secrets",
        map_text_batches(lambda texts: map(scan_text, texts), _FINDINGS_SCHEMA),
    )


def mask_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    *,
    max_decoded_bytes: int = MAX_DECODED_BYTES,
) -> DataFrame:
    """Replace each finding in ``text`` with ``mask``, merging overlapping findings. Null text becomes empty."""

    def mask_text(raw: bytes) -> str:
        text = raw.decode(errors="replace")
        segments = []
        position = 0
        for finding in find_secrets(text.encode(), max_decoded_bytes):
            if finding.start >= position:
                segments += [text[position : finding.start], mask]
            position = max(position, finding.end)
        return "".join([*segments, text[position:]])

    return documents.withColumn(
        "text", map_text_batches(lambda texts: map(mask_text, texts), "string")
    )


def find_secrets(
    text: bytes, max_decoded_bytes: int = MAX_DECODED_BYTES, *, with_names: bool = False
) -> list[Finding]:
    """Return the secrets in a UTF-8 text and all of its decoded layers, sorted by start offset and then kind.

    - ``assign``: a value of 6 or more characters assigned to a password, secret, token or API key. The span covers
      the value, or the whole assignment starting at the key name if ``with_names`` is set.
    - ``access``: ``AKIA`` followed by 16 or more uppercase letters or digits.
    - ``hex``: 24 or more lowercase hex digits.

    Layers are decoded to any depth. To guard against decompression bombs, their total size is capped at 16 times the
    text length plus ``max_decoded_bytes``. Anything over the limit is reported as ``unopened`` instead of skipped.
    """
    byte_findings = [
        Finding(kind, *layer.origin(start, end), layer.encodings)
        for layer in iter_decoded_layers(text, 16 * len(text) + max_decoded_bytes)
        for kind, start, end in (
            _find_matches(layer.data, with_names)
            if layer.is_whole
            else [(UNOPENED, 0, len(layer.data))]
        )
    ]
    if not byte_findings:
        return []
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)

    def to_char_offset(byte_offset: int) -> int:
        return int(byte_offset - continuation_offsets.searchsorted(byte_offset))

    findings = (
        f._replace(start=to_char_offset(f.start), end=to_char_offset(f.end))
        for f in _deduplicate_findings(byte_findings)
    )
    return sorted(
        findings, key=lambda f: (f.start, (*KINDS, UNOPENED).index(f.kind), f.end)
    )


def _deduplicate_findings(findings: list[Finding]) -> Iterator[Finding]:
    """Drop decoded findings contained in another of the same kind, since a secret can reappear in decoded layers."""
    max_end_by_kind: dict[str, int] = {}
    for finding in sorted(findings, key=lambda f: (f.start, -f.end, len(f.encodings))):
        if finding.end > max_end_by_kind.get(finding.kind, 0) or not finding.encodings:
            yield finding
        max_end_by_kind[finding.kind] = max(
            finding.end, max_end_by_kind.get(finding.kind, 0)
        )


def _find_matches(data: bytes, with_names: bool) -> Iterator[tuple[str, int, int]]:
    for match in _SECRET_ASSIGNMENT.finditer(data.lower()):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield ASSIGN, *match.span(0 if with_names else 1)
    for match in _ACCESS_KEY.finditer(data):
        yield ACCESS, *match.span()
    for match in _HEX_RUN.finditer(data.translate(_HEX_DIGITS_TO_ZERO)):
        yield HEX, *match.span()
