"""Decode nested encodings in a text layer by layer, mapping each decoded byte back to its source offset."""

from __future__ import annotations

import bz2
import html
import lzma
import re
import unicodedata
import zlib
from binascii import a2b_base64
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np

Span = tuple[int, int]

_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    rb"\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[\\\"'/nrt])"
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    # UTF-8 sequences for full-width ASCII and for invisible characters that can be inserted into a word.
    rb"|\xef(?:\xbc[\x81-\xbf]|\xbd[\x80-\x9e]|\xbb\xbf)|\xe2(?:\x80[\x8b-\x8d]|\x81\xa0)|\xc2\xad"
    # ASCII encoded as UTF-16 or UTF-32 is interleaved with null bytes.
    rb"|\x00"
)
# Number of base64 characters needed to encode the shortest secret.
_MIN_BASE64_DIGITS = 16
# Long lines may be wrapped, as in email and key files.
_BASE64_RUN = re.compile(
    rb"(?<![\w+/-])(?=[\w+/-]{%d})(?:[\w+/-]{60,}+\r?\n)*[\w+/-]++={0,2}"
    % _MIN_BASE64_DIGITS
)
# Lines of any width and indentation, as in YAML. The lines may be unrelated, so each run is also decoded separately.
_BASE64_BLOCK = re.compile(
    rb"(?<![\w+/-])[\w+/-]++(?:[ \t]*+\r?\n[ \t]*+[\w+/-]++)++={0,2}"
)
_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")
_COMPRESSED_START = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00"
)
_DECOMPRESS_CHUNK_BYTES = 256


class DecodedLayer(NamedTuple):
    """Decoded bytes, the ``encodings`` decoded so far, and a function that maps spans to the ``parent`` layer."""

    data: bytes
    encodings: tuple[str, ...] = ()
    parent: DecodedLayer | None = None
    trace: Callable[[int, int], Span] | None = None
    is_whole: bool = True

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its byte range in the original text."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.trace(start, end), layer.parent
        return start, end


def iter_decoded_layers(text: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield the text, then every layer that can be decoded from it or from an earlier layer, breadth-first.

    Layers are deduplicated by source span and content, which prevents cycles. Once ``max_bytes`` have been
    decoded, the remaining layers are yielded with ``is_whole=False`` and are not decoded further.
    """
    queue, seen, remaining_bytes = deque([DecodedLayer(text)]), set(), max_bytes
    while queue:
        layer = queue.popleft()
        yield layer
        for child in (
            _decode_layer(layer, lambda: max(remaining_bytes, 0) + 1)
            if layer.is_whole
            else ()
        ):
            dedup_key = child.data and (
                child.origin(0, len(child.data)),
                sha256(child.data).digest(),
            )
            if dedup_key and dedup_key not in seen:
                seen.add(dedup_key)
                remaining_bytes -= len(child.data)
                queue.append(child._replace(is_whole=remaining_bytes >= 0))


def _decode_layer(
    layer: DecodedLayer, get_byte_limit: Callable[[], int]
) -> Iterator[DecodedLayer]:
    results_by_encoding = {
        "url": _decode_escapes(
            layer.data, _PERCENT_ESCAPE, lambda escape: bytes([int(escape[1:], 16)])
        ),
        "unicode": _decode_escapes(
            layer.data, _UNICODE_ESCAPE, _decode_character_escape
        ),
        "base64": _decode_base64_runs(layer.data),
        # Skip the root layer: text can only contain compressed bytes in encoded form.
        "compressed": (
            _decompress_streams(layer.data, get_byte_limit) if layer.parent else ()
        ),
    }
    for encoding, results in results_by_encoding.items():
        for data, map_span in results:
            yield DecodedLayer(data, (*layer.encodings, encoding), layer, map_span)


def _decode_escapes(
    data: bytes, escape: re.Pattern, unescape: Callable[[bytes], bytes]
) -> Iterator[tuple]:
    """If there are any escapes, yield the entire input with them decoded, as a secret may be only partly escaped."""
    segments, sources = [], [0]
    for match in escape.finditer(data):
        segments += [data[sources[-1] : match.start()], unescape(match[0])]
        sources += match.span()
    if segments:
        segments.append(data[sources[-1] :])
        bounds = np.cumsum([0, *map(len, segments)])
        yield b"".join(segments), partial(
            _map_unescaped_span, bounds, np.array([*sources, len(data)])
        )


def _map_unescaped_span(
    bounds: np.ndarray, sources: np.ndarray, start: int, end: int
) -> Span:
    """Map a span to source offsets, widened to whole escapes. Segments alternate between literals and escapes."""
    first, last = bounds.searchsorted([start, end - 1], "right") - 1
    source_start = sources[first] + (0 if first % 2 else start - bounds[first])
    source_end = sources[last + 1] if last % 2 else sources[last] + end - bounds[last]
    return int(source_start), int(source_end)


def _decode_character_escape(escape: bytes) -> bytes:
    if escape.startswith(b"\\x"):
        return bytes([int(escape[2:], 16)])
    if escape.startswith(b"\\"):
        return (
            b"/"
            if escape == b"\\/"
            else escape.decode("unicode_escape").encode(errors="replace")
        )
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    character = escape.decode()
    return (
        unicodedata.normalize("NFKC", character).encode()
        if character.isprintable()
        else b""
    )


def _decode_base64_runs(data: bytes) -> Iterator[tuple]:
    """Decode each base64 run at all four alignments, since it may have an unrelated prefix. Skip plain words."""
    runs = {
        run.span(): run
        for pattern in (_BASE64_RUN, _BASE64_BLOCK)
        for run in pattern.finditer(data)
    }
    for run in runs.values():
        if run[0].isalpha() and (run[0].isupper() or run[0][1:].islower()):
            continue
        digits = run[0].translate(_TO_STANDARD_BASE64, b" \t\r\n=")
        if len(digits) < _MIN_BASE64_DIGITS:
            continue
        whitespace_offsets = np.flatnonzero(np.frombuffer(run[0], np.uint8) <= ord(" "))
        whitespace_offsets -= np.arange(len(whitespace_offsets))
        for skipped in range(4):
            aligned_digits = digits[
                skipped : len(digits) - ((len(digits) - skipped) % 4 == 1)
            ]
            yield a2b_base64(aligned_digits + b"=="), partial(
                _map_base64_span, run.start(), skipped, whitespace_offsets
            )


def _map_base64_span(
    run_start: int, skipped: int, digits_before_breaks: np.ndarray, start: int, end: int
) -> Span:
    digit_offsets = skipped + np.array([start * 8 // 6, (end * 8 - 1) // 6])
    first, last = (
        run_start
        + digit_offsets
        + digits_before_breaks.searchsorted(digit_offsets, "right")
    )
    return int(first), int(last) + 1


def _decompress_streams(
    data: bytes, get_byte_limit: Callable[[], int]
) -> Iterator[tuple]:
    """Decompress each gzip, zlib, bzip2 or xz stream up to its first error. Every span maps to the whole stream."""
    position = 0
    while header_match := _COMPRESSED_START.search(data, position):
        decompressors_by_magic = {
            b"B": bz2.BZ2Decompressor,
            b"\xfd": lzma.LZMADecompressor,
        }
        decompressor = decompressors_by_magic.get(
            header_match[0][:1], partial(zlib.decompressobj, 32 + zlib.MAX_WBITS)
        )()
        content, end = bytearray(), header_match.start()
        try:
            while (
                end < len(data)
                and not decompressor.eof
                and len(content) < get_byte_limit()
            ):
                chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
                content += decompressor.decompress(
                    chunk, get_byte_limit() - len(content)
                )
                end += len(chunk) - len(decompressor.unused_data)
        except (zlib.error, lzma.LZMAError, OSError):
            end = min(end + _DECOMPRESS_CHUNK_BYTES, len(data))
        span = header_match.start(), (
            end if len(content) < get_byte_limit() else len(data)
        )
        yield bytes(content), partial(lambda stream_span, *_: stream_span, span)
        position = end if decompressor.eof else header_match.start() + 1
