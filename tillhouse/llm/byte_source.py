"""Random access to a large byte sequence, buffering only a window of it in memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_WINDOW_BYTES = 1 << 20
# Maximum match length that searches support.
_MAX_MATCH_BYTES = 16


class ByteSource:
    """A buffered reader over ``size`` bytes that loads byte ranges with ``fetch(start, end)``."""

    def __init__(self, size: int, fetch: Callable[[int, int], bytes]):
        self.size, self._fetch = size, fetch
        self._start, self._window = 0, b""

    @classmethod
    def of(cls, data: bytes) -> ByteSource:
        return cls(len(data), lambda start, end: data[start:end])

    @classmethod
    def of_stream(
        cls, size: int, open_chunks: Callable[[], Iterator[bytes]]
    ) -> ByteSource:
        """Wrap a sequential stream. Seeking back past the buffer reopens the stream, but that is rarely needed."""
        chunks, buffer, buffer_start = open_chunks(), bytearray(), 0

        def fetch(start: int, end: int) -> bytes:
            nonlocal chunks, buffer, buffer_start
            if start < buffer_start:
                chunks, buffer, buffer_start = open_chunks(), bytearray(), 0
            while buffer_start + len(buffer) < end:
                buffer += next(chunks)
                bytes_to_evict = min(
                    max(start - 16 * _WINDOW_BYTES - buffer_start, 0), len(buffer)
                )
                del buffer[:bytes_to_evict]
                buffer_start += bytes_to_evict
            return bytes(buffer[start - buffer_start : end - buffer_start])

        return cls(size, fetch)

    def read(self, start: int, length: int) -> bytes:
        """Read up to ``length`` bytes from offset ``start``."""
        end = min(start + length, self.size)
        if end <= start:
            return b""
        self._cover(start, end)
        return self._window[start - self._start : end - self._start]

    def find(self, pattern: re.Pattern, start: int, limit: int) -> int:
        """Return the offset of the first match at or after ``start``, or ``limit`` if none begins before it."""
        while start < min(limit, self.size):
            self._cover(start, min(start + 2 * _MAX_MATCH_BYTES, self.size))
            if match := pattern.search(self._window, start - self._start):
                return min(self._start + match.start(), limit)
            window_end = self._start + len(self._window)
            start = (
                window_end - _MAX_MATCH_BYTES if window_end < self.size else window_end
            )
        return limit

    def _cover(self, start: int, end: int) -> None:
        if start < self._start or end > self._start + len(self._window):
            self._start, self._window = start, self._fetch(
                start, min(max(end, start + _WINDOW_BYTES), self.size)
            )
