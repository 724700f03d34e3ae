"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017).

The high bits of a fingerprint (the quotient) select its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run, which starts at the home slot or the first free slot after it.
A count above one is stored in extra slots after its remainder, one slot per digit.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.texts import is_run_start

FILTER_SCHEMA = "quotient_bits int, remainder_bits int, occupied binary, run_ends binary, digits binary, slots binary"
_MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """A serialized filter, stored as one row with ``FILTER_SCHEMA``.

    Three bitmaps mark which quotients are present, which slots end a run, and which slots hold a counter digit.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    digits: bytes
    slots: bytes

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th occupied quotient corresponds to the n-th run.
        quotients = np.flatnonzero(_unpack_bitmap(self.occupied))
        ends = np.flatnonzero(_unpack_bitmap(self.run_ends)) + 1
        run_lengths = ends - np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = np.repeat(
            ends - run_lengths, run_lengths
        ) + _positions_within_groups(run_lengths)
        values = _unpack(self.slots, self.remainder_bits)[used_slots]

        is_digit = _unpack_bitmap(self.digits)[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        digit_positions = np.maximum(
            _positions_within_groups(np.diff(entry_starts, append=len(used_slots))) - 1,
            0,
        )
        counts = 1 + np.add.reduceat(
            np.where(is_digit, values << digit_positions * self.remainder_bits, 0),
            entry_starts,
        )
        return (
            np.repeat(quotients, run_lengths)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            counts,
        )


def build_filter(fingerprints: np.ndarray, fingerprint_bits: int) -> QuotientFilter:
    """Build a counting filter from non-negative fingerprints that are ``fingerprint_bits`` wide (1 to 62)."""
    return _from_entries(*np.unique(fingerprints, return_counts=True), fingerprint_bits)


def merge_filters(
    filters: Iterable[QuotientFilter], fingerprint_bits: int
) -> QuotientFilter:
    """Losslessly merge filters of any size into one.

    Each filter's entries are already sorted, so a stable sort acts as a merge. A larger filter takes its additional
    quotient bits from the high bits of the remainders.
    """
    fingerprints, counts = map(
        np.concatenate, zip(*(quotient_filter.entries() for quotient_filter in filters))
    )
    order = np.argsort(fingerprints, kind="stable")
    group_starts = np.flatnonzero(is_run_start(fingerprints[order]))
    return _from_entries(
        fingerprints[order][group_starts],
        np.add.reduceat(counts[order], group_starts),
        fingerprint_bits,
    )


def _from_entries(
    fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
) -> QuotientFilter:
    min_slots = len(fingerprints) + np.count_nonzero(counts > 1)
    quotient_bits = min(
        int(min_slots / _MAX_LOAD_FACTOR).bit_length(), fingerprint_bits - 1
    )
    remainder_bits = fingerprint_bits - quotient_bits
    quotients = fingerprints >> remainder_bits
    mask = (1 << remainder_bits) - 1

    entry_widths = 1 + -(-np.frexp(counts - 1)[1].astype(np.int64) // remainder_bits)
    packed_offsets = entry_widths.cumsum() - entry_widths
    entry_starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
    slot_offsets = _positions_within_groups(entry_widths)
    used_slots = np.repeat(entry_starts, entry_widths) + slot_offsets
    num_slots = max(1 << quotient_bits, used_slots.max(initial=0) + 1)

    slots, (occupied, run_ends, is_digit) = np.zeros(num_slots, np.int64), np.zeros(
        (3, num_slots), bool
    )
    shifted_counts = (
        np.repeat(counts - 1, entry_widths)
        >> np.maximum(slot_offsets - 1, 0) * remainder_bits
    )
    slots[used_slots] = (
        np.where(
            slot_offsets > 0, shifted_counts, np.repeat(fingerprints, entry_widths)
        )
        & mask
    )
    occupied[quotients] = True
    run_ends[
        (entry_starts + entry_widths - 1)[np.roll(is_run_start(quotients), -1)]
    ] = True
    is_digit[used_slots[slot_offsets > 0]] = True
    bitmaps = (
        np.packbits(bitmap).tobytes() for bitmap in (occupied, run_ends, is_digit)
    )
    return QuotientFilter(
        quotient_bits, remainder_bits, *bitmaps, _pack(slots, remainder_bits)
    )


def _positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _unpack_bitmap(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)


def _pack(values: np.ndarray, bit_width: int) -> bytes:
    return np.packbits(
        _unpack_bitmap(values.astype(">i8").tobytes()).reshape(-1, 64)[:, -bit_width:]
    ).tobytes()


def _unpack(packed: bytes, bit_width: int) -> np.ndarray:
    bits = _unpack_bitmap(packed)
    padded_bits = np.zeros((len(bits) // bit_width, 64), bool)
    padded_bits[:, -bit_width:] = bits[: len(padded_bits) * bit_width].reshape(
        -1, bit_width
    )
    return np.packbits(padded_bits).view(">i8").astype(np.int64)
