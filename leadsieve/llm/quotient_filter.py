"""A bulk-loaded counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017).

The high bits of a fingerprint (the quotient) select its home slot, and only the low bits (the remainder) are stored.
The sorted remainders of a quotient form a run that starts at the home slot or the first free slot after it.
One bit per quotient marks it as occupied and one bit per slot marks the end of a run, so the n-th occupied quotient
maps to the n-th run. A count above one uses extra slots after its remainder, which a third bit marks as counter digits.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from leadsieve.llm.batches import lengths_to_offsets, concat_ranges, run_starts

_HEADER_FORMAT = "<BBQ"
_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """An exact, non-empty multiset of fingerprints with `quotient_bits + remainder_bits` bits each."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build a filter sized to fit the fingerprints, which must be distinct, ascending and 2 to 62 bits wide."""
        quotient_bits = min(
            int(
                (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
            ).bit_length(),
            fingerprint_bits - 1,
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1

        extra_counts = counts - 1
        shifts = range(0, int(extra_counts.max()).bit_length(), remainder_bits)
        widths = sum(
            (extra_counts >> shift > 0 for shift in shifts),
            np.ones(len(counts), np.int64),
        )
        packed_offsets = lengths_to_offsets(widths)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        slots = np.zeros(positions[-1] + widths[-1], np.int64)
        run_ends, is_digit = np.zeros((2, len(slots)), bool)
        slots[positions] = fingerprints & mask
        for digit_offset, shift in enumerate(shifts, start=1):
            has_digit = widths > digit_offset
            slots[positions[has_digit] + digit_offset] = (
                extra_counts[has_digit] >> shift
            ) & mask
            is_digit[positions[has_digit] + digit_offset] = True
        run_ends[(positions + widths - 1)[np.diff(quotients, append=-1) != 0]] = True
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return cls(quotient_bits, remainder_bits, occupied, run_ends, is_digit, slots)

    @classmethod
    def merge(
        cls, filters: Iterable["QuotientFilter"], fingerprint_bits: int
    ) -> "QuotientFilter":
        """Merge filters, summing their counts. Resizing is lossless: bits move from the remainder to the quotient."""
        fingerprints, counts = map(
            np.concatenate,
            zip(*(quotient_filter.items() for quotient_filter in filters)),
        )
        # The stable sort detects each filter's presorted fingerprints and merges them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = run_starts(fingerprints[order])
        return cls.from_sorted(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        digit_offsets = np.arange(len(used_slots)) - np.repeat(
            entry_starts, np.diff(entry_starts, append=len(used_slots))
        )
        extra_counts = (values * is_digit) << (
            np.maximum(digit_offsets - 1, 0) * self.remainder_bits
        )
        fingerprints = (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts]
        )
        return fingerprints, np.add.reduceat(extra_counts, entry_starts) + 1

    def to_bytes(self) -> bytes:
        """Serialize the filter to bit-packed bytes."""
        slot_bits = [
            (self.slots >> bit & 1).astype(bool) for bit in range(self.remainder_bits)
        ]
        packed = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.is_digit, *slot_bits])
        )
        return (
            struct.pack(
                _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
            )
            + packed.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        num_quotients = 1 << quotient_bits
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        bits = np.unpackbits(
            packed, count=num_quotients + (2 + remainder_bits) * num_slots
        ).view(bool)
        run_ends, is_digit, *slot_bits = bits[num_quotients:].reshape(-1, num_slots)
        slots = sum(
            plane.astype(np.int64) << bit for bit, plane in enumerate(slot_bits)
        )
        return cls(
            quotient_bits,
            remainder_bits,
            bits[:num_quotients],
            run_ends,
            is_digit,
            slots,
        )
