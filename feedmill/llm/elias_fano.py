"""Bit-packed and Elias-Fano arrays that support vectorized reads without decompression."""

from typing import NamedTuple

import numpy as np

from feedmill.llm.vectors import lengths_to_bounds, sliding_uint64_view

# Lookup table of the set bit positions in each byte value, in ascending order.
_SET_BITS = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 ^ 1, axis=1, kind="stable"
).ravel()


class Packed(NamedTuple):
    """A bit-packed array of `size` unsigned integers, each `width` bits wide (at most 56)."""

    size: int
    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "Packed":
        """Pack the lowest `width` bits of each value."""
        value_bytes = (
            values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1]
        )
        bits = values if width == 1 else np.unpackbits(value_bytes, 1, width, "little")
        data = np.packbits(bits & 1, bitorder="little")
        return cls(
            len(values),
            width,
            np.pad(data, (0, cls.bytes_for(len(values), width) - len(data))),
        )

    @staticmethod
    def bytes_for(size: int, width: int) -> int:
        """Return the byte length of `data`, padded to allow an 8-byte read at the last value."""
        return size * width // 8 + 8

    def get(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            sliding_uint64_view(self.data)[bit_offsets >> 3].view(np.int64)
            >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano:
    """An ascending sequence encoded in about 2 + log2(max_value / length) bits per value.

    The low bits of each value are bit-packed. The high bits are encoded by setting the bit at
    position (high bits + index) in the bit vector `high`.
    """

    def __init__(self, low: Packed, high: Packed):
        self.low, self.high = low, high
        self._ones = lengths_to_bounds(np.bitwise_count(high.data))
        self._zeros = 8 * np.arange(len(self._ones)) - self._ones

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        high = np.zeros((max_value >> width) + len(values) + 1, np.uint8)
        high[(values >> width) + np.arange(len(values))] = 1
        return cls(Packed.of(values, width), Packed.of(high, 1))

    def get(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices) << self.low.width | self.low.get(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        max_high = self.high.size - self.low.size - 1
        high_bits = values >> self.low.width
        low_bits = values & (1 << self.low.width) - 1
        out_of_range = high_bits > max_high
        high_bits = np.minimum(high_bits, max_high)
        # Elements with the same high bits lie between two consecutive zeros.
        end = self._select(high_bits, 0) - high_bits
        lower = np.where(
            high_bits > 0,
            self._select(np.maximum(high_bits - 1, 0), 0) + 1 - high_bits,
            0,
        )
        lower[out_of_range] = end[out_of_range]
        upper = end.copy()
        active = np.flatnonzero(lower < end)
        while len(active):
            left, right = lower[active], upper[active]
            middle = (left + right) >> 1
            is_less = self.low.get(middle) < low_bits[active]
            lower[active] = left = np.where(is_less, middle + 1, left)
            upper[active] = right = np.where(is_less, right, middle)
            active = active.compress(left < right)
        return lower, (lower < end) & (self.low.get(lower) == low_bits)

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in `high` of the k-th occurrence of `bit` for each 0-based rank k."""
        prefix_counts = self._ones if bit else self._zeros
        byte_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        byte_values = self.high.data[byte_idx] if bit else ~self.high.data[byte_idx]
        return (
            8 * byte_idx
            + _SET_BITS[
                8 * byte_values.astype(np.int64) + ranks - prefix_counts[byte_idx]
            ]
        )
