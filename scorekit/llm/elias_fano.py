"""Elias-Fano encoding for sorted integers, with a block index for ``select`` queries.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
bit-packed. The high bits are unary-coded: value ``i`` sets bit ``(value >> low_bits) + i``.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, and number of high-bit blocks.
_HEADER = struct.Struct("<IBI")
_BLOCK_BYTES = 64
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table from a byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``ones_before`` counts the set bits before each block of ``high``."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**32 unsigned 64-bit values."""
        values = np.asarray(values).astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The values must not descend")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        low = np.empty((size, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (values >> bit) & 1
        n_blocks = ((max_value >> low_bits) + size) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros((n_blocks, 8 * _BLOCK_BYTES), np.uint8)
        unary.flat[(values >> low_bits).astype(np.int64) + np.arange(size)] = 1
        popcounts = unary.sum(axis=1)
        return cls(
            size,
            low_bits,
            np.packbits(low, bitorder="little"),
            np.packbits(unary, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, low_bits, n_blocks = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        counts, high, low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            size, low_bits, low, high.reshape(-1, _BLOCK_BYTES), counts.view("<u4")
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.size, self.low_bits, len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"The sequence has {self.size} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            offsets = indices * self.low_bits + bit
            values |= (
                _BYTE_BITS[self.low[offsets >> 3], offsets & 7].astype(np.uint64) << bit
            )
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each rank's set bit, searching by block, then byte, then bit."""
        blocks = np.searchsorted(self.ones_before, ranks, "right") - 1
        remaining = ranks - self.ones_before[blocks]
        popcounts = np.bitwise_count(self.high[blocks])
        is_skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= remaining[:, None]
        byte = is_skipped.sum(axis=1)
        remaining -= (popcounts * is_skipped).sum(axis=1, dtype=np.int64)
        return (
            8 * (blocks * _BLOCK_BYTES + byte)
            + _SET_BIT_POSITIONS[self.high[blocks, byte], remaining]
        )
