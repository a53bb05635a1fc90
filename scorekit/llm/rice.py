"""Rice coding for integer arrays that are shuffled and then decoded in full.

Each value takes about ``1.5 + log2(mean)`` bits. The low bits of all values are packed
contiguously, followed by their high parts in unary. Sorted values are delta-encoded.
"""

import struct

import numpy as np

# The first value (which may be much larger than the rest), the number of remaining values, and the
# number of low bits per value.
_HEADER = struct.Struct("<QIB")


def pack(values: np.ndarray) -> bytes:
    """Encode one or more unsigned 64-bit values."""
    tail = values[1:].astype("<u8")
    n_low_bits = (int(tail.sum(dtype=float) / len(values)) // 2).bit_length()
    ends = np.cumsum((tail >> n_low_bits).astype(np.int64) + 1)
    unary = np.zeros(ends.max(initial=0), np.uint8)
    unary[ends - 1] = 1
    low = np.unpackbits(tail.view(np.uint8).reshape(-1, 8), 1, n_low_bits, "little")
    bits = np.concatenate([low.ravel(), unary])
    return _HEADER.pack(values[0], len(tail), n_low_bits) + np.packbits(bits).tobytes()


def unpack(data: bytes) -> np.ndarray:
    first, size, n_low_bits = _HEADER.unpack_from(data)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=_HEADER.size))
    low = np.packbits(bits[: size * n_low_bits].reshape(size, n_low_bits), 1, "little")
    high = np.flatnonzero(bits[size * n_low_bits :].view(bool))
    high[1:] -= high[:-1] + 1
    values = np.zeros(size + 1, "<u8")
    values[0] = first
    values.view(np.uint8).reshape(-1, 8)[1:, : low.shape[1]] = low
    values[1:] |= high.astype(np.uint64) << n_low_bits
    return values


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode and pack one or more non-decreasing unsigned 64-bit values."""
    return pack(np.concatenate([values[:1], values[1:] - values[:-1]]))


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))
