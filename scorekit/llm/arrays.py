"""Vectorised NumPy utilities for ragged arrays (variable-length rows)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# SplitMix64 generator constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_bounds(sizes))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View a binary or string column without nulls as rows of ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def as_bytes(self) -> pa.Array:
        """Return the rows as an Arrow binary column."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one integer or boolean per value, within each row."""
        sums = np.zeros(len(self), np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return sums

    def window_starts(self, width: int) -> np.ndarray:
        """Flag the start of every window of ``width`` values that fits within a single row."""
        window_counts = np.maximum(self.sizes - width + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, self.sizes - window_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(self)), run_lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        return cut(self.values, self.bounds[rows], self.sizes[rows])

    def slices(self, max_values: int) -> Iterator[RaggedArray]:
        """Yield consecutive batches of whole rows. Only one-row batches may exceed ``max_values``."""
        for start, end in iter_batch_ranges(self.bounds, max_values):
            bounds = self.bounds[start : end + 1]
            yield RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: their cumulative sum with a leading 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def iter_batch_ranges(bounds: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges with at most ``max_values`` values, or one oversized row."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row, given the row sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def cut(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Copy ranges of ``values``, which may overlap, into rows."""
    return RaggedArray.of_sizes(
        values[np.repeat(starts, sizes) + positions_within_rows(sizes)], sizes
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag index 0 and every index where any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_and_sizes(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum in ``O(log(width))`` passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def covering_window_max(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, return the maximum over all windows of size ``width`` that cover it."""
    return sliding_reduce(np.maximum, np.pad(values, (width - 1, 0)), width)


def lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``queries``; return the match indices in ``queries`` and ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, queries)
    matched = np.flatnonzero(positions < len(sorted_keys))
    matched = matched[sorted_keys[positions[matched]] == queries[matched]]
    return matched, positions[matched]


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of every node in a forest, where a root is its own parent."""
    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    return parents


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_RATIO
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit fingerprint of the ``width`` hashes starting at each index, zero-padded."""
    padded = np.pad(hashes, (0, width - 1))
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined += padded[step : step + len(hashes)]
    return mix64(combined)
