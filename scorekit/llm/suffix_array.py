"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram. A bucket whose suffixes share a prefix of
length ``offset`` is then sorted by the bucket pointers of the suffixes ``offset`` positions ahead,
and its sub-buckets are refined at larger offsets. Pointers are updated in place, so a sub-bucket
whose sort key points to a fully refined bucket reuses that result and needs no further refinement.
"""

import numpy as np

from scorekit.llm.arrays import iter_batch_ranges, flag_run_starts, run_starts_and_sizes

# Adjacent buckets are refined together in batches of this many suffixes.
BATCH_SUFFIXES = 2**14


def group_equal_windows(
    symbols: np.ndarray, is_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the positions flagged in ``is_start`` by the ``width`` symbols starting at each.

    Returns the positions in suffix order and a mask marking the start of each group.
    """
    grams, q = _pack_qgrams(symbols, width)
    suffixes, pointers = _build_suffix_array(grams, q, width)
    starts = suffixes[is_start[suffixes]]
    is_group_start = flag_run_starts(pointers[starts])
    # Reused pointers can sort beyond the requested depth, so adjacent buckets may hold equal windows.
    matches = np.flatnonzero(is_group_start)[1:]
    for offset in (width - q, *range(0, width - q, q)):
        matches = matches[
            grams[starts[matches] + offset] == grams[starts[matches - 1] + offset]
        ]
    is_group_start[matches] = False
    return starts, is_group_start


def _pack_qgrams(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack as many symbols as fit in 64 bits at each position, and return the q-grams and ``q``."""
    bits = int(symbols.max(initial=1)).bit_length()
    q = min(64 // bits, depth)
    padded = np.pad(symbols, (0, q)).astype(np.min_scalar_type(2**bits - 1))
    grams = np.zeros(len(symbols), np.uint64)
    for step in range(q):
        grams <<= bits
        grams |= padded[step : step + len(symbols)]
    return grams, q


def _build_suffix_array(
    grams: np.ndarray, q: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's bucket pointer (the start index of its bucket).

    Suffixes that remain in the same bucket share a prefix of at least ``depth`` symbols.
    """
    suffixes = np.argsort(grams)
    bucket_starts, sizes = run_starts_and_sizes(flag_run_starts(grams[suffixes]))
    pointers = np.full(len(grams) + depth, -1, np.int32)
    pointers[suffixes] = np.repeat(bucket_starts.astype(np.int32), sizes)
    needs_refinement = np.repeat(sizes > 1, sizes)
    bounds = np.append(bucket_starts, len(grams))
    for batch_start, batch_end in iter_batch_ranges(bounds, BATCH_SUFFIXES):
        refined_end = bounds[batch_start]
        slots = refined_end + np.flatnonzero(
            needs_refinement[refined_end : bounds[batch_end]]
        )
        for offset in range(q, depth, q):
            if not len(slots):
                break
            slots = _refine_buckets(suffixes, pointers, slots, offset, refined_end)
    return suffixes, pointers


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    slots: np.ndarray,
    offset: int,
    refined_end: int,
) -> np.ndarray:
    """Split the buckets in ``slots`` once and return the slots that need further refinement.

    All buckets before index ``refined_end`` are already sorted to the full depth.
    """
    positions = suffixes[slots]
    next_pointers = pointers[positions + offset]
    keys = (pointers[positions].astype(np.int64) << 32) + next_pointers
    order = np.argsort(keys)
    positions = positions[order]
    bucket_starts, sizes = run_starts_and_sizes(flag_run_starts(keys[order]))
    suffixes[slots] = positions
    pointers[positions] = np.repeat(slots[bucket_starts], sizes)
    return slots[
        np.repeat(
            (sizes > 1) & (next_pointers[order[bucket_starts]] >= refined_end), sizes
        )
    ]
