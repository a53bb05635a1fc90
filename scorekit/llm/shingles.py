"""Shingle sets and exact filters for pruning dissimilar pairs before comparison."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.words import lower_ascii, split_words

_BITMAP_BITS_PER_SHINGLE = 4


class Signatures(NamedTuple):
    """The row index, size band and 64-bit key of each signature in a batch of sets."""

    rows: np.ndarray
    bands: np.ndarray
    keys: np.ndarray


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit fingerprints.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words. ASCII
    letters are lowercased.
    """
    words = split_words(lower_ascii(texts))
    n_words = words.codes.sizes
    is_short = (n_words > 0) & (n_words < width)
    padded = np.insert(
        words.hashes(),
        np.repeat(words.codes.bounds[1:], is_short * (width - n_words)),
        0,
    )
    hashes = RaggedArray.of_sizes(padded, np.where(is_short, width, n_words))
    shingles = RaggedArray.of_sizes(
        arrays.window_hashes(padded, width)[hashes.window_starts(width)],
        np.maximum(hashes.sizes - width + 1, 0),
    )
    for row in shingles:
        row.sort()
    is_distinct = arrays.flag_run_starts(shingles.values, shingles.owners())
    return RaggedArray.of_sizes(
        shingles.values[is_distinct], shingles.row_sums(is_distinct)
    )


def compute_signatures(sets: RaggedArray, threshold: Fraction) -> Signatures:
    """Compute partition-based signatures for generating candidate pairs.

    Two similar but non-identical sets share more signatures than :func:`max_skippable_signatures`
    allows them to skip in their band.

    Band ``b`` covers pairs whose smaller set has ``2**b`` to ``2**(b + 1) - 1`` shingles. Shingles
    are split into more buckets than the maximum symmetric difference of such a pair, so some
    buckets must be identical. A signature is the fingerprint of a bucket. Each set emits signatures
    for its largest buckets: the number that can differ, plus one, plus the number it may skip.
    """
    sizes = sets.sizes
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    n_bands = _size_band(sizes) - _size_band(min_match_sizes) + 1
    n_bands[_max_symmetric_difference(sizes, threshold) == 0] = 0
    rows = np.repeat(np.arange(len(sets)), n_bands)
    bands = _size_band(sizes[rows]) - arrays.positions_within_rows(n_bands)
    band_sets = sets.take(rows)

    min_shared = max_skippable_signatures(bands, threshold) + 1
    n_buckets = _max_symmetric_difference(_max_band_size(bands), threshold) + min_shared
    n_signatures = (
        _max_symmetric_difference(
            np.minimum(band_sets.sizes, _max_band_size(bands)), threshold
        )
        + min_shared
    )
    bucket_offsets = arrays.sizes_to_bounds(n_buckets)
    # Buckets are fingerprint ranges, so each is a contiguous slice of the sorted set.
    buckets = (
        (band_sets.values >> 33).view(np.int64) * np.repeat(n_buckets, band_sets.sizes)
    ) >> 31
    buckets += np.repeat(bucket_offsets[:-1], band_sets.sizes)
    bucket_sizes = np.bincount(buckets, minlength=bucket_offsets[-1])
    bucket_sums = np.diff(
        np.cumsum(np.pad(band_sets.values, (1, 0)))[
            arrays.sizes_to_bounds(bucket_sizes)
        ]
    )

    set_idx = np.repeat(np.arange(len(rows)), n_buckets)
    bucket_idx = arrays.positions_within_rows(n_buckets)
    selected = np.argsort((set_idx << 32) - bucket_sizes, kind="stable")[
        bucket_idx < n_signatures[set_idx]
    ]
    set_idx = set_idx[selected]
    keys = arrays.mix64(
        bucket_sums[selected]
        + arrays.mix64((bands[set_idx] << 32) + bucket_idx[selected])
    )
    return Signatures(rows[set_idx], bands[set_idx], keys)


def max_skippable_signatures(bands: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many of a set's most frequent signatures can be skipped without missing a match."""
    return _max_symmetric_difference(_max_band_size(bands), threshold) // 6 + 2


def find_similar_sets(
    sets: RaggedArray,
    sides: np.ndarray | None,
    groups: np.ndarray | None,
    threshold: Fraction,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar row pairs and their Jaccard similarity, given sets sorted by ascending size.

    Each shingle toggles one bit of its set's bitmap. The Hamming distance between two bitmaps is at
    most the size of the sets' symmetric difference, which gives an upper bound on the overlap
    (Sandes, Teodoro and Melo, 2020). Only pairs that pass this filter and the size filter are
    intersected.

    With ``sides``, only sets from different sides of the join are compared. With ``groups`` (a
    component id per set), already connected pairs are skipped, so a group of near-duplicates yields
    a spanning tree.
    """
    sizes, bitmaps = sets.sizes, _build_bitmaps(sets)
    numerator = threshold.numerator
    denominator = threshold.denominator
    ends = np.searchsorted(sizes, sizes * denominator // numerator, "right")
    for row, end in enumerate(ends):
        candidates = np.arange(row + 1, end)
        for labels in (sides, groups):
            if labels is not None:
                candidates = candidates[labels[candidates] != labels[row]]
        if not len(candidates):
            continue
        size_sums = sizes[row] + sizes[candidates]
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (size_sums - distances) // 2
        for candidate in candidates[
            max_overlap * denominator >= (size_sums - max_overlap) * numerator
        ].tolist():
            if groups is not None and groups[candidate] == groups[row]:
                continue
            overlap = len(arrays.lookup_sorted(sets[candidate], sets[row])[0])
            union = sizes[row] + sizes[candidate] - overlap
            if overlap * denominator >= union * numerator:
                if groups is not None:
                    groups[groups == groups[candidate]] = groups[row]
                yield row, candidate, overlap / union


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    n_words = int(sets.sizes.max()) * _BITMAP_BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    word_indices = sets.owners() * n_words + ((sets.values >> 6) % n_words).view(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.values & 63))
    return bitmaps.reshape(len(sets), n_words)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _max_band_size(bands: np.ndarray) -> np.ndarray:
    return (2 << bands) - 1


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference size of two similar sets, given either set's size."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
