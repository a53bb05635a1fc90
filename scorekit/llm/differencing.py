"""Number partitioning and bin packing with the Karmarkar-Karp differencing method (1982)."""

import heapq

import numpy as np

from scorekit.llm.arrays import find_roots

# A bin is full enough to close when at most this fraction of its capacity is unused.
TOLERANCE = 0.02

# A partial partition: negated spread (max sum - min sum), tie-breaker, max sum, and a min-heap of
# (sum, representative item) for each non-empty bin.
_PartialPartition = tuple[int, int, int, list[tuple[int, int]]]


def balance_bins(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each item to one of ``n_bins`` bins, indexed from 0, with near-equal sums.

    Each item starts as its own partition. The two partitions with the largest spread are merged,
    pairing the fullest bins of one with the emptiest of the other, until only one remains.
    """
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(partitions)
    parents = np.arange(len(sizes))
    while len(partitions) > 1:
        most_imbalanced = heapq.heappop(partitions)
        heapq.heapreplace(
            partitions,
            _merge_partitions(most_imbalanced, partitions[0], n_bins, parents),
        )
    return np.unique(find_roots(parents), return_inverse=True)[1]


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a bin, indexed from 0, using few bins without exceeding ``capacity``.

    Items are first balanced across the fewest bins that could hold them. While any bin overflows,
    the full bins are closed and the remaining items are rebalanced. If no bin is full, the number
    of bins is increased.
    """
    if np.any((sizes < 1) | (sizes > capacity)):
        raise ValueError("Every item must fit into a window")
    bin_ids = np.empty(len(sizes), np.int64)
    unassigned = np.arange(len(sizes))
    n_closed = 0
    n_open = max(
        -(-int(sizes.sum()) // capacity), np.count_nonzero(2 * sizes > capacity)
    )
    while len(unassigned):
        candidate_bins = balance_bins(sizes[unassigned], n_open)
        bin_sums = np.bincount(candidate_bins, sizes[unassigned])
        should_close = bin_sums <= capacity
        if not should_close.all():
            should_close &= bin_sums >= (1 - TOLERANCE) * capacity
        is_packed = should_close[candidate_bins]
        bin_ids[unassigned[is_packed]] = (
            n_closed + np.cumsum(should_close)[candidate_bins[is_packed]] - 1
        )
        unassigned = unassigned[~is_packed]
        n_closed += should_close.sum()
        n_open += -should_close.sum() if should_close.any() else 1 + n_open // 256
    return bin_ids


def _merge_partitions(
    left: _PartialPartition, right: _PartialPartition, n_bins: int, parents: np.ndarray
) -> _PartialPartition:
    """Merge two partitions. The fullest bins pair with empty ones, so only the smallest combine."""
    smaller_heap, larger_heap = sorted((left[3], right[3]), key=len)
    n_pairs = max(len(smaller_heap) + len(larger_heap) - n_bins, 0)
    ascending = [heapq.heappop(larger_heap) for _ in range(n_pairs)]
    descending = [heapq.heappop(smaller_heap) for _ in range(n_pairs)][::-1]
    max_sum = max(left[2], right[2])
    for (bin_sum, item), (other_sum, other_item) in zip(
        ascending, descending, strict=True
    ):
        parents[other_item] = item
        max_sum = max(max_sum, bin_sum + other_sum)
        smaller_heap.append((bin_sum + other_sum, item))
    for bin_entry in smaller_heap:
        heapq.heappush(larger_heap, bin_entry)
    min_sum = larger_heap[0][0] if len(larger_heap) == n_bins else 0
    return min_sum - max_sum, left[1], max_sum, larger_heap
