"""Bin packing within a partition, with a lower bound for checking optimality."""

from bisect import bisect_left, insort

import numpy as np

from corate.llm.texts import sizes_to_offsets

# Maximum number of steps to try in the Fekete-Schepers dual feasible step functions.
MAX_DUAL_FEASIBLE_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first in the fullest bin with room."""
    bins = np.zeros(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales lengths so that any set that fits in a bin still fits, so the
    rescaled total bounds the bin count (Fekete and Schepers, 2001). Two families are composed here.
    One drops items below a cutoff and counts items that leave less free space than the cutoff as full
    bins. The other rounds down with a step function. All relevant cutoffs are evaluated at once.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    cutoffs = np.concatenate([[1, (capacity + 1) // 2], sizes[2 * sizes <= capacity]])
    start = np.searchsorted(sizes, cutoffs)
    end = np.searchsorted(sizes, capacity - cutoffs, "right")
    n_full_bins = len(lengths) - sizes_to_offsets(counts)[end]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = sizes_to_offsets(scaled_sizes * counts)
        return int(
            (
                n_full_bins - (prefix_sums[start] - prefix_sums[end]) // scaled_capacity
            ).max()
        )

    def compute_step_bound(k: int) -> int:
        step, remainder = np.divmod((k + 1) * sizes, capacity)
        return compute_bound(
            np.where(remainder == 0, k * sizes, step * capacity), k * capacity
        )

    return max(
        compute_bound(sizes, capacity),
        *map(compute_step_bound, range(1, MAX_DUAL_FEASIBLE_STEPS + 1))
    )


def repack(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Repack items without increasing the bin count, and renumber the bins by descending load.

    Tries best-fit decreasing both on all items and on only the items in underfilled bins.
    """
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    repacked = bins.copy()
    repacked[underfilled] = (
        bins.max() + 1 + best_fit_decreasing(lengths[underfilled], capacity)
    )
    best = min(
        repacked,
        best_fit_decreasing(lengths, capacity),
        bins,
        key=lambda packing: len(np.unique(packing)),
    )
    by_load = np.argsort(-np.bincount(best, lengths), kind="stable")
    return np.argsort(by_load)[best]
