"""Bin packing within one partition: best-fit decreasing, and lower bounds that can prove its result optimal."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_MAX_ROUNDING_STEPS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin index, placing items longest first into the tightest-fitting bin."""
    order = np.argsort(-lengths, kind="stable")
    residuals = []
    bins_by_residual = defaultdict(list)
    assignments, n_bins = [], 0
    for length in lengths[order].tolist():
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        assignments.append(bin_id)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms lengths so that items that fit in a bin still fit, so the transformed total also
    bounds the bin count. This tries the rounding functions of Fekete and Schepers (2001) after each threshold function
    of Martello and Toth (1990), which drops items below the threshold and assigns a whole bin to items that leave less
    free space than the threshold.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    steps = np.arange(1, _MAX_ROUNDING_STEPS + 1)[:, None]
    quotients, remainders = np.divmod((steps + 1) * sizes, capacity)
    transformed_sizes = np.vstack(
        [sizes, np.where(remainders == 0, steps * sizes, quotients * capacity)]
    )
    capacities = np.vstack([[capacity], steps * capacity])
    prefix_sums = np.cumsum(transformed_sizes * counts, axis=1)
    medium_totals = (
        prefix_sums[:, capacity - thresholds] - prefix_sums[:, thresholds - 1]
    )
    return max(
        int((n_large_items - (-medium_totals // capacities)).max()),
        min(len(lengths), 1),
    )


def repack(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index after another best-fit pass, over all items or only those in underfilled bins.

    The result never uses more bins than ``bins``, and bins are numbered from emptiest to fullest.
    """
    bins = np.unique(bins, return_inverse=True)[1]
    in_underfilled_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked_bins = bins.copy()
    repacked_bins[in_underfilled_bin] = len(bins) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    repacked_bins = np.unique(repacked_bins, return_inverse=True)[1]
    best_bins = min(
        repacked_bins, best_fit_decreasing(lengths, capacity), bins, key=np.max
    )
    return np.argsort(np.argsort(np.bincount(best_bins, lengths), kind="stable"))[
        best_bins
    ]
