"""Best-fit decreasing bin packing for one partition, with lower bounds to check optimality."""

from __future__ import annotations

import numpy as np

_ROUNDING_ORDERS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin that fits, returning their bins and offsets."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask, n_bins, placements = 0, 0, []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    bins, offsets = np.array(placements, np.int64).reshape(-1, 2)[np.argsort(order)].T
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions.

    A dual-feasible function rescales items so that any set that fits in a bin still fits, making
    the rescaled volume a valid bound too. This tries all combinations of the two families in Fekete
    and Schepers, "New Classes of Fast Lower Bounds for Bin Packing Problems" (2001): one drops small
    items and rounds large ones up to a full bin, the other rounds down to multiples of
    ``1 / order``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    rescalings = [sizes]
    for order in _ROUNDING_ORDERS:
        quotient, remainder = np.divmod(sizes * (order + 1), capacity)
        rescalings.append(np.where(remainder == 0, sizes * order, quotient * capacity))

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    lower_bound = 0
    for rescaled in rescalings:
        cumulative_volume = np.cumsum(counts * rescaled)
        medium_item_volume = (
            cumulative_volume[capacity - thresholds] - cumulative_volume[thresholds - 1]
        )
        lower_bound = max(
            lower_bound,
            int((n_large_items - (-medium_item_volume // rescaled[capacity])).max()),
        )
    return lower_bound
