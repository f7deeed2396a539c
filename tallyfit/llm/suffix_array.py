"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999),
with the S/L suffix types of Ko and Aluru (2003).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfit.llm.batches import lengths_to_offsets, concat_ranges, run_starts

_ROWS_PER_STEP = 4096


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least the first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly; they fill the
    tail of their first byte's bucket. One scan over the buckets then induces the L-type order.
    """
    sa = np.empty(len(data), np.int64)
    if not len(data):
        return sa
    run_offsets = run_starts(data)
    run_lengths = np.diff(run_offsets, append=len(data))
    is_s_type = np.repeat(
        np.append(data[run_offsets[:-1]] < data[run_offsets[1:]], False), run_lengths
    )
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))

    # Use descending offsets so a zero-padded suffix sorts before a longer one with real zero bytes.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(
            _suffix_prefixes(data, 8)[s_suffixes].view(">u8").ravel(), kind="stable"
        )
    ]
    prefixes = _suffix_prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel()
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    bucket_tails = concat_ranges(bucket_offsets[1:] - s_counts, s_counts)
    sa[bucket_tails] = s_suffixes[np.argsort(prefixes, kind="stable")]

    run_length_at = np.repeat(run_lengths, run_lengths)
    next_free = bucket_offsets[:-1].copy()
    sa[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Suffixes induced from earlier buckets each start at the end of a run of this byte. Append
        # the remaining positions of those runs, ordered by distance from the end of the run.
        run_ends = sa[bucket_offsets[byte] : next_free[byte]]
        remaining = run_length_at[run_ends] - 1
        distances = concat_ranges(np.ones_like(remaining), remaining)
        run_suffixes = (np.repeat(run_ends, remaining) - distances)[
            np.argsort(distances, kind="stable")
        ]
        sa[next_free[byte] : next_free[byte] + len(run_suffixes)] = run_suffixes

        predecessors = sa[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        counts = np.bincount(data[predecessors], minlength=256)
        sa[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        next_free += counts
    return sa


def common_prefix_lengths(data: np.ndarray, sa: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``sa`` with the previous one, capped at ``depth``."""
    lcp = np.zeros(len(sa), np.int64)
    prefixes = _suffix_prefixes(data, depth + 1)
    for start in range(1, len(sa), _ROWS_PER_STEP):
        chunk = prefixes[sa[start - 1 : start + _ROWS_PER_STEP]]
        mismatches = chunk[1:] != chunk[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROWS_PER_STEP] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(sa[1:], sa[:-1]))
    return lcp


def _suffix_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-padded view of the first ``length`` bytes of every suffix."""
    return sliding_window_view(np.append(data, np.zeros(length, np.uint8)), length)
