"""Bounded-depth suffix arrays and the longest previous factor (LPF) arrays derived from them.

A suffix's longest match among earlier suffixes is with the nearest earlier suffix on either side of it in suffix
order (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each prefix must be at least 8 bytes long.

    Returns the stable sort order and the longest common prefix (LCP) array, which holds the length of the prefix
    that each sorted suffix shares with its predecessor.
    """
    # Presort by the leading bytes as integers, so the string sort runs on nearly sorted input.
    index_bits = len(starts).bit_length()
    sort_keys = (
        np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[starts]
        >> index_bits
        << index_bits
    )
    order = (
        np.sort(sort_keys | np.arange(len(starts), dtype=np.uint64))
        & (1 << index_bits) - 1
    ).view(np.int64)
    prefixes = sliding_window_view(data, depth).view(f"S{depth}")[starts[order], 0]
    prefix_order = np.argsort(prefixes, kind="stable")

    prefix_bytes = prefixes[prefix_order].view(np.uint8).reshape(-1, depth)
    mismatches = np.ones((len(prefix_bytes), depth + 1), bool)
    np.not_equal(prefix_bytes[1:], prefix_bytes[:-1], out=mismatches[1:, :depth])
    return order[prefix_order], mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match with a suffix at a strictly smaller position.

    `positions`, `lcp` (the second result of `suffix_array`) and the result are all in suffix order.
    Matches shorter than `at_least` are pruned and reported as 0.
    """
    left_lcp = _match_with_nearest_smaller(positions, lcp, at_least)
    right_lcp = _match_with_nearest_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], at_least
    )[::-1]
    return np.maximum(left_lcp, right_lcp)


def _match_with_nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Return each entry's LCP with the nearest entry to its left that has a smaller position, by pointer jumping."""
    nearest = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active_idx = (
        np.flatnonzero(
            (match_lengths[1:] >= at_least) & (positions[:-1] >= positions[1:])
        )
        + 1
    )
    while len(active_idx):
        skipped_idx = nearest[active_idx]
        min_lengths = np.minimum(match_lengths[active_idx], match_lengths[skipped_idx])
        next_idx = nearest[skipped_idx]
        match_lengths[active_idx], nearest[active_idx] = min_lengths, next_idx
        active_idx = active_idx[
            (min_lengths >= at_least) & (positions[next_idx] >= positions[active_idx])
        ]
    return match_lengths * (match_lengths >= at_least)
