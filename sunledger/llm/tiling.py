"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest run of tokens common to two sequences becomes a tile, its tokens are marked in both, and the search
repeats on the unmarked tokens. Tiles can appear in any order, so reordered passages still match.
"""

from typing import NamedTuple

import numpy as np

from sunledger.llm.arrays import lengths_to_offsets

_HASH_BASE = 0x100000001B3
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A run of tokens common to both sequences, given by its start offset in each and its length."""

    in_pattern: int
    in_text: int
    length: int


class _Sequence:
    """A token sequence with a mask of marked tokens and prefix sums for computing any window's Karp-Rabin hash."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens.astype(np.uint64)
            * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(tokens), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of the windows that contain no marked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts.tolist(),
            (
                (self._sums[starts + length] - self._sums[starts])
                * self._shifts[starts]
            ).tolist(),
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Existing tiles are at least as long as the window, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return the tiles of at least `min_length` tokens, longest first, breaking ties by leftmost position."""
    sequences = (_Sequence(pattern), _Sequence(text))
    tiles = []
    max_length = num_unmarked = min(len(pattern), len(text))
    while (length := _longest_match(*sequences, min_length, max_length)) >= min_length:
        new_tiles = _mark_matches(*sequences, length)
        tiles += new_tiles
        num_unmarked -= length * len(new_tiles)
        max_length = min(length - 1, num_unmarked)
    return tiles


def _longest_match(
    pattern: _Sequence, text: _Sequence, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash, or return `min_length - 1`."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if set(pattern.free_windows(length)[1]).isdisjoint(
            text.free_windows(length)[1]
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(pattern: _Sequence, text: _Sequence, length: int) -> list[Tile]:
    starts, hashes = pattern.free_windows(length)
    # Index right to left, so the leftmost window can be popped in constant time.
    text_starts_by_hash = {window_hash: [] for window_hash in hashes}
    for start, window_hash in zip(
        *map(reversed, text.free_windows(length)), strict=True
    ):
        if window_hash in text_starts_by_hash:
            text_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(starts, hashes, strict=True):
        candidates = (
            text_starts_by_hash[window_hash] if pattern.is_free(start, length) else []
        )
        while candidates and not text.is_free(candidates[-1], length):
            candidates.pop()
        pattern_window = pattern.tokens[start : start + length]
        for text_start in reversed(candidates):
            if text.is_free(text_start, length) and np.array_equal(
                pattern_window, text.tokens[text_start : text_start + length]
            ):
                pattern.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
