"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word select how many equal-width values are packed into the other 60. Small values pack best, so
frequent ids are replaced by their frequency rank in a lookup table. The value 0 is an escape code that refers to the
next entry in a list of raw 32-bit ids. Words never cross block boundaries, and each block has an offset into both
the words and the escapes, so any range of blocks can be decoded independently. Decoding is vectorized per selector.
"""

from typing import NamedTuple, Self

import numpy as np

from sunledger.llm.arrays import lengths_to_offsets

BLOCK_IDS = 2048
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE = 0
_MAX_RANK = (1 << 15) - 1
_PACK_BATCH_SIZE = 512 * BLOCK_IDS
_TOO_WIDE = 255


class EncodedIds(NamedTuple):
    """A Simple-8b encoded sequence of token ids."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    table: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Encode unsigned 32-bit ids, escaping those that occur only once or whose rank exceeds 15 bits."""
        unique_ids, frequencies = np.unique(ids, return_counts=True)
        # The rank lookup array is indexed by id, so very large ids are escaped regardless of frequency.
        frequencies[unique_ids >= 1 << 24] = 0
        ranked_ids = unique_ids[
            np.argsort(-frequencies, kind="stable")[
                : min(np.sum(frequencies > 1), _MAX_RANK)
            ]
        ]
        rank_by_id = np.full(int(ranked_ids.max(initial=0)) + 2, _ESCAPE, np.uint16)
        rank_by_id[ranked_ids] = np.arange(1, len(ranked_ids) + 1)

        words = [np.empty(0, np.uint64)]
        word_counts = [np.empty(0, np.int64)]
        escape_idx = [np.empty(0, np.int64)]
        for start in range(0, len(ids), _PACK_BATCH_SIZE):
            ranks = rank_by_id.take(ids[start : start + _PACK_BATCH_SIZE], mode="clip")
            packed, counts = pack(ranks)
            words.append(packed)
            word_counts.append(counts)
            escape_idx.append(start + np.flatnonzero(ranks == _ESCAPE))
        word_offsets = lengths_to_offsets(np.concatenate(word_counts))
        escape_idx = np.concatenate(escape_idx)
        escape_offsets = np.searchsorted(
            escape_idx, np.arange(len(word_offsets)) * BLOCK_IDS
        )
        return cls(
            word_offsets,
            escape_offsets,
            np.concatenate(words),
            np.insert(ranked_ids, _ESCAPE, 0),
            ids[escape_idx],
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions `[start, stop)`, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        ranks = unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        ids = self.table[ranks]
        ids[ranks == _ESCAPE] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack unsigned 32-bit values into words and return the words and the word count per block."""
    selectors = _choose_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_IDS)
    is_word_start = np.zeros(len(values), bool)
    # Each word starts where the previous one ends, so scan sequentially and vectorize across blocks.
    cursors = block_starts
    block_ends = np.minimum(block_starts + BLOCK_IDS, len(values))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector, (count, bits) in enumerate(zip(COUNTS, BITS, strict=True)):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        words[word_idx] |= np.bitwise_or.reduce(
            values[word_starts[word_idx] + slots] << (slots * bits).astype(np.uint64)
        )
    return words, np.diff(
        np.searchsorted(word_starts, block_starts), append=len(word_starts)
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack Simple-8b words into a flat array of values."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.int64)
    for selector, (count, bits) in enumerate(zip(COUNTS, BITS, strict=True)):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        values[offsets[word_idx] + slots] = (
            words[word_idx].view(np.int64) >> slots * bits
        ) & ((1 << bits) - 1)
    return values


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    block_ends = np.arange(BLOCK_IDS, len(values), BLOCK_IDS)
    bit_widths = np.insert(np.frexp(values)[1].astype(np.uint8), block_ends, _TOO_WIDE)
    max_widths = np.append(bit_widths, np.full(COUNTS[0], _TOO_WIDE, np.uint8))
    window_size = 1
    selectors = np.full(len(bit_widths), len(COUNTS), np.uint8)
    # If a layout fits, so does every layout with fewer values, so counting the layouts that fit finds the densest.
    for count, bits in zip(COUNTS[::-1], BITS[::-1], strict=True):
        step, window_size = count - window_size, count
        max_widths = np.maximum(max_widths[: len(max_widths) - step], max_widths[step:])
        selectors -= max_widths[: len(bit_widths)] <= bits
    return np.delete(selectors, block_ends + np.arange(len(block_ends)))
