"""MinHash signatures indexed as an LSH forest (Bawa, Condie and Ganesan, WWW 2005), and exact Jaccard similarity.

Each document has one label per tree: eight MinHash values, each reduced to a byte, packed into a 64-bit integer.
Sorting a tree's labels gives an implicit prefix trie in which the documents under a node are contiguous. A longer
shared prefix indicates higher similarity, while querying with a shorter prefix gives higher recall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sunledger.llm.arrays import mix64
from sunledger.llm.words import HashedTexts

DEPTH = 8
_DIGIT_BITS = 8
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds each pair with similarity >= `threshold` with probability >= `recall`."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.expected_recall(self.threshold, 1) < self.recall
        ):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def expected_recall(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that a pair shares a prefix of length `depth` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def unused_bits(self) -> int:
        """The number of label bits after the shortest prefix needed to reach the target recall."""
        valid_depths = (
            depth
            for depth in range(DEPTH, 0, -1)
            if self.expected_recall(self.threshold, depth) >= self.recall
        )
        return (DEPTH - next(valid_depths)) * _DIGIT_BITS

    def labels(self, shingles: HashedTexts) -> np.ndarray:
        """Compute the MinHash labels, with one row per text and one column per tree."""
        hashes = (shingles.hashes >> 32).astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(self.trees * DEPTH, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * factor, shingles.offsets[:-1])
                for factor in multipliers
            ],
            1,
        )
        return mix64(minhashes.astype(np.uint64)).astype(np.uint8).view("<u8")

    def candidates(
        self, labels: np.ndarray, sizes: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `eligible` document pairs to verify, with the same shape as `eligible`.

        The search for each document starts at its leaves and shortens the prefix in all trees at once. It stops
        once any remaining match would have been found with the target probability. That depends on the shingle
        set sizes of the unmatched documents, which either rule out a match or give a lower bound on its similarity.
        Documents that are already colocated are cheap to search, so the allowed miss probability is squared here.
        """
        size_sums = sizes[:, None] + sizes
        min_overlap = np.ceil(size_sums * self.threshold / (1 + self.threshold) - 1e-6)
        unmatched = eligible & (min_overlap <= np.minimum(sizes[:, None], sizes))
        feasible = unmatched.copy()
        min_similarity = min_overlap / (size_sums - min_overlap)

        order = np.argsort(labels.T, axis=1)
        tries = np.take_along_axis(labels.T, order, axis=1)
        active = unmatched.any(axis=1)
        for depth in range(DEPTH, 0, -1):
            if not active.any():
                break
            unmatched[active] &= ~_shared_node_mask(
                tries >> (DEPTH - depth) * _DIGIT_BITS, order, active
            )
            similarity_bound = min_similarity.min(axis=1, where=unmatched, initial=1)
            active &= (
                1 - self.expected_recall(similarity_bound, depth)
                > (1 - self.recall) ** 2
            )
        return feasible & ~unmatched


def _shared_node_mask(
    prefixes: np.ndarray, order: np.ndarray, query_mask: np.ndarray
) -> np.ndarray:
    """For each document in `query_mask`, flag the documents that share a node with it in any trie."""
    node_ids = np.zeros(prefixes.shape, np.min_scalar_type(len(query_mask)))
    np.put_along_axis(
        node_ids,
        order[:, 1:],
        np.cumsum(prefixes[:, 1:] != prefixes[:, :-1], axis=1),
        axis=1,
    )
    shares_node = np.zeros((query_mask.sum(), len(query_mask)), bool)
    chunk_size = max(1, _MATRIX_CELLS // shares_node.size)
    for chunk in np.split(node_ids, range(chunk_size, len(node_ids), chunk_size)):
        shares_node |= (chunk[:, query_mask, None] == chunk[:, None, :]).any(axis=0)
    return shares_node


def jaccard_similarities(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying the sets' incidence matrix by its transpose."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Only shingles that occur in more than one set get a column.
    shared = np.flatnonzero(doc_freq[shingle_ids] > 1)
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[shared]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = np.sum(doc_freq > 1)
    block_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sizes), min(block_width, num_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps / (sizes[:, None] + sizes - overlaps)
