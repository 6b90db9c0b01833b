"""Test the LSH forest and the similarity join against an all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import jaccard_join
from sunledger.llm.forest import DEPTH, LSHForest
from sunledger.llm.jaccard_join import join_similar
from sunledger.llm.queries import near_duplicates
from sunledger.llm.words import hash_shingles
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    random_text,
    standing,
)
from tests.support import shared_tables_path, collect_sorted_rows


def join_by_brute_force(rows):
    words_by_id = {
        doc_id: text.lower().split() for doc_id, text in standing(rows).items()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        if 9 * len(shingles[left] & shingles[right]) >= 4 * (
            len(shingles[left]) + len(shingles[right])
        ):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    return [(doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in shingles]


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_prefix_collision_rate_matches_theoretical_probability():
    forest = LSHForest()
    text_batches = (
        pa.array([random_text(seed, num_words) for seed in range(600)])
        for num_words in (104, 84)
    )
    full_labels, truncated_labels = (
        forest.labels(hash_shingles(batch, 5)) for batch in text_batches
    )
    for depth in (1, 4, DEPTH):
        unused_bits = (DEPTH - depth) * 8
        assert np.mean(
            full_labels >> unused_bits == truncated_labels >> unused_bits
        ) == pytest.approx(0.8**depth, abs=0.015)
    assert (
        (full_labels >> forest.unused_bits == truncated_labels >> forest.unused_bits)
        .any(axis=1)
        .all()
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)


def test_prefixes_are_shortened_only_to_meet_target_recall():
    forest = LSHForest()
    pair_mask = ~np.eye(2, dtype=bool)

    def is_candidate(depth, *sizes):
        labels = np.array(
            [[0] * forest.trees, [(1 << (DEPTH - depth) * 8) - 1] * forest.trees],
            np.uint64,
        )
        return forest.candidates(labels, np.array(sizes), pair_mask).any()

    assert is_candidate(3, 100, 100) and not is_candidate(2, 100, 100)
    # Sets of size 3 meet the similarity threshold only if identical; sets of sizes 100 and 70 never do.
    assert (
        is_candidate(8, 3, 3)
        and not is_candidate(7, 3, 3)
        and not is_candidate(8, 100, 70)
    )


def test_edge_cases_ties_chains_and_cluster_spanning_many_cells(spark):
    chain_words = random_text(1, 400).split()
    rows = [
        *EDGE_CASE_ROWS,
        (10, apply_random_edits(LONG_TEXT, 100, 0)),
        (11, " ".join(LONG_TEXT.split()[:30_000])),
        (12, random_text(2, 104)),
        (13, random_text(2, 84).upper()),
        (14, random_text(3, 104)),
        (15, random_text(3, 83)),
        *(
            (100 + step * 7 % 30, " ".join(chain_words[8 * step : 8 * step + 104]))
            for step in range(30)
        ),
        *(
            (200 + i, apply_random_edits(random_text(4, 200), i % 5, i % 120))
            for i in range(180)
        ),
    ]
    joined = join_similar(
        documents(spark, rows, "class_id", "labels", "text_id"), cell_weight=20_000
    )
    assert collect_sorted_rows(joined) == join_by_brute_force(rows)


def test_dense_cluster_is_counted_without_pairwise_comparisons(strained):
    rows = [
        (doc_id, apply_random_edits(random_text(4, 400), 1, doc_id))
        for doc_id in range(400)
    ]
    original_tiles = jaccard_join._tiles
    row_counts = []

    def spy_on_tiles(*dfs):
        result = original_tiles(*dfs)
        row_counts.append(result.count())
        return result

    with patch.object(jaccard_join, "_tiles", spy_on_tiles):
        joined = join_similar(documents(strained, rows), cell_weight=20_000)
    assert (collect_sorted_rows(joined), row_counts) == (
        [(doc_id, 0, 399) for doc_id in range(400)],
        [0],
    )


def test_no_documents(spark):
    assert join_similar(documents(spark, [])).isEmpty()


def test_report_matches_brute_force_on_shared_table(spark):
    source = shared_tables_path("sf0.01")
    assert collect_sorted_rows(near_duplicates(spark, source)) == join_by_brute_force(
        read_shared_rows(source, "documents", "doc_id", "text")
    )
