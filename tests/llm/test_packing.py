"""Test the genetic bin-packing search and document round trips through packed sequences."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.genetic import Island, lower_bound
from sunledger.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from sunledger.llm.queries import packed_sequences
from sunledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    reference_token_ids,
    standing,
    table,
)
from tests.support import shared_tables_path, collect_sorted_rows

VOCABULARY = "byte_bpe_50k.json"


def make_chunks(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return table(spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64())


def count_gapless_sequences(packed, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return len(sequences)


def reference_chunks(rows, capacity):
    chunks = []
    for doc_id, ids in reference_token_ids(VOCABULARY, standing(rows), 2).items():
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    return chunks


@given(st.lists(st.integers(1, 10), min_size=1, max_size=5), st.integers(10, 13))
@settings(deadline=None, max_examples=60)
def test_genetic_search_finds_optimum_for_small_inputs(lengths, capacity):
    lengths = np.array(sorted(lengths, reverse=True))
    packings = product(*(range(item + 1) for item in range(len(lengths))))
    optimum = min(
        len(set(bins))
        for bins in packings
        if np.bincount(bins, lengths).max() <= capacity
    )
    island = Island(lengths, capacity, [0])
    population = island.evolve(island.found(3), 3, 30)
    assert all(
        np.bincount(packing, lengths).max() <= capacity for packing in population
    )
    assert lower_bound(lengths, capacity) <= optimum == island.cost(population[0])[0]


def test_crossover_injects_full_bin_and_removes_conflicting_bins():
    island = Island(np.array([9, 6, 4, 3, 2]), 10, [0])
    child = island.inject(
        receiver=np.array([0, 1, 2, 1, 2]), donor=np.array([0, 1, 1, 2, 2])
    )
    assert child[0] == 0 < child[1] == child[2] and child[3] == child[4] == -1


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(
    spark, strained
):
    lengths = np.sort(np.random.default_rng(3).integers(250, 500, 360))[::-1]
    island = Island(lengths, 1024, [0])
    inputs = (make_chunks(session, lengths.tolist()) for session in (spark, strained))
    packed, packed_strained = (
        pack_pieces(chunks, 1024, EvolutionConfig(pool_size=200)) for chunks in inputs
    )
    assert (
        count_gapless_sequences(packed, 1024)
        < 0.97 * island.cost(island.found(1)[0])[0]
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(packed_strained)


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + count, " the" * count) for count in (62, 63, 64, 127, 128)),
    ]
    chunks = split_into_pieces(
        documents(spark, rows, "piece", "ids", "length"),
        resolve_vocabulary_path(VOCABULARY),
        2,
        64,
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'clash' AS offset", "0 AS rank"),
        64,
        EvolutionConfig(pool_size=5),
    )
    expected = reference_chunks(rows, 64)
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    sequences = assemble_sequences(packed).collect()
    assert len(sequences) == count_gapless_sequences(packed, 64)
    actual = [
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 64], strict=True
        )
    ]
    assert sorted(actual) == sorted((doc_id, ids) for doc_id, *_, ids in expected)


@pytest.mark.parametrize(
    "lengths", [[], [8, 8], [3] * 41], ids=["none", "full", "tied"]
)
def test_packs_trivial_inputs(spark, lengths):
    expected = len(lengths) if 8 in lengths else (len(lengths) + 1) // 2
    assert (
        count_gapless_sequences(pack_pieces(make_chunks(spark, lengths), 8), 8)
        == expected
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(make_chunks(spark, [9]), 8)


def test_report_sequence_count_is_near_lower_bound_on_shared_table(spark):
    source = shared_tables_path("sf0.01")
    expected = reference_chunks(
        read_shared_rows(source, "documents", "doc_id", "text"), 1024
    )
    packed = packed_sequences(spark, source)
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed, *packed.columns[:5]) == [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    ]
    assert (
        count_gapless_sequences(packed, 1024)
        <= lower_bound(np.array([chunk[3] for chunk in expected]), 1024) + 3
    )
