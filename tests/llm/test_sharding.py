"""Test the shard lookup table against a reference implementation, and the assignment of rows to shards."""

from collections import Counter
from itertools import cycle

import pytest
import xxhash

from sunledger.llm.queries import sharded_documents
from sunledger.llm.sharding import (
    assign_shards,
    build_lookup_table,
    plan_moves,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, read_shared_rows
from tests.support import shared_tables_path, collect_sorted_rows


def test_lookup_table_is_filled_round_robin_from_shard_permutations():
    def build_permutation(shard):
        offset_hash, skip_hash = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        return [(offset_hash + i * (skip_hash % 100 + 1)) % 101 for i in range(101)]

    shard_by_slot = {}
    for _, shard in zip(range(101), cycle([2, 3, 5, 40])):
        shard_by_slot[
            next(slot for slot in build_permutation(shard) if slot not in shard_by_slot)
        ] = shard
    assert build_lookup_table([40, 3, 2, 5], 101) == [
        shard_by_slot[slot] for slot in range(101)
    ]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert Counter(build_lookup_table({0: 1, 1: 3}, 4001)) == pytest.approx(
        {0: 1000, 1: 3000}, abs=1
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [([0], 100), ([0], 2_097_169), ([], 7), ({0: 0}, 7), (range(8), 7)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_adding_shard_moves_few_rows_between_existing_shards(spark):
    moves = collect_sorted_rows(
        plan_moves(spark.range(20_000), range(19), range(20), key="id"), "to_shard"
    )
    assert 900 < moves.count((19,)) <= len(moves) < 1200


def test_shard_assignment_does_not_shuffle(spark):
    plan = (
        assign_shards(spark.range(9), range(4), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_every_row_is_written_to_its_assigned_shard(strained, tmp_path, rows):
    docs = documents(strained, rows, "shard", "slot", "rows", "table")
    written_rows = write_shards(
        docs, str(tmp_path / "shards"), range(5), table_size=101
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(
        row.shard == build_lookup_table(range(5), 101)[row.slot] for row in written_rows
    )
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(dict(rows))


def test_report_matches_document_sizes_on_shared_table(spark):
    source = shared_tables_path("sf0.001")
    expected = sorted(
        (doc_id, len(text.encode()))
        for doc_id, text in read_shared_rows(source, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(sharded_documents(spark, source), "doc_id", "n_bytes")
        == expected
    )
