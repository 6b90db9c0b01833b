"""Test edge-case row handling and filtering documents by id."""

import pytest

from sunledger.llm.corpus import semi_join_ids, document_texts, anti_join_ids
from tests.llm.support import EDGE_CASE_ROWS, documents, standing
from tests.support import get_physical_plan, collect_sorted_rows


def test_document_texts_deduplicates_by_id(spark):
    assert collect_sorted_rows(
        document_texts(documents(spark, EDGE_CASE_ROWS, "row"))
    ) == list(standing(EDGE_CASE_ROWS).items())


@pytest.mark.parametrize("bound", [0, 100])
def test_id_joins_broadcast_only_within_limit_and_return_same_rows(
    strained, monkeypatch, bound
):
    monkeypatch.setattr("sunledger.llm.corpus.MAX_BROADCAST_WORDS", bound)
    matched_ids = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    unmatched_ids = [-64, -2, 1, 64, 127, 2**63 - 2]
    docs = documents(
        strained,
        [(doc_id, "") for doc_id in matched_ids + unmatched_ids],
        "word",
        "bits",
        "bitmap",
    )
    ids_df = documents(
        strained, [(doc_id, None) for doc_id in [*matched_ids, 0, 500, None]]
    )
    assert collect_sorted_rows(semi_join_ids(docs, ids_df), "doc_id") == [
        (doc_id,) for doc_id in matched_ids
    ]
    assert collect_sorted_rows(anti_join_ids(docs, ids_df), "doc_id") == [
        (doc_id,) for doc_id in unmatched_ids
    ]
    assert ("Broadcast" in get_physical_plan(semi_join_ids(docs, ids_df))) == bool(
        bound
    )
