"""Test exact deduplication against reference grouping in plain Python and SQL."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sunledger.llm.exact_dedup import find_copies, sha256
from sunledger.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, run_sql, standing
from tests.support import assert_tables_equal, shared_tables_path, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (10, LONG_TEXT + "\n"),
    (11, LONG_TEXT + "."),
    (12, "a\vb\fc\r"),
    (13, "a\xa0b c"),
    (14, "abc"),
    (15, "ABC"),
    (16, "😀 😀"),
    (17, "😀😀  "),
    *((doc_id, f"hot{' ' * (doc_id % 3)}text") for doc_id in range(100, 400)),
]


def weak_digest(content):
    return (F.length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_groups_by_content_despite_digest_collisions(strained, digest):
    groups, texts = defaultdict(list), standing(ROWS)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(doc_id)
    expected = []
    for group in groups.values():
        canonical_id = min(group, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        expected += [
            (doc_id, canonical_id, len(group), doc_id == canonical_id)
            for doc_id in group
        ]
    duplicates = find_copies(
        documents(strained, ROWS, "digest", "salt", "content", "kept"),
        salts=2,
        digest=digest,
    )
    assert collect_sorted_rows(duplicates.drop("digest")) == sorted(expected)


def test_no_documents(spark):
    assert find_copies(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark):
    source = shared_tables_path("sf0.01")
    assert_tables_equal(
        exact_duplicates(spark, source).toArrow(),
        run_sql(source, "documents", EXACT_DUPLICATES_SQL),
    )
