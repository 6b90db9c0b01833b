"""Test that each pipeline stage removes the documents injected for it and nothing else."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, standing
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = random_text(500, 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 120) for doc_id in range(100, 160)}
# The insults are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 60)} zorp, you grubnik" for doc_id in range(200, 212)
}
INJECTED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": {300: CLEAN_DOCS[100].replace(" ", "")},
    "jaccard_join": {301: f"{CLEAN_DOCS[101]} and one more line"},
    "decontamination": {
        302: " ".join(
            [
                random_text(302, 50),
                *BENCHMARK_ITEM.split()[15:],
                "then",
                *BENCHMARK_ITEM.split()[:15],
            ]
        )
    },
    "packing": {},
}
EDGE_CASE_DUPLICATE_IDS = {"exact_dedup": {1, 2, 6}, "jaccard_join": {2, 3, 6}}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | {
        doc_id: text
        for injected in INJECTED_DOCS_BY_STAGE.values()
        for doc_id, text in injected.items()
    }
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": list(texts),
            "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in texts],
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), source_dir / f"{name}.parquet")
    return str(source_dir)


@pytest.mark.parametrize("name", INJECTED_DOCS_BY_STAGE)
def test_stage_handles_edge_case_rows(spark, source, name):
    rows = [*EDGE_CASE_ROWS, *CLEAN_DOCS.items(), *INJECTED_DOCS_BY_STAGE[name].items()]
    docs = documents(
        spark, rows, "kept", "class_id", "row", "docs", "rejected", "score", "a.b"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source)
    removed_ids = INJECTED_DOCS_BY_STAGE[name].keys() | EDGE_CASE_DUPLICATE_IDS.get(
        name, set()
    )
    expected = [
        (doc_id, text)
        for doc_id, text in standing(rows).items()
        if doc_id not in removed_ids
    ]
    if name == "packing":
        assert collect_sorted_rows(result.where("piece = 0"), "doc_id") == [
            (doc_id,) for doc_id, _ in expected
        ]
    else:
        assert result.dtypes == docs.dtypes
        assert [
            (doc_id, text or "")
            for doc_id, text in collect_sorted_rows(result, "doc_id", "text")
        ] == expected


@pytest.mark.parametrize("name", INJECTED_DOCS_BY_STAGE)
def test_stage_handles_empty_input(spark, source, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), source
    ).isEmpty()


def test_pipeline_packs_only_clean_documents(spark, source):
    assert [name for name, _ in corpus_pipeline.STAGES] == list(INJECTED_DOCS_BY_STAGE)
    assert {row.doc_id for row in corpus_pipeline.run(spark, source).collect()} == set(
        CLEAN_DOCS
    )
