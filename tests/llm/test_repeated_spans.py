"""Test suffix arrays, longest previous factors and span removal against brute-force implementations."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.queries import repeated_passages
from sunledger.llm.repeated_spans import remove_repeated_spans
from sunledger.llm.suffixes import longest_previous_factors, suffix_array
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    random_text,
    standing,
)
from tests.support import shared_tables_path, collect_sorted_rows


def clean_by_brute_force(rows, window=50):
    first_doc_by_ngram, cleaned = {}, []
    for doc_id, text in standing(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_ngram.setdefault(data[start : start + window], doc_id)
                < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        spans = [
            (span.start(), len(span[0])) for span in re.finditer(b"x+", removal_mask)
        ]
        cleaned_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        cleaned.append((doc_id, len(data), spans, cleaned_bytes))
    return cleaned


@given(
    st.lists(st.sampled_from(b"\0\0a\xff"), min_size=12, max_size=70).map(bytes),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_suffix_array_and_longest_previous_factors_match_brute_force(data, group_size):
    suffixes = [data[start : start + 12] for start in range(len(data) - 11)]
    order, lcp = suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), 12
    )
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected = [
        max(
            (
                len(commonprefix([suffixes[start], other]))
                for other in suffixes[: start // group_size * group_size]
            ),
            default=0,
        )
        for start in order
    ]
    assert longest_previous_factors(order // group_size, lcp).tolist() == expected


def test_edge_case_documents_and_span_boundaries(strained):
    passage = random_text(1, 30).replace("é", "e")
    rows = [
        *EDGE_CASE_ROWS,
        (10, passage + passage),
        (11, f"<{passage[:49]}>"),
        (12, passage[:50]),
        (13, passage[100:150] + passage[10:60]),
        (14, passage[:25]),
        (15, passage[25:50]),
        (16, f"è{LONG_TEXT[-3000:]}"),
        (17, "è" * 40),
        (18, "é" + "è" * 25 + "é"),
    ]
    cleaned = remove_repeated_spans(
        documents(strained, rows, "receiver", "kept", "spans")
    )
    assert collect_sorted_rows(cleaned) == clean_by_brute_force(rows)


@pytest.mark.parametrize(("window", "block_bytes"), [(50, 4000), (9, 1 << 20)])
def test_frequent_phrases_periodic_texts_and_many_duplicates(
    strained, window, block_bytes
):
    rng = random.Random(2)
    phrases = [
        random_text(2, 3),
        random_text(3, 4),
        random_text(4, 20),
        "ab" * 90,
        "=" * 70,
    ]
    rows = [
        (
            n * 7919 % 1000,
            "".join(rng.choice([*phrases, random_text(n, 2)]) for _ in range(4)),
        )
        for n in range(300)
    ]
    rows += [
        (-1, "=" * 70_000),
        (2000, "=" * 70_000),
        *((n, random_text(5, 40)) for n in range(1000, 1150)),
    ]
    cleaned = remove_repeated_spans(documents(strained, rows), window, block_bytes)
    assert collect_sorted_rows(cleaned) == clean_by_brute_force(rows, window)


def test_result_is_correct_after_losing_all_shuffle_files(strained):
    rows = [
        (doc_id, f"{random_text(doc_id % 7, 12)} {random_text(doc_id, 12)}")
        for doc_id in range(100)
    ]
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    rdd = remove_repeated_spans(documents(strained, rows), block_bytes=4000).rdd
    cleaned = []
    for partition_ids in ([0], [1, 2]):
        cleaned += strained.sparkContext.runJob(rdd, list, partition_ids)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(cleaned) == clean_by_brute_force(rows)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, random_text(1, 30))]],
    ids=["none", "empty", "single"],
)
def test_no_repeated_spans(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows))
    ) == clean_by_brute_force(rows)


def test_report_matches_brute_force_and_shuffles_texts_once(spark):
    source = shared_tables_path("sf0.01")
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in clean_by_brute_force(
            read_shared_rows(source, "documents", "doc_id", "text")
        )
    ]
    report = repeated_passages(spark, source)
    assert collect_sorted_rows(report) == expected
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
