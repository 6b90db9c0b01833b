"""Test greedy string tiling and benchmark leak detection against brute-force tiling."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.decontamination import find_leaks
from sunledger.llm.queries import benchmark_leaks
from sunledger.llm.tiling import greedy_tiles
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    random_text,
    table,
)
from tests.support import shared_tables_path, collect_sorted_rows


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tiles_by_brute_force(pattern, text, min_length):
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []
    while True:
        best = (0, 0, min_length - 1)
        for pattern_start, text_start in (
            (i, j)
            for i, token in enumerate(pattern)
            for j, other in enumerate(text)
            if token == other
        ):
            length = next(
                n
                for n in range(len(pattern))
                if pattern[pattern_start + n] != text[text_start + n]
            )
            if length > best[2]:
                best = (pattern_start, text_start, length)
        pattern_start, text_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        pattern[pattern_start : pattern_start + length] = pattern[-1:] * length
        text[text_start : text_start + length] = text[-1:] * length


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == tiles_by_brute_force(pattern, text, min_length)


def test_hash_collision_does_not_produce_tile():
    # A Thue-Morse sequence and its complement collide under every polynomial hash modulo 2**64.
    pattern = np.array([position.bit_count() % 2 for position in range(2048)])
    assert greedy_tiles(pattern, 1 - pattern, 2048) == []


def test_leaks_match_all_pairs_tiling(strained):
    rng = random.Random(5)
    template = "Which of the following statements is true"
    items = {
        item_id: f"{template}: {random_text(item_id, 3 + 2 * item_id)}?"
        for item_id in range(20)
    }
    texts = {0: template}
    for doc_id in range(1, 60):
        words = rng.choice(items).split()
        step = rng.randrange(3, 12)
        passages = [
            " ".join(words[start : start + step])
            for start in range(0, len(words), step)
        ]
        passages = rng.sample(passages, rng.randint(len(passages) // 2, len(passages)))
        texts[doc_id] = f" {random_text(100 + doc_id, doc_id % 3)}. ".join(
            passages
        ).upper()

    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            words = re.findall(r"\w+", item.lower())
            tiles = tiles_by_brute_force(words, re.findall(r"\w+", text.lower()), 5)
            if (coverage := sum(length for *_, length in tiles) / len(words)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    assert sum(len(tiles) > 1 for *_, tiles in expected) > 10
    docs = documents(strained, list(texts.items()))
    assert (
        collect_sorted_rows(find_leaks(docs, benchmark(strained, list(items.items()))))
        == expected
    )


def test_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (None, suffix),
        (2, random_text(901, 20)),
        (1, random_text(901, 20)),
        (1, random_text(902, 20)),
    ]
    items += [(3, None), (4, ""), (5, "x")]
    leaks = find_leaks(
        documents(spark, EDGE_CASE_ROWS, "item_id", "seeds", "coverage"),
        benchmark(spark, items),
    )
    assert collect_sorted_rows(leaks) == [
        (4, None, 1.0, [(0, 59_970, 30)]),
        *((doc_id, 1, 1.0, [(0, 0, 20)]) for doc_id in (5, 6, 7)),
    ]


def test_empty_tables(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, random_text(1, 9))])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, random_text(1, 9))]), benchmark(spark, [])
    ).isEmpty()


def test_report_flags_documents_containing_benchmark_items(spark):
    source = shared_tables_path("sf0.01")
    items = [text for (text,) in read_shared_rows(source, "benchmark", "text")]
    docs = sorted(read_shared_rows(source, "documents", "doc_id", "text"))
    full_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    partial_match_ids = {
        doc_id
        for doc_id, text in docs
        if any(item[:40] in text or item[-40:] in text for item in items)
    }
    report = collect_sorted_rows(
        benchmark_leaks(spark, source), "doc_id", "contaminated"
    )
    assert len(report) == len(docs)
    assert (
        set()
        < full_match_ids
        <= {doc_id for doc_id, contaminated in report if contaminated}
        <= partial_match_ids
    )
