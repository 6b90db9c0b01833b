"""Tests for Simple-8b encoding and token file round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.queries import stored_token_ids
from sunledger.llm.simple8b import BITS, BLOCK_IDS, COUNTS, EncodedIds, pack, unpack
from sunledger.llm.token_files import TokenFile, read_token_files, write_token_files
from sunledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_shared_rows,
    reference_token_ids,
    random_text,
    standing,
)
from tests.support import shared_tables_path, collect_sorted_rows

VOCABULARY = "word_bpe_49k.json"


def reference_pack(values):
    words = []
    while values:
        layouts = enumerate(zip(COUNTS.tolist(), BITS, strict=True))
        candidates = (
            (index, *layout) for index, layout in layouts if layout[0] <= len(values)
        )
        selector, count, bits = next(
            layout for layout in candidates if max(values[: layout[1]]) < 1 << layout[2]
        )
        words.append(
            selector << 60
            | sum(value << slot * bits for slot, value in enumerate(values[:count]))
        )
        values = values[count:]
    return words


@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12))
@settings(deadline=None)
def test_pack_matches_greedy_reference(runs):
    rng = np.random.default_rng(0)
    values = [
        value
        for bits, count in runs
        for value in rng.integers(1 << bits, size=count).tolist()
    ]
    blocks = [
        reference_pack(values[start : start + BLOCK_IDS])
        for start in range(0, len(values), BLOCK_IDS)
    ]
    words, counts = pack(np.array(values, np.uint32))
    assert (words.tolist(), counts.tolist()) == (
        [word for block in blocks for word in block],
        list(map(len, blocks)),
    )
    assert unpack(words).tolist() == values


def test_range_decode_restores_escaped_ids():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.2, 5 * BLOCK_IDS), 2**32 - 1).astype(
        np.uint32
    ) - rng.integers(2, dtype=np.uint32)
    encoded = EncodedIds.of(ids)
    assert 0 < len(encoded.escapes) < len(ids) / 3
    assert encoded.words.nbytes < ids.nbytes / 3
    for start, stop in [
        (0, len(ids)),
        (0, 0),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (3 * BLOCK_IDS, 4 * BLOCK_IDS + 5),
    ]:
        assert encoded.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_rejects_corrupt_file():
    serialized = TokenFile(
        np.array([5]), np.array([0, 3]), EncodedIds.of(np.array([9, 9, 1], np.uint32))
    ).to_bytes()
    assert TokenFile.from_bytes(serialized).ids.decode(0, 3).tolist() == [9, 9, 1]
    # These bytes are corrupted on purpose.
    for corrupted in (
        serialized[:-1],
        serialized[:-1] + b"\xff",
        b"S8B1",
        b"x" + serialized,
    ):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_bytes(corrupted)


def test_edge_case_documents_round_trip_in_order_across_files(strained, tmp_path):
    rows = EDGE_CASE_ROWS + [(i * 37 % 101 + 10, random_text(i, i)) for i in range(101)]
    output_dir = str(tmp_path / "token files")
    documents_df = documents(strained, rows, "start", "ids", "file")
    write_token_files(
        documents_df,
        output_dir,
        resolve_vocabulary_path(VOCABULARY),
        end_id=1,
        file_ids=2000,
    )
    ids_by_doc = reference_token_ids(VOCABULARY, standing(rows), 1)
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(read_token_files(strained, output_dir)) == expected

    files = [
        TokenFile.from_bytes(path.read_bytes())
        for path in sorted(tmp_path.glob("*/*.s8b"))
    ]
    assert len(files) > 5
    assert [doc_id for file in files for doc_id in file.doc_ids] == list(ids_by_doc)
    with pytest.raises(FileExistsError):
        write_token_files(
            documents_df, output_dir, resolve_vocabulary_path(VOCABULARY), end_id=1
        )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(VOCABULARY),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_token_ids_match_reference_on_shared_table(spark):
    source = shared_tables_path("sf0.001")
    ids_by_doc = reference_token_ids(
        VOCABULARY, standing(read_shared_rows(source, "documents", "doc_id", "text")), 1
    )
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(stored_token_ids(spark, source)) == expected
