"""Test WARC archive round trips, and the merged capture index against a plain sort."""

import gzip
import hashlib
import heapq
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sunledger.llm.capture_index import index_captures, url_key
from sunledger.llm.loser_tree import merge_runs
from sunledger.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from sunledger.llm.warc import fetch_record, read_archives, write_archives
from tests.llm.support import LONG_TEXT, run_sql, table
from tests.support import assert_tables_equal, shared_tables_path, collect_sorted_rows


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted),
        max_size=11,
    )
)
def test_loser_tree_merge_is_stable(runs):
    assert list(map(repr, merge_runs(runs))) == list(map(repr, heapq.merge(*runs)))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[broken", "http://[broken"),
        ("No URL", "no url"),
        ("", ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(strained, tmp_path):
    # This synthetic payload and one of the URLs deliberately mimic WARC headers.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large, small = "é" * 500, "x" * 999
    htmls = {
        1: None,
        2: "",
        3: large,
        4: large,
        5: large,
        6: small,
        7: small,
        -8: LONG_TEXT,
        9: warc_like_payload,
    }
    urls = {1: None, 2: "http://example.com/ü ber\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, "http://example.com/"), html)
        for page_id, html in htmls.items()
    ]
    pages_df = pages(
        strained,
        [
            *rows,
            rows[3],
            (9, "http://example.com/", ""),
            (None, "http://example.com/", "no id"),
        ],
    )
    conflicting_columns = dict.fromkeys(
        ["payload", "original", "fetched_at"], F.array()
    )
    write_archives(
        pages_df.withColumns(conflicting_columns), str(tmp_path), file_bytes=600
    )

    expected = []
    for page_id, html in sorted(htmls.items()):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 5, None) if page_id in (3, 4) else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    captures = read_archives(strained, str(tmp_path))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(captures, *columns) == expected
    for entry in index_captures(captures).collect():
        assert (
            fetch_record(str(tmp_path / entry.file), entry.offset, entry.length)[
                "page_id"
            ]
            == entry.page_id
        )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.warc.gz")
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(pages(spark, [(1, "http://example.com/", "text")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_hot_url_captures_are_numbered_across_key_ranges(strained):
    urls = [
        "http://www.hot.example/",
        "https://hot.example",
        None,
        *(f"http://s{n}.example/" for n in range(3)),
    ]
    rows = [
        (
            n,
            urls[n % 6],
            datetime(2020, 1, 1) + timedelta(days=n * 7 % 50) if n % 40 else None,
        )
        for n in range(900)
    ]
    rows += rows[:3]
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
    captures = table(strained, [*rows, (None, "x", None)], **column_types)
    index = index_captures(
        captures.withColumn("run", F.lit("clash")), run_length=70, range_length=60
    )
    index = collect_sorted_rows(
        index, "key_range", "position", "page_id", "capture_number"
    )

    capture_counts, expected = Counter(), []
    for key, _, page_id in sorted(
        (url_key(url or ""), ts or datetime.min, page_id) for page_id, url, ts in rows
    ):
        capture_counts[key] += 1
        expected.append((page_id, capture_counts[key]))
    assert [row[2:] for row in index] == expected
    assert max(Counter(row[0] for row in index).values()) < 150


def test_no_pages(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert index_captures(read_archives(spark, str(tmp_path))).isEmpty()


def test_report_matches_reference_sql(spark):
    expected = run_sql(shared_tables_path("sf0.01"), "pages", ARCHIVED_PAGES_SQL)
    assert_tables_equal(
        archived_pages(spark, shared_tables_path("sf0.01"))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )
