"""Tests for streaming jobs, covering restarts, batch replays and late-arriving data."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from sunledger.catalog import jobs
from sunledger.columns import QUARANTINE_REASON
from sunledger.operators.scope import BUCKETS, build_bucket_lookup
from sunledger.sources.published import PublishedTable, TableWithQuarantine
from sunledger.streaming.corrections import stream_reading_changes
from sunledger.streaming.energy import stream_shortfall_alerts
from sunledger.streaming.plan_saves import stream_plan_edit_sessions
from sunledger.streaming.runner import Feed
from sunledger.streaming.statements import stream_statement
from sunledger.streaming.tables import DELETED_COLUMN, UpsertTable, RunningTotalsTable
from tests.sample_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    stop_before_publishing,
    write_rows,
    write_source,
)

STREAM_JOBS = [name for name in jobs() if name.startswith("stream_")]
STREAMED_TABLES = (
    "readings",
    "generation",
    "plan_history",
    "reading_changes",
    "report_requests",
)


def run_with_a_stop(spark, job, source, folder):
    """Process half the rows, simulate a crash between batch write and checkpoint commit, then resume with the rest."""
    feed = Feed(folder / "feed")
    output_dir = folder / "output"
    for split_index in (0, 1):
        for name in STREAMED_TABLES:
            write_rows(
                folder / "feed" / name / f"{split_index}.parquet",
                name,
                make_edge_case_tables()[name][split_index::2],
            )
        for commit_file in output_dir.glob("checkpoints/*/commits/*"):
            commit_file.unlink()
        result_df = jobs()[job](spark, source, output_dir, feed=feed)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def resumed(spark, odd_source, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        job_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAM_JOBS}
        return {
            job: pool.submit(run_with_a_stop, spark, job, odd_source, job_dirs[job])
            for job in STREAM_JOBS
        }


def test_stream_replays_history_then_processes_new_rows(spark, odd_source, tmp_path):
    plan_history = make_edge_case_tables()["plan_history"]
    source = write_source(tmp_path / "source", {"plan_history": plan_history[:100]})
    feed = Feed(tmp_path / "feed", replay_batches=2)
    for name, new_rows in {
        "first": plan_history[100:150],
        "second": plan_history[150:],
    }.items():
        write_rows(
            tmp_path / "feed" / "plan_history" / f"{name}.parquet",
            "plan_history",
            new_rows,
        )
        sessions_df = stream_plan_edit_sessions(
            spark, source, tmp_path / "output", feed=feed
        )
    assert_matches_sql(sessions_df, odd_source, "stream_plan_edit_sessions")


def test_long_running_stream_ingests_new_files_and_propagates_failure(
    spark, empty_source, tmp_path
):
    plan_edit = (1, 100, "1.00", None, "2024-01-01 10:00:00")
    write_rows(tmp_path / "plan_history" / "first.parquet", "plan_history", [plan_edit])
    write_rows(tmp_path / "later.parquet", "plan_history", [plan_edit])
    feed = Feed(tmp_path, every="100 milliseconds")
    output_dir = tmp_path / "output"
    with stop_before_publishing("sessions", after=1), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_plan_edit_sessions, spark, empty_source, output_dir, feed=feed
        )
        while (
            not future.done()
            and not PublishedTable(spark, output_dir / "sessions").exists
        ):
            time.sleep(0.2)
        (tmp_path / "later.parquet").rename(tmp_path / "plan_history" / "later.parquet")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            future.result()


def test_late_plan_edit_merges_two_sessions(spark, empty_source, tmp_path):
    def ingest_and_collect_sessions(*edit_times):
        plan_edits = [
            (1, 100, f"{edit_time[:2]}.00", None, f"2024-01-01 {edit_time}")
            for edit_time in edit_times
        ]
        write_rows(
            tmp_path / "plan_history" / f"{edit_times[0].replace(':', '')}.parquet",
            "plan_history",
            plan_edits,
        )
        sessions_df = stream_plan_edit_sessions(
            spark, empty_source, tmp_path / "output", feed=Feed(tmp_path)
        )
        return [
            (start[11:], end[11:], count)
            for _, start, end, count, _, _ in collect_sorted_rows(sessions_df)
        ]

    assert ingest_and_collect_sessions("10:00:00", "11:00:00", "11:30:00.000001") == [
        ("10:00:00", "10:00:00", 1),
        ("11:00:00", "11:00:00", 1),
        ("11:30:00.000001", "11:30:00.000001", 1),
    ]
    assert ingest_and_collect_sessions("10:30:00", "09:45:00") == [
        ("09:45:00", "11:00:00", 4),
        ("11:30:00.000001", "11:30:00.000001", 1),
    ]


def test_late_readings_trigger_and_retract_alert_across_failure(
    spark, golden_source, tmp_path
):
    def write_readings(name, *months, kwh):
        readings = [("1001", f"2025-{month:02d}-01", kwh, None) for month in months]
        write_rows(tmp_path / "readings" / f"{name}.parquet", "readings", readings)

    def run_and_collect_alerts():
        return collect_sorted_rows(
            stream_shortfall_alerts(
                spark, golden_source, tmp_path / "output", feed=Feed(tmp_path)
            )
        )

    write_readings("with a gap", 1, 3, kwh="400")
    assert run_and_collect_alerts() == []
    write_readings("the gap", 2, kwh="400")
    with stop_before_publishing("alerts"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_and_collect_alerts()
    assert run_and_collect_alerts() == [(1, "2025-01-01", "2025-03-01", 3, 1800)]
    write_readings("a second reading", 2, kwh="600")
    assert run_and_collect_alerts() == []


def test_invalid_readings_are_quarantined_without_failing_stream(
    spark, golden_source, tmp_path
):
    stream_statement(spark, golden_source, tmp_path, feed=Feed(replay_batches=2))
    assert collect_sorted_rows(
        TableWithQuarantine(spark, tmp_path / "statement").quarantine(),
        "instalacao",
        QUARANTINE_REASON,
    ) == [
        ("1002", "unreadable"),
        ("1002", "zero_quota"),
        ("1005", "unreadable"),
    ]


def test_redelivered_invalid_change_is_quarantined_once(spark, empty_source, tmp_path):
    invalid_change = (
        1,
        "1001",
        "2024-01-01",
        "UPSERT",
        "5",
        None,
        "2024-02-01 00:00:00",
    )
    for name in "ab":
        write_rows(
            tmp_path / "reading_changes" / f"{name}.parquet",
            "reading_changes",
            [invalid_change] * 2,
        )
    feed = Feed(tmp_path, files_per_batch=1)
    assert stream_reading_changes(
        spark, empty_source, tmp_path / "output", feed=feed
    ).isEmpty()
    quarantine_df = UpsertTable(
        spark, tmp_path / "output" / "quarantine", ["change_id"]
    ).read()
    assert collect_sorted_rows(quarantine_df, "change_id", QUARANTINE_REASON) == [
        (1, "unknown_type")
    ]


def test_compaction_keeps_latest_rows_and_purges_deleted_keys(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["key"], compact_after=2)
    batches = ["(1, 'a', false), (2, 'a', false)", "(1, 'b', true), (3, 'b', false)"]
    batches += ["(2, 'c', false)", "(1, 'd', false)"]
    for batch_id, values_sql in enumerate(batches):
        table.upsert(
            spark.sql(f"VALUES {values_sql} AS batch(key, value, {DELETED_COLUMN})"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "c"), (3, "b")]
    assert len(table.read(spark.sql("SELECT 1 AS key")).inputFiles()) <= 2
    assert ("a",) not in collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).where("key = 1"), "value"
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = RunningTotalsTable(spark, tmp_path, ["id"], compact_after=2)
    single_key_df = spark.range(7, 8)
    table.add(spark.range(500).selectExpr("id", "1L AS kwh"), 0)
    initial_files = set(table.read().inputFiles())
    assert (
        len(table.read(single_key_df).inputFiles()) == 1 < len(initial_files) == BUCKETS
    )
    for batch_id in (1, 2, 3):
        table.add(single_key_df.selectExpr("id", "1L AS kwh"), batch_id)
    assert len(initial_files - set(table.read().inputFiles())) == 1
    assert (collect_sorted_rows(table.read(single_key_df)), table.read().count()) == (
        [(7, 4)],
        500,
    )


def test_bucket_lookup_prunes_partitions_by_key(strained):
    lookup_df = build_bucket_lookup(strained.range(500), "id")(strained.range(7, 8))
    assert (7,) in collect_sorted_rows(lookup_df) and lookup_df.count() < 40
    assert re.search(r"PartitionFilters: \[[^]]*bucket", get_physical_plan(lookup_df))


def test_running_totals_count_each_batch_once(spark, tmp_path):
    table = RunningTotalsTable(spark, tmp_path, ["key"], compact_after=2)
    for batch_id in (0, 1, 1, 2, 3, 2):
        table.add(
            spark.sql("SELECT 1 AS key, 5L AS filled, bigint(NULL) AS never_filled"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(1, 20, None)]
