"""Tests for incremental table maintenance, covering reruns, late-arriving changes and interruptions."""

from datetime import date

import pytest

from sunledger.columns import QUARANTINE_REASON, READING_COLUMNS
from sunledger.operators import corrections
from sunledger.plans.intake.corrections import merge_reading_changes
from sunledger.plans.statements.upkeep import backfill_statement
from sunledger.sources.published import PublishedTable, TableWithQuarantine
from tests.sample_tables import GOLDEN_TABLES
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    stop_before_publishing,
    write_source,
)

EARLY_CHANGES = [
    (1, "1001", "2023-02-10", "upsert", "50", None, "2023-04-02 00:00:00"),
    (2, "1001", None, "upsert", "60", None, "2023-04-02 00:00:00"),
]
LATE_CHANGES = [
    (3, "1001", "2023-02-01", "upsert", "70", None, "2023-04-01 00:00:00"),
    (4, "1001", "2023-03-01", "delete", None, None, "2026-01-05 00:00:00"),
    (5, "1001", "2023-07-01", "upsert", "?", None, "2026-01-05 00:00:00"),
    (6, "1002", "2023-05-01", "upsert", "80", None, "2026-01-05 00:00:00"),
]


@pytest.fixture(scope="module")
def early(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("early"),
        GOLDEN_TABLES | {"reading_changes": EARLY_CHANGES * 2},
    )


@pytest.fixture(scope="module")
def complete(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("complete"),
        GOLDEN_TABLES | {"reading_changes": EARLY_CHANGES + LATE_CHANGES},
    )


def months_written_since(old_version, new_version):
    return {
        partition_dir.rpartition("=")[2]
        for partition_dir in set(new_version.folders) - set(old_version.folders)
    }


def test_out_of_order_change_does_not_overwrite_newer_change(
    spark, early, complete, tmp_path
):
    merge_reading_changes(spark, early, tmp_path)
    old_version = PublishedTable(spark, tmp_path / "readings").version
    late_source = write_source(tmp_path / "source", {"reading_changes": LATE_CHANGES})
    assert_matches_sql(
        merge_reading_changes(spark, late_source, tmp_path),
        complete,
        "merge_reading_changes",
    )
    new_version = PublishedTable(spark, tmp_path / "readings").version
    assert months_written_since(old_version, new_version) == {
        "2023-02-01",
        "2023-05-01",
        "2023-07-01",
    }

    merge_reading_changes(spark, complete, tmp_path)
    assert PublishedTable(spark, tmp_path / "readings").version == new_version
    change_log = TableWithQuarantine(spark, tmp_path / "changes")
    assert collect_sorted_rows(change_log.accepted(), "change_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        change_log.quarantine(), "change_id", QUARANTINE_REASON
    ) == [(2, "no_month")]


def test_interrupted_merge_preserves_table_and_completes_on_restart(
    spark, early, complete, tmp_path
):
    original_rows = collect_sorted_rows(merge_reading_changes(spark, early, tmp_path))
    with stop_before_publishing("readings"), pytest.raises(Stopped):
        merge_reading_changes(spark, complete, tmp_path)
    assert (
        collect_sorted_rows(
            PublishedTable(spark, tmp_path / "readings").read(),
            *READING_COLUMNS,
            "change_id"
        )
        == original_rows
    )
    assert_matches_sql(
        merge_reading_changes(spark, complete, tmp_path),
        complete,
        "merge_reading_changes",
    )


def test_unchanged_rows_are_kept_on_bitmap_collision(strained, monkeypatch):
    monkeypatch.setattr(corrections, "_BITMAP_WORDS", 1)
    readings_df = strained.range(400).selectExpr(
        "string(nullif(id % 200, 0)) AS instalacao", "DATE'2023-01' AS month_start"
    )
    changed_keys_df = readings_df.where(
        "instalacao IS NULL OR instalacao LIKE '%7'"
    ).distinct()
    expected = [
        row
        for row in collect_sorted_rows(readings_df)
        if row[0] is None or not row[0].endswith("7")
    ]
    assert (
        collect_sorted_rows(corrections.filter_unchanged(changed_keys_df, readings_df))
        == expected
    )


def test_empty_semester_does_not_count_towards_backfill_run_limit(spark, tmp_path):
    readings = [
        ("9999", "2022-12-01", "1", None),
        ("1001", "2022-11-01", "?", None),
        *GOLDEN_TABLES["readings"][1:],
    ]
    source = write_source(tmp_path, GOLDEN_TABLES | {"readings": readings})
    assert collect_sorted_rows(
        backfill_statement(spark, source), "written_by_run", "semestre"
    ) == [
        (1, "Semestre_1_2023"),
        (1, "Semestre_2_2023"),
        (2, "Semestre_1_2024"),
        (2, "Semestre_2_2024"),
    ]
