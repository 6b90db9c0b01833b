"""Tests for schema validation, published tables and the shared staging directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from sunledger.columns import FEE, KWH, NOMINAL_DISCOUNT, PLAN_ID
from sunledger.plans.intake.source_tables import load_source_tables
from sunledger.session import build_stream_session
from sunledger.sources.folders import Folder
from sunledger.sources.published import PublishedTable
from sunledger.sources.schemas import SCHEMAS, SchemaMismatch
from sunledger.sources.tables import load_table
from sunledger.sources.workspace import get_shared_folder, stage, temporary_stages
from tests.sample_tables import GOLDEN_TABLES
from tests.support import Stopped, collect_sorted_rows


def test_load_table_ignores_column_case_and_order_and_widens_types(spark):
    spark.sql(
        f"SELECT 'x' AS extra, 1.5 AS {FEE.upper()}, 7S AS {KWH.lower()}, 3 AS {PLAN_ID}, 9Y AS {NOMINAL_DISCOUNT}"
    ).createOrReplaceTempView("catalog_plans")
    plans_df = load_table(spark, "plans", {"plans": "catalog_plans"})
    assert plans_df.dtypes == list(SCHEMAS["plans"].items())
    assert collect_sorted_rows(plans_df) == [(3, 7, "1.50", "9.00")]


def test_schema_mismatch_reports_all_errors(spark):
    plans_df = spark.sql(
        f"SELECT 1L AS {KWH}, 1.005 AS {FEE}, 1D AS {NOMINAL_DISCOUNT}"
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        load_table(spark, "plans", {"plans": plans_df})
    assert str(exc_info.value) == (
        f"table plans: column {PLAN_ID} is missing; column {KWH} is bigint, not int; "
        f"column {FEE} is decimal(4,3), not decimal(15,2); column {NOMINAL_DISCOUNT} is double, not decimal(5,2)"
    )


def test_nothing_is_written_if_any_table_fails_schema_validation(
    spark, golden_source, tmp_path
):
    source = {
        name: load_table(spark, name, golden_source) for name in ("plans", "partners")
    }
    source["partners"] = source["partners"].drop("nome")
    with pytest.raises(SchemaMismatch, match="partners: column nome is missing"):
        load_source_tables(spark, source, tmp_path, names=list(source))
    assert not list(tmp_path.iterdir())


def test_reload_overwrites_existing_tables(spark, golden_source, odd_source, tmp_path):
    load_source_tables(spark, odd_source, tmp_path, names=["partners"])
    counts_df = load_source_tables(spark, golden_source, tmp_path, names=["partners"])
    assert collect_sorted_rows(counts_df) == [
        ("partners", "id_parceiros", 2, 0),
        ("partners", "nome", 2, 0),
    ]
    assert (
        collect_sorted_rows(PublishedTable(spark, tmp_path / "partners").read())
        == GOLDEN_TABLES["partners"]
    )


def test_readers_see_only_published_data(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), loaded="first")

    draft = table.draft(spark.range(5, 6))
    assert collect_sorted_rows(PublishedTable(spark, tmp_path).read()) == [(0,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id") == [(0,), (1,)]
    table.publish(draft)
    reopened = PublishedTable(spark, tmp_path)
    assert (collect_sorted_rows(reopened.read()), reopened.version.note) == (
        [(5,)],
        {"loaded": "first"},
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id") == [(5,)]
    (stale_folder,) = reopened.unused_folders()
    assert collect_sorted_rows(spark.read.parquet(stale_folder), "id") == [(0,), (1,)]


def test_opening_table_completes_interrupted_publish(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(1))
    with patch.object(Folder, "move", side_effect=Stopped), pytest.raises(Stopped):
        table.replace(spark.range(5, 6))
    assert (
        collect_sorted_rows(PublishedTable(spark, tmp_path).read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id")
        == [(5,)]
    )


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sunledger.sources.published._MERGED_AT_ONCE", 2)
    table = PublishedTable(spark, tmp_path, ["part"])
    write_counts = []
    for batch_id in range(6):
        table.append_batch(
            spark.range(batch_id).selectExpr("id % 2 AS part", "id"), batch_id
        )
        write_counts.append(len(table.version.writes))
    assert write_counts == [0, 1, 1, 2, 1, 2]
    expected = sorted(
        (row_id % 2, row_id) for batch_id in range(6) for row_id in range(batch_id)
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "part", "id")
        == expected
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('made-up failure'), id) AS id"
            )
        )
    assert collect_sorted_rows(PublishedTable(spark, tmp_path).read()) == [(0,)]


def test_replace_partitions_can_clear_partition_and_preserves_others(spark, tmp_path):
    table = PublishedTable(spark, tmp_path / "a table", ["part"])
    table.replace(spark.range(3).selectExpr("id AS part", "'old' AS text"))
    table.replace_partitions(
        table.version.partitions("part", [0, 1]),
        spark.sql("SELECT 1L AS part, 'new' AS text"),
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path), "part", "text")
        == [(1, "new"), (2, "old")]
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = PublishedTable(spark, tmp_path)
    second_writer = PublishedTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert PublishedTable(spark, tmp_path).read().count() == 1


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_temporary_stages_cleans_up_only_data_staged_in_context(spark):
    before_df = stage(spark.range(1))
    with temporary_stages():
        inside_df = stage(before_df)
    after_df = stage(before_df)
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, inside_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_stream_session_inherits_parent_config_without_modifying_it(strained):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    parent_conf = strained.conf.getAll
    stream_session = build_stream_session(strained)
    assert "RocksDB" in stream_session.conf.get(provider_key)
    assert parent_conf.items() <= stream_session.conf.getAll.items()
    assert strained.conf.getAll == parent_conf


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_fake_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
