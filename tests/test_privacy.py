"""Tests for data erasure and pseudonymization. All secrets, names and tax IDs are synthetic."""

import hmac
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sunledger.plans.privacy.erasure import (
    ErasureIncomplete,
    erase_departed_subscribers,
)
from sunledger.plans.privacy.pseudonyms import pseudonymize_subscribers
from sunledger.plans.statements.portfolio import monthly_statement
from sunledger.sources.published import PublishedTable
from sunledger.sources.schemas import SCHEMAS
from sunledger.sources.tables import load_tables
from tests.sample_tables import GOLDEN_TABLES
from tests.support import (
    Stopped,
    collect_sorted_rows,
    stop_before_publishing,
    write_source,
    written_plans,
)

SECRET = "made-up secret"
EXPECTED_RECEIPTS = [(3, "2023-01-01", 1, 0, 2, 1, 2), (5, "2023-01-01", 1, 1, 1, 0, 0)]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables where subscribers 3 and 5 left in January 2023 and a correction keeps 4 active until June."""
    extra_rows = {
        "readings": [("1003", None, "1", None), (None, "2020-01-01", "1", None)],
        "beneficiaries": [(6, None, "none", "", None, None)],
        "quota_overrides": [(5, 1)],
        "reading_changes": [
            (1, "1003", "2022-05-01", "invalid", None, None, "2025-01-01 00:00:00"),
            (2, "1004", "2023-06-30", "delete", None, None, "2023-07-01 00:00:00"),
        ],
    }
    tables = GOLDEN_TABLES | {
        name: GOLDEN_TABLES.get(name, []) + rows for name, rows in extra_rows.items()
    }
    return write_source(tmp_path_factory.mktemp("privacy"), tables)


def find_files_containing(folder, text):
    return [
        file
        for file in folder.rglob("part-*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


@pytest.mark.parametrize("stopped_at", ["readings", "beneficiaries"])
def test_interrupted_erasure_resumes_and_purges_data_from_all_files(
    spark, source, tmp_path, stopped_at
):
    def run_erasure():
        return collect_sorted_rows(
            erase_departed_subscribers(spark, source, tmp_path, cutoff=date(2023, 6, 1))
        )

    with stop_before_publishing(stopped_at), pytest.raises(Stopped):
        run_erasure()
    assert run_erasure() == run_erasure() == EXPECTED_RECEIPTS
    assert not [
        text
        for text in ("1003", "1005", "Cliente 3")
        if find_files_containing(tmp_path, text)
    ]

    def read_rows(table_name, *columns):
        return collect_sorted_rows(
            PublishedTable(spark, tmp_path / table_name).read(), *columns
        )

    assert read_rows("beneficiaries", "id_beneficiario") == [(1,), (2,), (4,), (6,)]
    assert read_rows("plant_links") == [(1, 1), (1, 2), (1, 4), (2, 1)]
    assert (
        read_rows("quota_overrides"),
        read_rows("reading_changes", "change_id"),
    ) == ([(1, 1500)], [(2,)])
    assert len(read_rows("readings")) == len(GOLDEN_TABLES["readings"]) - 1
    requests = read_rows("report_requests", "request_id", "installations")
    assert requests == [(1, ["1001", "1001", None]), (2, ["1001"]), (2500, [])]


def test_erasure_with_later_cutoff_reports_all_stale_files(spark, source, tmp_path):
    erase_departed_subscribers(spark, source, tmp_path, cutoff=date(2023, 6, 1))
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_departed_subscribers(spark, source, tmp_path, cutoff=date(2023, 7, 1))
    stale_files = find_files_containing(tmp_path, "1004")
    assert stale_files and all(
        set(map(Path, exc_info.value.folders)) & set(file.parents)
        for file in stale_files
    )
    receipts = collect_sorted_rows(PublishedTable(spark, tmp_path / "receipts").read())
    assert receipts == sorted([*EXPECTED_RECEIPTS, (4, "2023-06-01", 1, 0, 1, 1, 0)])


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9], ids=["short", "long"])
def test_tokens_are_hmacs_and_query_plans_do_not_leak_secret(spark, source, secret):
    def tokenize(message):
        return hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()[:32]

    with written_plans() as plans:
        rows = {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                pseudonymize_subscribers(spark, source, secret=secret)
            )
        }
    assert rows[2] == (
        tokenize("installation:1002"),
        tokenize("tax id:00000000000002"),
        tokenize("name:Cliente 2"),
        6,
        1030,
    )
    assert rows[5][3:] == (1, 0)
    assert rows[6] == (None, None, tokenize("name:"), 0, 0)
    assert plans and not any(secret in plan or "0x" in plan for plan in plans)


def test_pseudonymized_tables_produce_same_statement(spark, odd_source, tmp_path):
    pseudonymize_subscribers(spark, odd_source, tmp_path, secret=SECRET)
    masked_tables = {
        name: PublishedTable(spark, tmp_path / name).read()
        for name in ("beneficiaries", "readings")
    }
    assert all(
        df.dtypes == list(SCHEMAS[name].items()) for name, df in masked_tables.items()
    )
    original_df, masked_df = (
        monthly_statement(spark, tables).drop(
            "instalacao", "cpf_cnpj_beneficiario", "nome_beneficiario"
        )
        for tables in (
            odd_source,
            vars(load_tables(spark, odd_source, *SCHEMAS)) | masked_tables,
        )
    )
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(original_df)
