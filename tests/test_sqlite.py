"""Source tables from a SQLite file. All rows here are made up for the tests."""

import sqlite3
from collections import Counter
from contextlib import closing

import pytest
from pyspark.errors import PythonException

from sunledger.columns import PLAN_ID, READING_INSTALLATION, GENERATING_UNIT
from sunledger.plans.intake import source_tables
from sunledger.plans.intake.source_tables import (
    RowCountMismatch,
    extract_database_readings,
    migrate_source_database,
)
from sunledger.sources.database import count_rows, read_partitioned_table
from sunledger.sources.published import PublishedTable
from sunledger.sources.schemas import SCHEMAS, SchemaMismatch, to_ddl
from sunledger.sources.spelling import COLUMN_NAMES, TABLE_NAMES
from sunledger.sources.sqlite import SQLiteDatabase
from tests.sample_tables import EDGE_CASE_KWH, EDGE_CASE_NAMES
from tests.support import collect_sorted_rows

READINGS_DDL = f"{READING_INSTALLATION} VARCHAR(20), MES_ANO DATE, fora_ponta_kwh TEXT, ponta_kwh TEXT"


def write_sqlite_table(folder, table, columns_ddl, rows):
    path = folder / "billing #1?.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl})")
        for row in rows:
            connection.execute(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", row
            )
    return SQLiteDatabase(path)


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_extracts_each_row_once_for_any_partition_count(spark, tmp_path, slices):
    edge_case_values = [
        *EDGE_CASE_KWH,
        *EDGE_CASE_NAMES,
        "",
        " 007 ",
        "1e3",
        "\r",
        "a\x00b",
        "x" * 40_000,
    ]
    rows = [(value, "2023-01-01", value, value) for value in edge_case_values] + [
        (None, None, None, None)
    ] * 2
    rows += [("1", day, "5", None) for day in ("1582-10-10", "9999-12-31")]
    database = write_sqlite_table(tmp_path, "readings", READINGS_DDL, rows)
    extracted_df = extract_database_readings(
        spark, database, table="readings", slices=slices
    )
    assert Counter(collect_sorted_rows(extracted_df)) == Counter(rows)


def test_partitions_are_balanced_when_all_rows_are_identical(spark, tmp_path):
    database = write_sqlite_table(
        tmp_path, "readings", READINGS_DDL, [("1", None, "5", None)] * 48_000
    )
    df = read_partitioned_table(spark, database, "readings", "readings", 4)
    assert (
        collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS part").groupBy("part").count(),
            "count",
        )
        == [(12_000,)] * 4
    )


def test_extract_handles_rowid_gaps_and_ignores_extra_columns(spark, tmp_path):
    row_ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    rows = [(str(row_id), None, None, None, row_id, "no date") for row_id in row_ids]
    database = write_sqlite_table(
        tmp_path,
        "readings",
        f"{READINGS_DDL}, id INTEGER PRIMARY KEY, checked DATE",
        rows,
    )
    extracted_df = extract_database_readings(
        spark, database, table="readings", slices=3
    )
    assert Counter(collect_sorted_rows(extracted_df)) == Counter(
        row[:4] for row in rows
    )


@pytest.mark.parametrize(
    ("declared", "value"),
    [
        ("INT", 1.5),
        ("INT", 2**31),
        ("DECIMAL(5,2)", 0.125),
        ("DATE", "x"),
        ("TIMESTAMP", 1),
    ],
)
def test_read_fails_on_value_incompatible_with_declared_type(
    spark, tmp_path, declared, value
):
    database = write_sqlite_table(tmp_path, "loose", f"value {declared}", [(value,)])
    with pytest.raises(PythonException, match="pyarrow.lib.Arrow"):
        database.read(spark, "loose", ["value"], 1).collect()


@pytest.mark.parametrize(
    ("table", "fault"),
    [("absent", "absent is missing"), ("recent", "recent is a view")],
)
def test_extract_rejects_missing_tables_and_views(spark, tmp_path, table, fault):
    database = write_sqlite_table(tmp_path, "readings", READINGS_DDL, [])
    with closing(sqlite3.connect(database.path)) as connection:
        connection.execute("CREATE VIEW recent AS SELECT * FROM readings")
    with pytest.raises(SchemaMismatch, match=fault):
        extract_database_readings(spark, database, table=table)


def test_extract_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    def insert_row():
        return write_sqlite_table(
            tmp_path, "readings", READINGS_DDL, [("1", "2023-01-01", "5", None)]
        )

    monkeypatch.setattr(
        source_tables,
        "count_rows",
        lambda spark, _, table: count_rows(spark, insert_row(), table),
    )
    with pytest.raises(
        RowCountMismatch, match="copied 1 rows of readings, which has 2"
    ):
        extract_database_readings(spark, insert_row(), tmp_path, table="readings")
    assert not PublishedTable(spark, tmp_path / "readings").exists


def make_billing_database(folder, rows_by_table):
    """Create the nine source tables using the billing database's table and column names."""
    for name, table in TABLE_NAMES.items():
        columns_ddl = (
            to_ddl(SCHEMAS[name])
            .replace(" string", " TEXT")
            .replace(" timestamp_ntz", " TIMESTAMP")
        )
        if name == "beneficiaries":
            columns_ddl = columns_ddl.replace(
                PLAN_ID, f"tbl_plano_assinatura_beneficiario_{PLAN_ID}"
            )
        if name == "plants":
            columns_ddl = columns_ddl.replace(f", {GENERATING_UNIT} TEXT", "")
        database = write_sqlite_table(
            folder, table, columns_ddl, rows_by_table.get(name, [])
        )
    return database


def test_migration_preserves_values(strained, tmp_path):
    history = [
        # This timestamp falls in a DST gap in the session time zone.
        (
            "1",
            "2147483647",
            "9999999999999.99",
            "-999.99",
            "2023-09-03 00:30:00.000001",
        ),
        ("9223372036854775807", "0", "0.07", "10.00", "9999-12-31 23:59:59.999999"),
        *[(None,) * 5] * 2,
    ]
    rows_by_table = {
        "plan_history": history,
        "beneficiaries": [("1", "", None, " João ", "7", None)],
        "tariffs": [("1", "2023", "2", "0.0001")],
        "plants": [("1", "Sol", "1")],
    }
    migrate_source_database(
        strained,
        make_billing_database(tmp_path, rows_by_table),
        tmp_path / "output",
        slices=3,
    )
    expected = {**rows_by_table, "plants": [("1", "Sol", "1", None)]}
    for name in TABLE_NAMES:
        migrated_df = PublishedTable(strained, tmp_path / "output" / name).read()
        assert migrated_df.dtypes == list(SCHEMAS[name].items())
        strings_df = migrated_df.select(
            *(migrated_df[column].cast("string") for column in migrated_df.columns)
        )
        assert Counter(collect_sorted_rows(strings_df)) == Counter(
            expected.get(name, [])
        )


@pytest.mark.parametrize(
    ("stored", "fault"),
    [("absent", "absent is missing"), ("mes_ano", "date, not string")],
)
def test_invalid_column_mapping_fails_migration_before_writing(
    spark, tmp_path, stored, fault
):
    column_mapping = {**COLUMN_NAMES, "generation": {"fora_ponta_kwh": stored}}
    with pytest.raises(SchemaMismatch, match=f"generation: column .*{fault}"):
        migrate_source_database(
            spark,
            make_billing_database(tmp_path, {}),
            tmp_path / "output",
            column_names=column_mapping,
        )
    assert not (tmp_path / "output").exists()
