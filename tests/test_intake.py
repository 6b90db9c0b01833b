"""Tests for ingesting readings from CSV files and over JDBC."""

import os
import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date, datetime

import pytest

from sunledger.columns import PLAN_ID, READING_COLUMNS, GENERATING_UNIT
from sunledger.plans.intake import source_tables
from sunledger.plans.intake.deliveries import ingest_reading_files
from sunledger.plans.intake.source_tables import (
    RowCountMismatch,
    extract_database_readings,
    migrate_source_database,
)
from sunledger.sources.database import DatabaseConfig, build_partition_predicates
from sunledger.sources.deliveries import DELIVERY_CSV_OPTIONS
from sunledger.sources.published import PublishedTable, TableWithQuarantine
from sunledger.sources.schemas import SchemaMismatch
from sunledger.sources.spelling import COLUMN_NAMES, TABLE_NAMES
from sunledger.sources.tables import load_table, load_tables
from tests.sample_tables import EDGE_CASE_KWH, EDGE_CASE_NAMES
from tests.support import collect_sorted_rows, write_source

HEADER = ";".join(READING_COLUMNS)


def write_delivery(folder, filename, *records, line_end="\n"):
    folder.mkdir(exist_ok=True)
    (folder / filename).write_bytes(
        "".join(line + line_end for line in (HEADER, *records)).encode()
    )


def test_ingest_assigns_record_status_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_delivery(
        input_dir,
        "a.csv",
        "1;31/01/2023;1.234,5;10",
        ";01/01/2023;x;",
        '"";01/01/2023;1;',
        "2;;x;",
        "3;01/01/2023;x;",
    )
    first_batch = [
        (None, "2023-01-01", "x", None, "no_installation", None),
        ("", "2023-01-01", "1", None, "no_installation", None),
        ("1", "2023-01-31", "1.234,5", "10", "accepted", 1244),
        ("2", None, "x", None, "no_month", None),
        ("3", "2023-01-01", "x", None, "unreadable", None),
    ]
    assert (
        collect_sorted_rows(ingest_reading_files(spark, input_dir, output_dir))
        == first_batch
    )
    assert (
        collect_sorted_rows(ingest_reading_files(spark, input_dir, output_dir))
        == first_batch
    )

    write_delivery(input_dir, "b.csv", ' 4 ;01/02/2024;"";')
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(input_dir / "b.csv", (old_mtime, old_mtime))
    assert Counter(
        collect_sorted_rows(ingest_reading_files(spark, input_dir, output_dir))
    ) == Counter([*first_batch, (" 4 ", "2024-02-01", "", None, "accepted", 0)])
    assert collect_sorted_rows(
        TableWithQuarantine(spark, output_dir / "readings").accepted(), "ano"
    ) == [(2023,), (2024,)]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # These records are synthetic and deliberately malformed.
    malformed = [
        "1;2023-01-01;5;",
        "2;31/02/2023;5;",
        "3;01/01/2023",
        "4;01/01/2023;5;6;7",
    ]
    write_delivery(tmp_path / "inbox", "a.csv", *malformed)
    assert (
        collect_sorted_rows(
            ingest_reading_files(spark, tmp_path / "inbox", tmp_path), "status"
        )
        == [("malformed",)] * 4
    )
    quarantine_df = TableWithQuarantine(spark, tmp_path / "readings").quarantine()
    assert [
        text for (text,) in collect_sorted_rows(quarantine_df, "malformed_record")
    ] == malformed


@pytest.mark.parametrize(
    ("written", "declared"), [("\n", None), ("\n", "\n"), ("\r\n", "\r\n")]
)
def test_preserves_embedded_newlines_with_lf_and_crlf_line_endings(
    spark, tmp_path, written, declared
):
    records = ["1;01/01/2023;5;", '2;01/01/2023;"a\r\nb";"c\nd"', "3;01/01/2023;5;6"]
    write_delivery(tmp_path / "inbox", "a.csv", *records, line_end=written)
    assert collect_sorted_rows(
        ingest_reading_files(spark, tmp_path / "inbox", line_end=declared),
        *READING_COLUMNS,
    ) == [
        ("1", "2023-01-01", "5", None),
        ("2", "2023-01-01", "a\r\nb", "c\nd"),
        ("3", "2023-01-01", "5", "6"),
    ]


def test_ingests_directory_with_mixed_line_endings(spark, tmp_path):
    for filename, line_end in {"unix.csv": "\n", "windows.csv": "\r\n"}.items():
        write_delivery(
            tmp_path / "inbox",
            filename,
            f'1;01/01/2023;"a{line_end}b";',
            line_end=line_end,
        )
    assert (
        collect_sorted_rows(
            ingest_reading_files(spark, tmp_path / "inbox"), *READING_COLUMNS
        )
        == [("1", "2023-01-01", "a\nb", None)] * 2
    )


@pytest.fixture(scope="module")
def awkward_readings(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_KWH,
        *EDGE_CASE_NAMES,
        "#1",
        '"',
        '""',
        '";"',
        "\\N",
        "\r",
        "\x00",
        "x" * 40_000,
    ]
    rows = [(text, "2023-01-01", text, text) for text in texts] + [
        (None, None, None, None)
    ] * 2
    rows += [("1", f"2024-{month:02d}-15", str(month), None) for month in range(1, 13)]
    return load_table(
        spark,
        "readings",
        write_source(tmp_path_factory.mktemp("awkward"), {"readings": rows}, files=2),
    )


def test_edge_case_strings_round_trip_through_csv(spark, awkward_readings, tmp_path):
    awkward_readings.write.options(**DELIVERY_CSV_OPTIONS).csv(str(tmp_path / "inbox"))
    assert collect_sorted_rows(
        ingest_reading_files(spark, tmp_path / "inbox"), *READING_COLUMNS
    ) == collect_sorted_rows(awkward_readings)


@pytest.fixture(scope="module")
def database(spark, awkward_readings):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    awkward_readings.write.jdbc("jdbc:derby:memory:intake;create=true", "readings")
    return DatabaseConfig("jdbc:derby:memory:intake")


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_jdbc_extract_reads_each_row_once_for_any_partition_count(
    spark, database, awkward_readings, slices
):
    extracted_df = extract_database_readings(
        spark, database, table="readings", slices=slices
    )
    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(awkward_readings)


def test_extract_is_not_published_on_row_count_mismatch(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(source_tables, "count_rows", lambda *_: 1)
    with pytest.raises(RowCountMismatch):
        extract_database_readings(spark, database, tmp_path, table="readings")
    assert not PublishedTable(spark, tmp_path / "readings").exists


@pytest.fixture(scope="module")
def billing_database(spark, database, odd_source):
    """Load the edge-case tables into the database using the billing database's table and column names."""
    for name, df in vars(load_tables(spark, odd_source, *TABLE_NAMES)).items():
        if name == "beneficiaries":
            df = df.withColumnRenamed(
                PLAN_ID, f"tbl_plano_assinatura_beneficiario_{PLAN_ID}"
            )
        (df.drop(GENERATING_UNIT) if name == "plants" else df).write.jdbc(
            database.url, TABLE_NAMES[name]
        )
    return database


@pytest.mark.parametrize(
    ("stored", "fault"),
    [("absent", "absent is missing"), ("mes_ano", "date, not string")],
)
def test_invalid_column_mapping_fails_migration_before_writing(
    spark, billing_database, tmp_path, stored, fault
):
    column_mapping = {**COLUMN_NAMES, "generation": {"fora_ponta_kwh": stored}}
    with pytest.raises(SchemaMismatch, match=f"generation: column .*{fault}"):
        migrate_source_database(
            spark, billing_database, tmp_path, column_names=column_mapping
        )
    assert not list(tmp_path.iterdir())


def test_partition_predicates_split_skewed_date_and_cover_unseen_dates():
    counts_by_date = {date(2024, month, 1): 100 for month in range(1, 13)} | {
        date(2024, 6, 1): 1000,
        None: 500,
    }
    rows = [
        (day and day.isoformat(), str(kwh))
        for day, count in counts_by_date.items()
        for kwh in range(count)
    ]
    rows += [
        ("1999-01-01", None),
        ("2024-06-02", None),
        ("2024-06-01", "x"),
        ("2030-01-01", ""),
    ]
    predicates = [
        predicate.replace("{d ", "").replace("}", "")
        for predicate in build_partition_predicates(counts_by_date, 13, "day", "kwh")
    ]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE readings (day, kwh)")
        connection.executemany("INSERT INTO readings VALUES (?, ?)", rows)
        partitions = [
            connection.execute(f"SELECT * FROM readings WHERE {predicate}").fetchall()
            for predicate in predicates
        ]
    assert Counter(row for partition in partitions for row in partition) == Counter(
        rows
    )
    assert max(map(len, partitions)) <= 210


def test_database_config_repr_hides_credentials():
    # These are dummy credentials.
    assert "hunter" not in repr(
        DatabaseConfig("jdbc:example://host;password=hunter2", {"password": "hunter3"})
    )
