"""Tests for JSON report content, storage layout and parsing back into rows."""

import gzip
import json
from decimal import Decimal
from pathlib import Path

import pytest

from sunledger.columns import (
    CURRENT_DETAIL_COLUMNS,
    DETAIL_FIELDS,
    DETAIL_SECTION,
    GENERATION_SECTION,
    TARIFF,
    GENERATING_UNIT,
)
from sunledger.crosscheck import crosscheck_sql
from sunledger.operators.reports import REPORT_TABLES
from sunledger.plans.intake.deliveries import read_report_documents
from sunledger.plans.reports.documents import (
    export_plant_reports,
    plant_report,
    requested_reports,
)
from sunledger.plans.reports.exports import statement_json_lines
from sunledger.sources.documents import (
    NUM_BUCKETS,
    PLANT_HEADER,
    REQUEST_HEADER,
    DocumentTable,
)
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import load_tables
from tests.support import (
    Stopped,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stop_before_publishing,
    written_plans,
)


def read_stored_lines(spark, folder: Path) -> list[str]:
    """Read a folder with Spark's plain text reader, as an external consumer would."""
    return [row.value for row in spark.read.text(str(folder)).collect()]


def read_gzip_lines(folder: Path) -> list[bytes]:
    """Return the lines of all data files under a folder. Every file must be gzip-compressed."""
    return [
        line
        for path in folder.rglob("part-*")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def test_report_contains_both_sections_and_rerun_overwrites_it(
    spark, golden_source, tmp_path
):
    scope = {"installations": ["1002"], "min_year": 2024, "generating_unit": "9001"}
    (row,) = plant_report(
        spark, golden_source, tmp_path, plant_name="PLANT_A", **scope
    ).collect()
    complete, with_nulls = json.loads(row.report_json, parse_float=Decimal)[
        DETAIL_SECTION
    ]
    assert list(complete) == list(DETAIL_FIELDS)
    assert (complete["parceiro"], complete["mes_ano"], complete[TARIFF]) == (
        "Parceiro Ç",
        "2024-01-01",
        0,
    )
    assert TARIFF not in with_nulls
    assert row[1:] == (2, 2, 295)

    (row,) = plant_report(
        spark, golden_source, tmp_path, plant_name="plant_a", **scope
    ).collect()
    assert read_stored_lines(spark, tmp_path / "report") == [row.report_json]
    assert row.report_json == (
        '{"geral_usina":['
        '{"numero_instalacao_geradora":"9001","mes_ano":"2022-12","ano":2022,"total_kwh_gerado":"45.000,50"},'
        '{"numero_instalacao_geradora":"9001","mes_ano":"2023-01","ano":2023}]}'
    )


def test_requested_reports_can_be_found_by_id(spark, golden_source, tmp_path):
    requested_reports(spark, golden_source, tmp_path)
    reports_df = requested_reports(spark, golden_source, tmp_path)
    assert collect_sorted_rows(reports_df.drop("report_json")) == [
        (1, 4, 2, 3044),
        (2, 0, 0, 0),
        (2500, 1, 1, 2),
    ]
    assert sorted(
        json.loads(line)["request_id"]
        for line in read_stored_lines(spark, tmp_path / "reports")
    ) == [1, 2, 2500]

    table = DocumentTable(spark, tmp_path / "reports", REQUEST_HEADER)
    assert collect_sorted_rows(table.find(2), "report_json") == [("{}",)]
    assert len(table.find(2500).inputFiles()) == 1 < len(table.documents().inputFiles())
    assert table.find(999).isEmpty()


def test_sparse_ids_map_to_bounded_number_of_buckets(spark, tmp_path):
    table = DocumentTable(spark, tmp_path, PLANT_HEADER)
    table.replace(
        spark.range(-150, 150).selectExpr(
            "id * 1024000 AS id_tbl_usina", "1 AS part", "'{}' AS report_json"
        )
    )
    assert len(table.version.folders) == NUM_BUCKETS
    assert collect_sorted_rows(table.find(-1024000)) == [(-1024000, 1, "{}")]


def test_report_with_over_500k_records_is_not_split(spark, golden_source):
    num_records = 500_001
    generation_df = spark.range(num_records).selectExpr(
        f"'9001' AS {GENERATING_UNIT}", "NULL AS mes_ano", "NULL AS fora_ponta_kwh"
    )
    source = vars(
        load_tables(spark, golden_source, *REPORT_TABLES, "report_requests")
    ) | {"generation": generation_df}
    reports_df = requested_reports(spark, source).drop("report_json")
    assert collect_sorted_rows(reports_df) == [
        (1, 4, num_records, 3044),
        (2, 0, 0, 0),
        (2500, 1, 0, 2),
    ]
    assert collect_sorted_rows(
        plant_report(spark, source, generating_unit="9001"), "generation_records"
    ) == [(num_records,)]


def test_exported_reports_are_compressed_and_not_shuffled_after_serialization(
    spark, golden_source, tmp_path
):
    with written_plans() as plans:
        export_plant_reports(spark, golden_source, tmp_path / "packed")
    (plan,) = (plan for plan in plans if f"collect_list({DETAIL_SECTION}" in plan)
    assert "Exchange" not in plan.rpartition("collect_list")[0]

    export_plant_reports(spark, golden_source, tmp_path / "plain", compression=None)
    uncompressed = [
        line
        for path in (tmp_path / "plain/reports").rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert (
        sorted(read_gzip_lines(tmp_path / "packed/reports"))
        == sorted(uncompressed)
        != []
    )


def test_stored_json_lines_match_returned_records_after_interrupted_rerun(
    spark, odd_source, tmp_path
):
    statement_json_lines(spark, odd_source, tmp_path)
    with stop_before_publishing("lines"), pytest.raises(Stopped):
        statement_json_lines(spark, odd_source, tmp_path)
    records_df = statement_json_lines(spark, odd_source, tmp_path)
    lines = read_stored_lines(spark, tmp_path / "lines")
    assert sorted(lines) == sorted(row.record_json for row in records_df.collect())
    assert list(max(map(json.loads, lines), key=len)) == list(CURRENT_DETAIL_COLUMNS)


def test_json_lines_are_compressed_and_partitioned_by_year(
    spark, golden_source, tmp_path
):
    records = [
        row.record_json
        for row in statement_json_lines(spark, golden_source, tmp_path).collect()
    ]
    partitions = tmp_path.glob("lines/write=*/ano=*")
    stored = [
        (partition.name, line.decode())
        for partition in partitions
        for line in read_gzip_lines(partition)
    ]
    assert (
        sorted(stored)
        == sorted((f"ano={json.loads(record)['ano']}", record) for record in records)
        != []
    )


def test_reports_round_trip_to_original_rows(spark, odd_source, tmp_path):
    requested_reports(spark, odd_source, tmp_path)
    expected = run_sql(odd_source, crosscheck_sql("requested_rows")).select(
        ["request_id", *DETAIL_FIELDS]
    )
    assert_tables_equal(
        read_report_documents(spark, tmp_path / "reports").toArrow(), expected
    )


def test_malformed_documents_are_quarantined_in_full(spark, tmp_path):
    valid = json.dumps(
        {DETAIL_SECTION: [{"ano": 2023}], GENERATION_SECTION: [{"ano": 2022}]}
    )
    # These documents are synthetic and intentionally malformed.
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " x",
        "{",
        "",
        "null",
        "[]",
        valid.replace("2023", '"year"'),
    ]
    lines = [
        f'{{"request_id":{i},"report":{text}}}'
        for i, text in enumerate([valid, "{}", *malformed])
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "reports.txt").write_text(
        "\n".join([*lines, "not a report"])
    )

    details_df = read_report_documents(spark, tmp_path / "archive", tmp_path)
    assert collect_sorted_rows(details_df, "request_id", "ano", "parceiro") == [
        (0, 2023, None)
    ]
    assert collect_sorted_rows(
        PublishedTable(spark, tmp_path / "generation").read(), "request_id", "ano"
    ) == [(0, 2022)]
    quarantine_df = PublishedTable(spark, tmp_path / "quarantine").read()
    assert collect_sorted_rows(quarantine_df) == [
        (None, "not a report"),
        *enumerate(malformed, start=2),
    ]
