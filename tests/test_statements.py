"""Tests for statement jobs, using small tables with hand-calculated expected results."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sunledger.columns import (
    APPLIED_DISCOUNT,
    CURRENT_STATEMENT_COLUMNS,
    FEE,
    KWH,
    QUARANTINE_REASON,
    RECEIVED_KWH,
    TARIFF,
    PLAN_TERMS,
    VARIANCE,
)
from sunledger.operators import scope
from sunledger.plans.quality.statement import statement_drop_reasons
from sunledger.plans.statements.portfolio import (
    asof_statement,
    current_plan_statement,
    installation_statement,
    monthly_statement,
)
from sunledger.plans.steps.cleaning import normalize_readings
from sunledger.sources.published import TableWithQuarantine
from tests.sample_tables import GOLDEN_TABLES
from tests.support import collect_sorted_rows, write_source

STATEMENT_FILTERS = {
    "plant_name": "PLANT_A",
    "installations": ["1001", "1002", "1003", "1004", "9999"],
    "min_year": 2023,
}
CHECKED_COLUMNS = (
    "instalacao",
    "mes_ano",
    *PLAN_TERMS,
    "valor_kwh",
    APPLIED_DISCOUNT,
    RECEIVED_KWH,
    VARIANCE,
    TARIFF,
)


def test_filtered_rerun_replaces_statement_and_quarantine(
    spark, golden_source, tmp_path
):
    monthly_statement(spark, golden_source, tmp_path)
    assert collect_sorted_rows(
        monthly_statement(spark, golden_source, tmp_path, **STATEMENT_FILTERS),
        *CHECKED_COLUMNS
    ) == [
        (
            "1001",
            "2023-01-01",
            1000,
            "600.00",
            "15.00",
            "0.60",
            "25.00",
            1244,
            244,
            "0.8000",
        ),
        (
            "1001",
            "2023-02-01",
            1200,
            "600.00",
            "18.00",
            "0.50",
            "37.50",
            1000,
            -200,
            "0.8000",
        ),
        (
            "1001",
            "2023-03-01",
            1000,
            "600.00",
            "15.00",
            "0.60",
            "25.00",
            0,
            0,
            "0.8000",
        ),
        (
            "1001",
            "2023-07-01",
            1000,
            "600.00",
            "15.00",
            "0.60",
            "0.00",
            800,
            -200,
            "0.5000",
        ),
        (
            "1002",
            "2023-06-01",
            300,
            "200.00",
            None,
            "0.67",
            "16.67",
            125,
            -175,
            "0.8000",
        ),
        (
            "1002",
            "2024-01-01",
            400,
            "250.00",
            "10.00",
            "0.63",
            "0.00",
            300,
            -100,
            "0.0000",
        ),
        ("1002", "2024-07-01", 300, "200.00", None, "0.67", None, -5, 0, None),
    ]
    table = TableWithQuarantine(spark, tmp_path / "statement")
    assert collect_sorted_rows(
        table.quarantine(), "instalacao", "mes_ano", "fora_ponta_kwh", QUARANTINE_REASON
    ) == [
        ("1002", "2023-08-01", "N/D", "unreadable"),
        ("1002", "2023-09-01", None, "zero_quota"),
    ]
    assert {Path(file).parent.name for file in table.accepted().inputFiles()} == {
        "ano=2023",
        "ano=2024",
    }


def test_quota_override_affects_only_variance(spark, golden_source):
    statement_df = installation_statement(
        spark, golden_source, **STATEMENT_FILTERS, installation_number=1001
    )
    assert collect_sorted_rows(statement_df, "mes_ano", KWH, "valor_kwh", VARIANCE) == [
        ("2023-01-01", 1000, "0.60", -256),
        ("2023-02-01", 1000, "0.60", -500),
        ("2023-03-01", 1000, "0.60", 0),
        ("2023-07-01", 1000, "0.60", -700),
    ]


def test_plan_terms_are_forward_filled_independently(spark, golden_source):
    statement_df = asof_statement(spark, golden_source).where(
        "id_beneficiario = 1 AND id_tbl_usina = 1"
    )
    assert collect_sorted_rows(statement_df, "mes_ano", KWH, FEE) == [
        ("2022-12-01", 500, "100.00"),
        ("2023-01-01", 500, "100.00"),
        ("2023-02-01", 1200, "100.00"),
        ("2023-03-01", 1200, "100.00"),
        ("2023-07-01", 1200, "100.00"),
    ]


def test_statement_variants_match_without_history_or_overrides(spark, tmp_path):
    source = write_source(
        tmp_path, GOLDEN_TABLES | {"plan_history": [], "quota_overrides": []}
    )
    current_df, *other_dfs = (
        job(spark, source)
        for job in (current_plan_statement, monthly_statement, asof_statement)
    )
    assert all(
        collect_sorted_rows(df, *CURRENT_STATEMENT_COLUMNS)
        == collect_sorted_rows(current_df)
        for df in other_dfs
    )


def test_duplicate_plant_link_produces_duplicate_rows(spark, tmp_path):
    source = write_source(
        tmp_path,
        GOLDEN_TABLES | {"plant_links": [*GOLDEN_TABLES["plant_links"], (1, 1)]},
    )
    assert monthly_statement(spark, source, **STATEMENT_FILTERS).count() == 11


@pytest.mark.parametrize("limit", [0, scope.MAX_PRUNING_KEYS])
def test_plant_filter_result_is_independent_of_pruning_limit(
    strained, golden_source, monkeypatch, limit
):
    monkeypatch.setattr(scope, "MAX_PRUNING_KEYS", limit)
    statement_df = monthly_statement(strained, golden_source, plant_name="PLANT_B")
    assert collect_sorted_rows(
        statement_df.groupBy("instalacao", "id_tbl_usina").count()
    ) == [("1001", 2, 5), ("1003", 2, 1)]


def test_empty_installation_filter_returns_no_rows(spark, golden_source):
    assert monthly_statement(spark, golden_source, installations=[]).isEmpty()


def test_reports_reason_for_each_dropped_reading(spark, golden_source):
    assert [
        (row[0], row[1], row[4])
        for row in collect_sorted_rows(statement_drop_reasons(spark, golden_source))
    ] == [
        ("1002", "2023-08-01", "unreadable"),
        ("1002", "2023-09-01", "zero_quota"),
        ("1002", "2025-01-01", "no_tariff"),
        ("1004", "2023-01-01", "no_partner"),
        ("1005", "2023-01-01", "unreadable"),
        ("9999", "2023-01-01", "no_subscriber"),
    ]


def test_strict_mode_error_includes_unparseable_value(spark, golden_source, tmp_path):
    with pytest.raises(PySparkException, match="unreadable kWh text.*1002.*N/D"):
        normalize_readings(spark, golden_source, strict=True).count()
    valid_source = write_source(tmp_path, {"readings": GOLDEN_TABLES["readings"][:6]})
    assert normalize_readings(spark, valid_source, strict=True).count() == 6
