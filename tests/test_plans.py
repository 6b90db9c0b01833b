"""Tests for physical query plans, which determine job performance at scales too large to test directly."""

import re
from unittest.mock import patch

import pytest

from sunledger.columns import STATEMENT_COLUMNS
from sunledger.operators import skew
from sunledger.operators.scope import Scope, apply_scope
from sunledger.operators.statement import STATEMENT_TABLES, PricingMode, statement
from sunledger.plans.energy.subscribers import top_shortfalls
from sunledger.plans.estimates.sampling import audit_sample
from sunledger.plans.quality.consistency import tariff_coverage
from sunledger.plans.reports.exports import nest_statement_pages
from sunledger.plans.statements.upkeep import backfill_statement
from sunledger.plans.steps.filters import filter_installation_number
from sunledger.sources.tables import load_tables
from tests.support import shared_tables_path, get_physical_plan, written_plans


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_readings_scan(formatted_plan):
    (scan,) = (
        node for node in formatted_plan.split("\n\n") if "/readings.parquet" in node
    )
    return scan


def operators_after_readings_scan(plan):
    """Return the names of the operators downstream of the readings scan, in execution order."""
    lines = [
        re.match(r"([ :+-]*)(\w*)(.*)", line).groups() for line in plan.splitlines()[1:]
    ]
    (scan_index,) = (
        i
        for i, (_, name, details) in enumerate(lines)
        if name == "FileScan" and ",ponta_kwh#" in details
    )
    operators, depth = [], len(lines[scan_index][0])
    for indent, name, _ in reversed(lines[:scan_index]):
        if len(indent) < depth:
            operators.append(name)
            depth = len(indent)
    return operators


def test_statement_shuffles_and_parses_readings_once(spark, odd_source, plan_of):
    plan = plan_of(statement(load_tables(spark, odd_source, *STATEMENT_TABLES)))
    assert [
        operator
        for operator in operators_after_readings_scan(plan)
        if "Exchange" in operator
    ] == ["Exchange"]
    assert plan.count("RLIKE") == 2
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("pricing", PricingMode)
def test_codegen_methods_stay_small_enough_for_fast_jit_compilation(
    spark, odd_source, plan_of, pricing
):
    """The JIT skips methods over 8,000 bytes, and even a 6,300-byte method ran at half speed for most of a minute."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = statement(
        load_tables(session, odd_source, *STATEMENT_TABLES, "quota_overrides"), pricing
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(df.select(*STATEMENT_COLUMNS), "codegen")
    )
    assert max(map(int, method_sizes)) < 6000


def test_hot_installation_and_plan_keys_are_salted(strained, odd_source, plan_of):
    with written_plans() as staged_plans:
        df = statement(load_tables(strained, odd_source, *STATEMENT_TABLES))
    plan = "".join([*staged_plans, plan_of(df)])
    assert re.search(
        r"hashpartitioning\(instalacao#\d+, _left_piece#\d+, _right_piece#", plan
    )
    assert re.search(
        r"hashpartitioning\(id_tbl_plano_assinatura_benef#\d+L, _left_piece#", plan
    )


def test_scope_filters_are_pushed_down_through_salted_join(strained, odd_source):
    scope = Scope("UFV_TALVORIM", ["700101", "500500"], 2023)
    with written_plans() as plans:
        plans.append(
            get_physical_plan(
                statement(
                    apply_scope(
                        load_tables(strained, odd_source, *STATEMENT_TABLES), scope
                    )
                )
            )
        )
    (scan,) = (
        line
        for plan in plans
        for line in plan.splitlines()
        if "/readings.parquet" in line
    )
    assert "In(numero_instalacao_beneficiario, [500500,700101])" in scan
    assert "GreaterThanOrEqual(mes_ano,2023-01-01)" in scan


@pytest.mark.parametrize(
    "scope",
    [Scope(plant_name="UFV_TALVORIM"), Scope(installations=["700101", "700102"])],
)
def test_selective_scope_propagates_to_related_tables(strained, scope):
    tables = load_tables(strained, shared_tables_path("sf0.01"), *STATEMENT_TABLES)
    scoped_tables = apply_scope(tables, scope)
    for name in ("beneficiaries", "readings", "plant_links", "plans", "plan_history"):
        assert (
            0 < getattr(scoped_tables, name).count() < getattr(tables, name).count() / 4
        )


def test_installation_number_filter_is_pushed_down(spark, odd_source, plan_of):
    scan = find_readings_scan(
        plan_of(filter_installation_number(spark, odd_source), "formatted")
    )
    assert "StringContains(numero_instalacao_beneficiario,700101)" in scan


def test_unused_string_columns_are_pruned(strained, odd_source, plan_of):
    scan = find_readings_scan(
        plan_of(tariff_coverage(strained, odd_source), "formatted")
    )
    assert (
        "ReadSchema: struct<numero_instalacao_beneficiario:string,mes_ano:date>" in scan
    )


def test_top_shortfalls_applies_group_limit_before_shuffle(spark, odd_source, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of(top_shortfalls(spark, odd_source))
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, odd_source, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plan_of(audit_sample(spark, odd_source))
    )


def test_hot_key_detection_does_not_recompute_joins_or_aggregates(strained, odd_source):
    with patch.object(skew, "hot_keys", wraps=skew.hot_keys) as spy:
        statement(load_tables(strained, odd_source, *STATEMENT_TABLES))
    assert spy.called
    assert not [
        call
        for call in spy.call_args_list
        if re.search("Join|Aggregate", get_physical_plan(call.args[0]))
    ]


@pytest.mark.parametrize("pricing", PricingMode)
def test_large_statement_stages_only_subscriptions(strained, odd_source, pricing):
    tables = load_tables(strained, odd_source, *STATEMENT_TABLES, "quota_overrides")
    small_table_files = {*tables.partners.inputFiles(), *tables.tariffs.inputFiles()}
    size_check_patch = patch.object(
        skew, "fits_one_task", lambda df: set(df.inputFiles()) <= small_table_files
    )
    with size_check_patch, written_plans() as staged_plans:
        statement(tables, pricing)
    assert len(staged_plans) == 1
    assert "/readings.parquet" not in staged_plans[0]


@pytest.mark.parametrize("job", [backfill_statement, nest_statement_pages])
def test_source_readings_are_scanned_once(strained, odd_source, job):
    with written_plans() as plans:
        plans.append(get_physical_plan(job(strained, odd_source)))
    assert "".join(plans).count("/readings.parquet") == 1
