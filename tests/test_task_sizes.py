"""Tests that steps buffering rows in memory scale their partition count with input size without changing results."""

import re

import pytest

from sunledger.operators import sizes
from sunledger.plans.energy.installations import installation_month_energy
from sunledger.plans.models.forecasts import fill_missing_months
from sunledger.plans.models.risk import churn_risk, shortfall_risk
from sunledger.plans.quality.register import recover_unmatched_installations
from sunledger.plans.statements.portfolio import current_plan_statement
from sunledger.streaming.energy import stream_shortfall_alerts
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
    written_plans,
)


@pytest.fixture
def cramped(strained, monkeypatch):
    """Return a session with tasks so small that the edge-case tables need more than the default shuffle partitions."""
    monkeypatch.setattr(sizes, "_MIN_TASK_BYTES", 3000)
    return strained


def max_fixed_partitions(key_pattern, *plans):
    """Return the largest explicit partition count for a key (one AQE cannot coalesce), or 0 if there is none."""
    partition_counts = re.findall(
        rf"hashpartitioning\({key_pattern}#[^)]*, (\d+)\), REPARTITION_BY_NUM",
        "".join(plans),
    )
    return max(map(int, partition_counts), default=0)


def test_partition_count_scales_with_input_size(spark):
    assert [
        sizes.estimate_partition_count(spark.range(num_rows))
        for num_rows in (10, 100 << 20, 600 << 20)
    ] == [None, 100, 600]


def test_reading_subscriber_join_scales_partitions(cramped, odd_source):
    with written_plans() as plans:
        statement_df = current_plan_statement(cramped, odd_source)
    assert max_fixed_partitions("instalacao", *plans) > sizes.shuffle_partitions(
        cramped
    )
    assert_matches_sql(statement_df, odd_source, "current_plan_statement")


def test_time_series_fitting_scales_partitions(spark, cramped, odd_source):
    filled_df = fill_missing_months(cramped, odd_source)
    assert max_fixed_partitions(
        "instalacao", get_physical_plan(filled_df)
    ) > sizes.shuffle_partitions(cramped)
    assert get_physical_plan(filled_df).count("Exchange") == 2
    assert_tables_equal(
        filled_df.toArrow(), fill_missing_months(spark, odd_source).toArrow()
    )


def test_fuzzy_match_join_avoids_broadcast_and_scales_partitions(
    spark, cramped, odd_source
):
    assert "Broadcast" not in get_physical_plan(
        recover_unmatched_installations(spark, odd_source)
    )
    matches_df = recover_unmatched_installations(cramped, odd_source)
    assert max_fixed_partitions(
        "spelling", get_physical_plan(matches_df)
    ) > sizes.shuffle_partitions(cramped)
    assert_matches_sql(matches_df, odd_source, "recover_unmatched_installations")


def assert_same_risks_from_bounded_tasks(job, spark, small_task_spark, source):
    with written_plans() as plans:
        risks_df = job(small_task_spark, source)
    assert max_fixed_partitions("id_beneficiario", *plans) > sizes.shuffle_partitions(
        small_task_spark
    )
    assert "".join(plans).count("hashpartitioning(id_beneficiario") == 1
    assert (
        collect_sorted_rows(risks_df)
        == [
            pytest.approx(row, abs=1e-6)
            for row in collect_sorted_rows(job(spark, source))
        ]
        != []
    )


def test_churn_feature_computation_scales_partitions(spark, cramped, odd_source):
    assert_same_risks_from_bounded_tasks(churn_risk, spark, cramped, odd_source)


def test_shortfall_feature_computation_scales_partitions(spark, cramped, odd_source):
    assert_same_risks_from_bounded_tasks(shortfall_risk, spark, cramped, odd_source)


def test_shortfall_reading_aggregation_scales_partitions(cramped, odd_source):
    with written_plans() as plans:
        shortfall_risk(cramped, odd_source)
    assert max_fixed_partitions(
        r"instalacao#\d+, month_start", *plans
    ) > sizes.shuffle_partitions(cramped)


@pytest.mark.parametrize("collective_rows", [0, 1000])
def test_only_skewed_keys_use_map_side_aggregation(cramped, tmp_path, collective_rows):
    readings = [
        (str(n), f"2024-{m:02d}-01", str(n * m), "1")
        for n in range(1000)
        for m in (1, 2, 2, 3)
    ]
    readings += [
        ("500500", "2024-01-15", str(n) if n % 9 else "unread", None)
        for n in range(collective_rows)
    ]
    source = write_source(tmp_path, {"readings": readings}, files=2)
    with written_plans() as staged_plans:
        energy_df = installation_month_energy(cramped, source)
    plan = get_physical_plan(energy_df)
    assert max_fixed_partitions(
        r"instalacao#\d+, month_start", plan
    ) > sizes.shuffle_partitions(cramped)
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]
    assert [
        "partial_sum" in skew_plan.partition("Exchange")[2]
        for skew_plan in staged_plans
    ] == ([True] if collective_rows else [])
    assert_matches_sql(energy_df, source, "installation_month_energy")


def test_alert_recomputation_scales_partitions(cramped, odd_source):
    with written_plans() as plans:
        alerts_df = stream_shortfall_alerts(cramped, odd_source)
    for key in ("instalacao", "id_beneficiario"):
        assert max_fixed_partitions(key, *plans) > sizes.shuffle_partitions(cramped)
    assert_matches_sql(alerts_df, odd_source, "stream_shortfall_alerts")
