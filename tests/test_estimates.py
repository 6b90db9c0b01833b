"""Tests comparing sketch estimates and samples with exact counts."""

import math

import numpy as np
import pandas as pd
import pytest

from sunledger.columns import READING_INSTALLATION, RECEIVED_KWH
from sunledger.plans.estimates.sampling import audit_sample
from sunledger.plans.estimates.sketches import (
    approx_active_installations,
    approx_energy_quantiles,
    approx_heavy_installations,
    installations_per_period,
)
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import load_table
from tests.sample_tables import make_edge_case_tables
from tests.support import (
    run_crosscheck,
    shared_tables_path,
    collect_sorted_rows,
    run_sql,
    write_source,
)


@pytest.fixture(scope="module", params=["large", "odd"])
def sketched(request, spark, strained, odd_source):
    """Return a session and source path: either tables large enough to make sketches lossy, or the edge-case tables."""
    return (
        (spark, shared_tables_path("sf0.1"))
        if request.param == "large"
        else (strained, odd_source)
    )


def test_active_installations(sketched, tmp_path):
    session, source = sketched
    credited = (
        run_crosscheck(source, "parsed_readings")
        .query(f"{RECEIVED_KWH} > 0")
        .dropna(subset=[READING_INSTALLATION, "ano"])
    )
    beneficiaries = run_crosscheck(source, "key_installations").merge(
        run_crosscheck(source, "attach_partner")
    )
    active = credited.merge(
        beneficiaries, left_on=READING_INSTALLATION, right_on="instalacao"
    )
    months = active.month_start.astype(str)
    periods = pd.concat(
        active.assign(period_label=label)
        for label in (months.str[:7], months.str[:4], "all")
    )
    exact_counts = (
        periods.groupby(["id_parceiros", "period_label"]).instalacao.nunique().to_dict()
    )

    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            approx_active_installations(session, source, tmp_path)
        )
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)

    sketches_df = (
        PublishedTable(session, tmp_path / "sketches")
        .read()
        .where("year(month_start) IN (2023, 2024)")
    )
    estimates = dict(
        collect_sorted_rows(
            installations_per_period(sketches_df)
            .where("period_label = 'all'")
            .drop("period_label")
        )
    )
    exact_counts = (
        active.query("ano in (2023, 2024)")
        .groupby("id_parceiros")
        .instalacao.nunique()
        .to_dict()
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_energy_quantiles(sketched):
    session, source = sketched
    readings = run_crosscheck(source, "normalize_readings").dropna(
        subset=["ano", RECEIVED_KWH]
    )
    groups = {
        label: np.sort(rows[RECEIVED_KWH])
        for label, rows in [*readings.groupby("semestre"), ("all", readings)]
    }
    estimates = approx_energy_quantiles(session, source).collect()
    assert sorted(row.semestre for row in estimates) == sorted(groups)
    for row in estimates:
        values = groups[row.semestre]
        count = row.reading_count
        assert (count, row.min_kwh, row.max_kwh) == (len(values), values[0], values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_heavy_hitter_installations(sketched):
    session, source = sketched
    exact_counts = run_sql(
        source,
        f"""
        SELECT source_table, year(mes_ano) AS ano, {READING_INSTALLATION} AS instalacao, count(*) AS true_rows,
               sum(true_rows) OVER (PARTITION BY source_table, ano)::BIGINT AS group_rows
        FROM (SELECT 'readings' AS source_table, * FROM readings
              UNION ALL BY NAME SELECT 'reading_changes' AS source_table, * FROM reading_changes)
        WHERE {READING_INSTALLATION} IS NOT NULL AND mes_ano IS NOT NULL
        GROUP BY 1, 2, 3""",
    ).to_pandas()
    estimates = approx_heavy_installations(session, source).toPandas()
    matched = estimates.merge(exact_counts, validate="1:1")
    assert len(matched) == len(estimates)
    assert (
        len(matched.query("true_rows >= 0.01 * group_rows"))
        == len(exact_counts.query("true_rows >= 0.01 * group_rows"))
        > 0
    )
    assert matched.eval("true_rows >= 0.0075 * group_rows").all()
    assert matched.eval("0 <= estimated_rows - true_rows <= 0.0025 * group_rows").all()


def test_detects_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    strained, empty_source, monkeypatch
):
    monkeypatch.setattr(
        "sunledger.plans.estimates.sketches._MERGE_GROUP", "spark_partition_id() DIV 2"
    )
    installation_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 140 = 1 THEN 'light' ELSE string(id) END"
    readings_df = strained.range(0, 70_000, 1, 7).selectExpr(
        f"{installation_expr} AS {READING_INSTALLATION}",
        "date'2023-01-01' AS mes_ano",
        "'' AS fora_ponta_kwh",
        "'' AS ponta_kwh",
    )
    tables = {
        "readings": readings_df,
        "reading_changes": load_table(strained, "reading_changes", empty_source),
    }
    (heavy_hitter,) = approx_heavy_installations(strained, tables).collect()
    assert (heavy_hitter.instalacao, heavy_hitter.group_rows) == ("heavy", 70_000)
    assert 700 <= heavy_hitter.estimated_rows <= 875


def test_audit_sample_is_stratified_and_unbiased(setting):
    session, source = setting
    stratum_columns = ["id_parceiros", "ano"]
    population = run_crosscheck(source, "partner_months")
    population["stratum_size"] = population.groupby(stratum_columns).ano.transform(
        "size"
    )
    sample = audit_sample(session, source).toPandas()
    assert len(sample.merge(population, validate="1:1")) == len(sample)
    assert sample.weight.sum() == pytest.approx(len(population))
    for _, stratum_sample in sample.groupby(stratum_columns):
        assert sorted(stratum_sample.draw_no) == list(
            range(1, min(20, stratum_sample.stratum_size.max()) + 1)
        )

    inclusion_prob = np.minimum(1, 20 / population.stratum_size)
    for predicate in (
        lambda df: df.variance_kwh < 0,
        lambda df: pd.to_datetime(df.month_start).dt.month <= 6,
    ):
        assert abs(
            predicate(sample).sum() - inclusion_prob[predicate(population)].sum()
        ) <= 2 * math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_row_order(
    spark, strained, odd_source, tmp_path
):
    reordered_source = write_source(
        tmp_path, {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    sample = collect_sorted_rows(audit_sample(spark, odd_source))
    assert collect_sorted_rows(audit_sample(strained, reordered_source)) == sample
    assert collect_sorted_rows(audit_sample(spark, odd_source, seed=1)) != sample
