"""Tests for model output rows, accuracy on held-out months and target leakage."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from sunledger.columns import GENERATING_UNIT
from sunledger.plans.models.anomalies import suspicious_accounts
from sunledger.plans.models.forecasts import (
    fill_missing_months,
    forecast_generation,
    forecast_received_energy,
)
from sunledger.plans.models.risk import churn_risk, shortfall_risk
from sunledger.plans.models.segments import seasonal_segments
from tests.sample_tables import make_edge_case_tables
from tests.support import run_crosscheck, shared_tables_path, write_source


def load_series(source, query_name, key_col, kwh_col):
    groups = (
        run_crosscheck(source, query_name).sort_values("month_start").groupby(key_col)
    )
    return {
        key: dict(zip(group.month_start, group[kwh_col], strict=True))
        for key, group in groups
    }


def load_energy_series(source):
    return load_series(source, "installation_month_energy", "instalacao", "total_kwh")


def months_between(start, end):
    return list(pd.date_range(start, end, freq="MS").date)


def assert_estimates(rows, estimate_col, wanted):
    """Check keys, baselines and actuals. Given enough rows, also require a median error well below the baseline's."""
    assert sorted(row[:2] for row in rows) == sorted(wanted) != []
    for row in rows:
        assert (row.baseline_kwh, row.actual_kwh) == pytest.approx(wanted[row[:2]])
        assert 0 <= row[estimate_col] < np.inf
    labeled_rows = [row for row in rows if row.actual_kwh is not None]
    model_error = np.median(
        [abs(row[estimate_col] - row.actual_kwh) for row in labeled_rows]
    )
    baseline_error = np.median(
        [abs(row.baseline_kwh - row.actual_kwh) for row in labeled_rows]
    )
    assert len(labeled_rows) < 300 or model_error <= 0.7 * baseline_error
    return labeled_rows


def forecast_targets(series, start, end):
    targets = {}
    for key, monthly_kwh in series.items():
        history = [kwh for month, kwh in monthly_kwh.items() if month < start]
        if len(history) >= 12:
            baseline = np.mean(history[-12:])
            targets |= {
                (key, month): (baseline, monthly_kwh.get(month))
                for month in months_between(start, end)
            }
    return targets


def test_generation_forecast(setting):
    session, source = setting
    series = load_series(
        source, "unit_month_generation", GENERATING_UNIT, "generated_kwh"
    )
    expected = forecast_targets(series, date(2025, 1, 1), date(2025, 12, 1))
    assert_estimates(
        forecast_generation(session, source).collect(), "forecast_kwh", expected
    )


def test_energy_forecast(setting):
    session, source = setting
    active = {
        key: series
        for key, series in load_energy_series(source).items()
        if date(2025, 6, 1) in series
    }
    rows = forecast_received_energy(session, source).collect()
    labeled_rows = assert_estimates(
        rows,
        "forecast_kwh",
        forecast_targets(active, date(2025, 7, 1), date(2025, 12, 1)),
    )
    assert all(
        0 <= row.low_kwh <= row.forecast_kwh <= row.high_kwh < np.inf for row in rows
    )
    interval_coverage = np.mean(
        [row.low_kwh <= row.actual_kwh <= row.high_kwh for row in labeled_rows]
    )
    assert len(labeled_rows) < 1000 or 0.75 <= interval_coverage <= 0.85


def test_missing_month_imputation(setting):
    session, source = setting
    expected = {}
    for key, series in load_energy_series(source).items():
        observed = {
            month: kwh for month, kwh in series.items() if month != date(2024, 7, 1)
        }
        if len(observed) >= 12:
            gaps = set(months_between(min(observed), max(observed))) - set(observed)
            expected |= {
                (key, month): (np.median(list(observed.values())), series.get(month))
                for month in gaps
            }
    assert_estimates(
        fill_missing_months(session, source).collect(), "estimated_kwh", expected
    )


def test_seasonal_segments(setting):
    session, source = setting
    expected = {}
    for key, series in load_energy_series(source).items():
        by_month = [
            [kwh for month, kwh in series.items() if kwh > 0 and month.month == n]
            for n in range(1, 13)
        ]
        if all(by_month) and sum(map(len, by_month)) >= 36:
            expected[key] = np.array([np.median(values) for values in by_month])
    result = seasonal_segments(session, source).toPandas()
    assert sorted(result.instalacao) == sorted(expected) != []
    profiles = np.stack(result.profile)
    assert profiles == pytest.approx(
        np.stack([expected[key] / expected[key].sum() for key in result.instalacao])
    )

    segments, labels = np.unique(result.segment, return_inverse=True)
    centroids = np.stack(
        [profiles[result.segment == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(distances[result.index, labels])
    if len(result) >= 300:
        assert list(segments) == [0, 1, 2, 3, 4]
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
        assert (result.distance**2).sum() <= 0.4 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("shapes", [1, 3])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, tmp_path, shapes
):
    readings = [
        (
            str(installation),
            f"{year}-{month:02d}-01",
            "900" if month == 1 + installation % shapes else "100",
            None,
        )
        for installation, year, month in product(
            range(6), (2021, 2022, 2023), range(1, 13)
        )
    ]
    rows = seasonal_segments(
        spark, write_source(tmp_path, {"readings": readings})
    ).collect()
    assert len({(int(row.instalacao) % shapes, row.segment) for row in rows}) == shapes
    assert [row.distance for row in rows] == pytest.approx([0] * 6)


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_shortfall_risk(setting):
    session, source = setting
    months = run_crosscheck(source, "subscriber_month_variance")
    months["number"] = [
        12 * month.year + month.month - 1 for month in months.month_start
    ]
    next_months = months[["id_beneficiario"]].assign(number=months.number + 1)
    expected = months.merge(next_months).query(
        "number // 12 == 2025 and contracted_kwh > 0"
    )
    result = shortfall_risk(session, source).toPandas()
    assert (
        len(
            result.merge(
                expected.assign(was_short=expected.variance_kwh < 0), validate="1:1"
            )
        )
        == len(result)
        == len(expected)
    )
    assert result.risk.between(0, 1).all()
    if len(result) >= 2000:
        assert area_under_curve(result.risk, result.was_short) >= 0.87
        assert result.risk.mean() == pytest.approx(result.was_short.mean(), abs=0.05)


def test_churn_risk_covers_active_subscribers(setting):
    session, source = setting
    months = run_crosscheck(source, "subscriber_month_variance")
    retained = set(
        months[
            months.month_start.between(date(2025, 10, 1), date(2025, 12, 1))
        ].id_beneficiario
    )
    active = months[
        (months.month_start == date(2025, 6, 1)) & (months.received_kwh > 0)
    ].id_beneficiario
    rows = churn_risk(session, source).collect()
    assert sorted((row.id_beneficiario, row.has_left) for row in rows) == sorted(
        (n, n not in retained) for n in active
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_churn_risk_ranks_churned_subscribers_higher(spark):
    result = churn_risk(spark, shared_tables_path("sf0.1")).toPandas()
    assert area_under_curve(result.risk, result.has_left) >= 0.7
    assert result.risk.mean() == pytest.approx(result.has_left.mean(), rel=0.3)


@pytest.mark.parametrize(
    ("job", "outputs", "first_hidden", "last_hidden"),
    [
        (forecast_generation, ["forecast_kwh"], "2025-01", "9999"),
        (
            forecast_received_energy,
            ["low_kwh", "forecast_kwh", "high_kwh"],
            "2025-07",
            "9999",
        ),
        (fill_missing_months, ["estimated_kwh"], "2024-07", "2024-07"),
        (churn_risk, ["risk"], "2025-07", "9999"),
        (shortfall_risk, ["risk"], "2025-12", "9999"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, odd_source, tmp_path, job, outputs, first_hidden, last_hidden
):
    def perturb(rows):
        holdout = [
            row for row in rows if row[1] and first_hidden <= row[1][:7] <= last_hidden
        ]
        inflated = [
            (*row[:2], "123.456", *row[3:]) for row in holdout if row[0] != "700101"
        ]
        return [row for row in rows if row not in holdout] + inflated

    tables = make_edge_case_tables()
    holdout_updates = [
        (plan[0], 7, "9999.00", "1.00", f"{first_hidden}-28 12:00:00")
        for plan in tables["plans"]
    ]
    tables["plan_history"] += holdout_updates
    perturbed = write_source(
        tmp_path,
        tables | {name: perturb(tables[name]) for name in ("readings", "generation")},
    )
    before, after = (
        job(spark, source).toPandas() for source in (odd_source, perturbed)
    )
    joined = before.merge(
        after, on=[name for name in before.columns[:2] if name not in outputs]
    )
    assert len(joined) > 0.9 * len(before) and not before.equals(after)
    for name in outputs:
        assert joined[f"{name}_x"].to_numpy() == pytest.approx(
            joined[f"{name}_y"].to_numpy()
        )


def test_account_with_multiple_anomalies_ranks_first(strained, tmp_path):
    ids = range(1, 61)
    tables = {
        "beneficiaries": [(n, f"#{n}", None, None, 1, 1) for n in ids]
        + [(99, None, None, None, None, None)],
        "plans": [(1, 500, "400.00", "10.00")],
        "readings": [
            (str(n), f"2024-{m:02d}-01", str(450 + n * m % 100), None)
            for n in ids
            for m in range(1, 13)
        ],
        "quota_overrides": [(17, 9000)],
        "reading_changes": [
            (n, "17", f"2024-0{n}-01", "delete", None, None, "2025-06-01 00:00:00")
            for n in (1, 2)
        ],
    }
    tables["readings"] += [
        ("17", "2024-05-01", "90.000", None),
        ("23", "2024-05-01", "N/D", None),
    ]
    rows = (
        suspicious_accounts(strained, write_source(tmp_path, tables))
        .orderBy("place")
        .collect()
    )

    assert [row.place for row in rows] == list(range(1, 62))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
    assert [row.id_beneficiario for row in rows[:2]] == [17, 23]
    assert {"energy_spike", "override_far_from_plan", "deleted_months"} <= set(
        rows[0].reasons
    )
    assert "unreadable_readings" in rows[1].reasons
    assert (rows[-1].id_beneficiario, rows[-1].score, rows[-1].reasons) == (99, 0, [])


def test_every_subscriber_has_unique_rank(setting):
    session, source = setting
    result = suspicious_accounts(session, source).toPandas()
    assert sorted(result.id_beneficiario) == sorted(
        run_crosscheck(source, "key_installations").id_beneficiario
    )
    assert sorted(result.place) == list(range(1, len(result) + 1))
    assert np.isfinite(result.score).all()
