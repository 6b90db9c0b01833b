"""Tests for time-series jobs, each using a purpose-built series with hand-calculated expected results."""

import math
from datetime import date

import pytest

from sunledger.plans.commercial.partners import revenue_bridge
from sunledger.plans.commercial.settlement import settle_plant_revenue
from sunledger.plans.energy.installations import (
    energy_trends,
    installation_month_energy,
)
from sunledger.plans.energy.plants import generation_degradation, generation_peer_yield
from sunledger.plans.energy.subscribers import credit_ageing
from sunledger.plans.models.supply import simulate_plant_supply
from sunledger.plans.quality.readings import reading_gaps, reading_outliers
from tests.support import assert_rows_equal, collect_sorted_rows, write_source

SUBSCRIBERS = {
    "beneficiaries": [
        (subscriber_id, f"#{subscriber_id}", None, None, 1, 1)
        for subscriber_id in (1, 2, 3)
    ],
    "plans": [(1, 100, "10.00", None)],
    "partners": [(1, "North")],
}


def month(month_number):
    """Return the first day of the given month as an ISO date string, where month 1 is January 2025."""
    year_offset, month_index = divmod(month_number - 1, 12)
    return f"{2025 + year_offset}-{month_index + 1:02d}-01"


def readings(installation, kwh_by_month):
    return [
        (installation, month(month_number), str(kwh), None)
        for month_number, kwh in kwh_by_month.items()
    ]


def test_expired_credit_is_dropped_and_does_not_offset_shortfalls(spark, tmp_path):
    series = [
        # January's 500 kWh credit expires at the start of April, so April's shortfall of 30 is deducted from March's 50.
        *readings("1", {1: 600, 3: 150, 4: 70}),
        # January's credit covers March's shortfall. February's 40 kWh expires by May; June is after the closing month.
        *readings("2", {1: 600, 2: 140, 3: 10, 4: 110, 6: 1}),
        # A shortfall with no available credit is not carried forward.
        *readings("3", {1: 600, 4: 10, 5: 105}),
    ]
    source = write_source(tmp_path, SUBSCRIBERS | {"readings": series})
    assert collect_sorted_rows(
        credit_ageing(spark, source, valid_months=3, closing_month=date(2025, 5, 1))
    ) == [
        (1, month(3), month(6), 50, 20),
        (2, month(4), month(7), 10, 10),
        (3, month(5), month(8), 5, 5),
    ]


def test_revenue_bridge_ignores_outlier_date(spark, tmp_path):
    plan_history = [(1, 100, "12.50", None, "2025-11-03 00:00:00")]
    series = readings("1", {10: 5, 11: 5, 12: 5}) + readings("2", {27 * 12: 5})
    source = write_source(
        tmp_path, SUBSCRIBERS | {"readings": series, "plan_history": plan_history}
    )
    assert collect_sorted_rows(
        revenue_bridge(spark, source),
        "month_start",
        "raised_fees",
        "lowered_fees",
        "closing_fees",
    ) == [
        (month(10), "0.00", "0.00", "10.00"),
        (month(11), "2.50", "0.00", "12.50"),
        (month(12), "0.00", "-2.50", "10.00"),
    ]


def test_sums_handle_int64_overflow(spark, tmp_path):
    large_kwh = 9 * 10**18
    series = readings("1", {1: large_kwh, 3: large_kwh}) * 2 + readings(
        "1", {3: -large_kwh + 1}
    )
    source = write_source(tmp_path, {"readings": series})
    assert collect_sorted_rows(reading_gaps(spark, source)) == [
        ("1", month(2), month(2), 1)
    ]
    assert collect_sorted_rows(installation_month_energy(spark, source)) == [
        ("1", month(1), 2, None, 0, None),
        ("1", month(3), 3, large_kwh + 1, 0, large_kwh + 1),
    ]


def test_trend_windows_use_calendar_months(spark, tmp_path):
    source = write_source(
        tmp_path, {"readings": readings("1", {1: 40, 2: 0, 13: 50, 14: 7})}
    )
    assert collect_sorted_rows(energy_trends(spark, source)) == [
        ("1", month(1), 40, None, None, None, 40, 1),
        ("1", month(2), 0, 40, None, None, 40, 2),
        ("1", month(13), 50, None, 40, 1.25, 50, 2),
        ("1", month(14), 7, 50, 0, None, 57, 2),
    ]


def test_outliers_strictly_exceed_six_median_absolute_deviations(spark, tmp_path):
    # The median is 100 and the median absolute deviation (MAD) is 2, so 112 is exactly at the threshold.
    kwh_by_month = dict(
        enumerate([98, 98, 98, 98, 98, 102, 102, 102, 102, 112, 113, 0], start=1)
    )
    short_history = dict(list(kwh_by_month.items())[1:])
    zero_mad_history = dict.fromkeys(kwh_by_month, 100) | {1: 900}
    series = (
        readings("1", kwh_by_month)
        + readings("2", short_history)
        + readings("3", zero_mad_history)
    )
    assert collect_sorted_rows(
        reading_outliers(spark, write_source(tmp_path, {"readings": series}))
    ) == [
        ("1", month(11), 113, 100, 2, 6.5),
        ("1", month(12), 0, 100, 2, -50),
    ]


def test_peer_yield_distinguishes_outage_from_bad_weather(spark, tmp_path):
    kwh_by_plant = {
        1: [100, 100, 50],
        2: [200, 200, 100],
        3: [400, 400, 40],
        4: [10, 10, 5],
        5: [0, 0, 9],
    }
    tables = {
        "plants": [
            (plant, None, 20 if plant == 4 else 10, str(plant))
            for plant in kwh_by_plant
        ],
        "generation": [
            (str(unit), month(n), str(kwh))
            for unit in kwh_by_plant
            for n, kwh in enumerate(kwh_by_plant[unit], 1)
        ],
    }
    march_df = generation_peer_yield(spark, write_source(tmp_path, tables)).where(
        "month(month_start) = 3"
    )
    assert_rows_equal(
        march_df.drop("month_start").collect(),
        [
            (1, 50, 0.5, 3, 0.5, 1),
            (2, 100, 0.5, 3, 0.5, 1),
            (3, 40, 0.1, 3, 0.5, 0.2),
            (4, 5, 0.5, 1, 0.5, None),
        ],
    )


def test_degradation_fit_controls_for_seasonality(spark, tmp_path):
    monthly_kwh = [
        (month(12 * year + n), str(1000 * n * 9**year // 10**year))
        for year in (0, 2)
        for n in range(1, 13)
    ]
    generation = [("ageing", *row) for row in monthly_kwh] + [
        ("too short", *row) for row in monthly_kwh[1:]
    ]
    degradation_df = generation_degradation(
        spark, write_source(tmp_path, {"generation": generation})
    )
    assert_rows_equal(degradation_df.collect(), [("ageing", 24, 0.9)])


def test_fees_are_allocated_to_the_cent_and_rerun_overwrites_ledger(spark, tmp_path):
    tables = SUBSCRIBERS | {
        "readings": readings("1", {1: 5, 2: 5, 3: 5})
        + readings("2", {1: 5})
        + readings("3", {1: 5}),
        "plan_history": [(1, 100, "-10.00", None, "2025-03-01 00:00:00")],
        "plants": [(plant, None, None, str(plant)) for plant in (1, 2, 3)],
        "plant_links": [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (404, 3)],
        "generation": [
            ("1", month(1), "-5"),
            ("2", month(1), "1"),
            ("3", month(1), "2"),
            ("1", month(2), "0"),
        ],
    }
    source = write_source(tmp_path / "source", tables)
    settle_plant_revenue(spark, source, tmp_path)
    assert collect_sorted_rows(settle_plant_revenue(spark, source, tmp_path)) == [
        (None, month(1), 1, "10.00", "0.00"),
        (1, month(1), 1, "0.00", "0.00"),
        (1, month(2), 1, "3.34", "3.34"),
        (1, month(3), 1, "-3.34", "-3.34"),
        (2, month(1), 1, "3.33", "3.33"),
        (2, month(2), 1, "3.33", "3.33"),
        (2, month(3), 1, "-3.33", "-3.33"),
        (3, month(1), 2, "16.67", "6.67"),
        (3, month(2), 1, "3.33", "3.33"),
        (3, month(3), 1, "-3.33", "-3.33"),
    ]
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 11


def test_simulated_supply_matches_binomial_distribution_in_any_row_order(
    spark, strained, tmp_path
):
    # Each month generated 0 kWh in one year and 200 in the other, so annual supply is 200 kWh * Binomial(12, 0.5).
    generation = [
        (unit, month(n), "200" if n > 12 else "0")
        for unit in "12"
        for n in range(1, 25)
    ]
    tables = SUBSCRIBERS | {
        "plants": [(-1, None, None, "1"), (2, None, None, "2")],
        "plant_links": [(-1, 1)],
        "generation": [
            row for row in generation if row[0] == "1" or "-07-" not in row[1]
        ],
    }
    (row,) = collect_sorted_rows(
        simulate_plant_supply(spark, write_source(tmp_path / "given", tables))
    )
    shortfall_probability = (
        sum(math.comb(12, successes) for successes in range(6)) / 2**12
    )
    assert row == (
        -1,
        24,
        1200,
        1200,
        800,
        pytest.approx(shortfall_probability, abs=0.02),
    )
    reordered_source = write_source(
        tmp_path / "reordered",
        {name: rows[::-1] for name, rows in tables.items()},
        files=3,
    )
    assert collect_sorted_rows(simulate_plant_supply(strained, reordered_source)) == [
        row
    ]
