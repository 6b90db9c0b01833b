"""Tests for analytics jobs on a small portfolio with hand-calculated results. Names and tax IDs are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sunledger.catalog import jobs
from tests.support import assert_rows_equal, write_source

DEC = "2024-12-01"
JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = (
    f"2025-{month:02d}-01" for month in range(1, 9)
)
OLD_HALF = "Semestre_2_2024"
NEW_HALF = "Semestre_1_2025"

PORTFOLIO = {
    "beneficiaries": [
        (1, "11111111111#1001", "111.111.111-11", "Ana", 1, 1),
        (2, "11111111111#2002", "11111111111", "Ana", 2, 1),
        (3, "3003", "22222222000122", "Bar", 1, 2),
        (4, "9#30#03", "123", "Caio", 9, None),
        (5, None, None, None, None, 7),
    ],
    "readings": [
        ("1001", DEC, "150", None),
        ("1001", JAN, "70,9", "10,9"),
        ("1001", FEB, "90", None),
        ("1001", MAR, "60", None),
        ("1001", APR, "N/D", "5"),
        ("1001", MAY, "0", None),
        ("2002", JAN, "100", None),
        ("2002", JAN, "100", None),
        ("2002", "2025-01-15", "50", None),
        ("2002", JUL, "100", None),
        ("3003", JAN, "100", None),
        ("01001", JAN, "5", None),
        ("2012", None, "5", None),
        (None, JAN, "5", None),
    ],
    "plans": [
        (1, 100, "60.00", "20.00"),
        (2, 200, "100.00", "10.00"),
        (3, 300, "100.00", None),
    ],
    "plan_history": [
        (1, 80, "40.00", "20.00", "2025-02-01 08:00:00"),
        (1, 80, "40.00", "20.00", "2025-02-02 08:00:00"),
        (1, 120, None, "20.00", "2025-02-10 08:00:00"),
        (1, 110, "70.00", "20.00", "2025-02-10 08:00:00"),
        (1, 999, "9.00", None, None),
        (2, 200, "100.00", "10.00", "2024-05-01 00:00:00"),
        (8, 1, "1.00", None, "2024-01-01 00:00:00"),
        (None, 1, "1.00", None, "2024-01-01 00:00:00"),
    ],
    "plants": [(1, "A", 10, "U1"), (2, "B", 20, "U2"), (3, "C", None, None)],
    "plant_links": [(1, 1), (2, 1), (1, 2), (1, 2), (2, 3), (9, 3), (1, None)],
    "partners": [(1, "North"), (2, "South")],
    "tariffs": [
        (10, 2024, 2, "0.55"),
        (10, 2025, 1, "0.8"),
        (10, 2025, 3, "0.1"),
        (20, 2024, 2, "1"),
        (20, 2025, 1, "0.6"),
    ],
    "quota_overrides": [(2, 50), (3, None), (77, 5)],
    "generation": [
        ("U1", JAN, "300"),
        ("U1", "2025-01-20", "100"),
        ("U1", FEB, "200"),
        ("U2", JAN, "200"),
        ("U2", MAR, "x"),
        ("U9", JAN, "1"),
    ],
    "reading_changes": [
        (1, "1001", JAN, "upsert", "85", None, "2025-09-02 00:00:00"),
        (2, "2002", "2025-07-09", "delete", None, None, "2025-09-02 00:00:00"),
        (3, "1001", APR, "upsert", "7", None, "2025-09-02 00:00:00"),
        (4, "3003", JAN, "upsert", "100", None, "2025-09-02 00:00:00"),
        (5, "1001", JAN, "delete", None, None, "2025-09-01 00:00:00"),
    ],
}


def balanced_quotas():
    """Compute the expected allocations. Only subscriber 1 spans both plants; the others add fixed loads of 50 and 100 kWh."""
    plant_1_kwh = 50
    for _ in range(10):
        weights = plant_1_kwh / ((50 + plant_1_kwh) / 300), (100 - plant_1_kwh) / (
            (200 - plant_1_kwh) / 200
        )
        plant_1_kwh = 100 * weights[0] / sum(weights)
    loads = (50 + plant_1_kwh) / 300, (200 - plant_1_kwh) / 200
    return [
        (1, 1, plant_1_kwh, loads[0]),
        (1, 2, 100 - plant_1_kwh, loads[1]),
        (2, 1, 50, loads[0]),
        (3, 2, 100, loads[1]),
    ]


def make_bridge_row(partner_id, month, opening, new=0, returning=0, lapsed=0):
    amounts = (
        opening,
        new,
        returning,
        0,
        0,
        lapsed,
        opening + new + returning + lapsed,
    )
    return (partner_id, month, *(f"{amount}.00" for amount in amounts))


EXPECTED_RESULTS = {
    "restatement_deltas": [
        ("1001", JAN, 80, 85, 5, "changed"),
        ("1001", APR, None, 7, 7, "added"),
        ("2002", JUL, 100, None, -100, "removed"),
    ],
    "broken_references": [
        ("beneficiaries", "partners", 5, 1, 1, 1),
        ("beneficiaries", "plans", 5, 1, 1, 1),
        ("generation", "plants", 6, 0, 1, 1),
        ("plan_history", "plans", 8, 1, 1, 1),
        ("plant_links", "beneficiaries", 7, 1, 0, 0),
        ("plant_links", "plants", 7, 0, 1, 1),
        ("plants", "tariffs", 3, 1, 0, 0),
        ("quota_overrides", "beneficiaries", 3, 0, 1, 1),
        ("readings", "beneficiaries", 14, 1, 2, 2),
    ],
    "tariff_coverage": [
        (10, 2024, 2, 1, 1, "ok", None),
        (10, 2025, 1, 8, 1, "ok", "0.5500"),
        (10, 2025, 2, 1, 0, "missing", "0.8000"),
        (20, 2024, 2, 1, 1, "ok", None),
        (20, 2025, 1, 6, 1, "ok", "1.0000"),
    ],
    "plan_audit_drift": [
        (1, "differs", "2025-02-10 08:00:00", True, True, False),
        (3, "no_history", None, None, None, None),
        (8, "no_plan", "2024-01-01 00:00:00", None, None, None),
    ],
    "repeated_readings": [("2002", JAN, 3, 2, 50, 100, True)],
    "reading_gaps": [("1001", APR, APR, 1), ("2002", FEB, JUN, 5)],
    "subscriber_register_audit": [
        (3, "no_separator", "3003"),
        (3, "shared_installation", "3003"),
        *(
            (4, issue, "3003")
            for issue in (
                "bad_tax_id",
                "extra_separator",
                "shared_installation",
                "tax_id_mismatch",
            )
        ),
        (5, "bad_tax_id", None),
        (5, "no_installation", None),
    ],
    "recover_unmatched_installations": [
        ("01001", 1, "1001", 0, 1),
        ("2012", 2, "2002", 1, 1),
    ],
    "double_counted_energy": [
        ("1001", DEC, 1, 2, 1, 2, 150, 300, 150),
        ("1001", JAN, 1, 2, 1, 2, 80, 160, 80),
        ("1001", FEB, 1, 2, 1, 2, 90, 180, 90),
        ("1001", MAR, 1, 2, 1, 2, 60, 120, 60),
        ("1001", MAY, 1, 2, 1, 2, 0, 0, 0),
        ("2002", JAN, 3, 6, 1, 1, 250, 500, 250),
    ],
    "statement_version_diff": [
        (1, FEB, 100, 120, "60.00", "60.00", -20, -60),
        (2, JAN, 200, 200, "100.00", "100.00", 200, -700),
    ],
    "best_fit_plan": [
        (1, 58, 1, 100, "60.00", "0.00"),
        (2, 175, 3, 300, "100.00", "0.00"),
        (3, 100, 1, 100, "60.00", "0.00"),
        (4, 100, 1, 100, "60.00", None),
    ],
    "cohort_retention": [
        *(
            (DEC, month_offset, 1, active, active)
            for month_offset, active in enumerate([1, 1, 1, 1, 0, 0, 0, 0])
        ),
        *(
            (JAN, month_offset, 3, active, active / 3)
            for month_offset, active in enumerate([3, 0, 0, 0, 0, 0, 1])
        ),
    ],
    "delivery_percentiles": [
        (1, 2024, 1, 1.5, 1.5, 1.5),
        (1, 2025, 6, 0, 0.6, 1.25),
        (2, 2025, 1, 1, 1, 1),
    ],
    "discount_gap": [
        (
            1,
            NEW_HALF,
            14,
            4,
            1,
            (8 * 20 + 6 * 10) / 14,
            (3 * 25 + 7 * 37.5 + 16.67) / 14,
            "20.00",
        ),
        (1, OLD_HALF, 2, 1, 1, 20, 20, "20.00"),
        (2, NEW_HALF, 1, 1, 1, 20, 0, "20.00"),
    ],
    "holder_annual_summary": [
        ("11111111111", 2024, "person", 1, 1, 150, 100, 50, "60.00"),
        ("11111111111", 2025, "person", 2, 6, 580, 820, -140, "440.00"),
        ("22222222000122", 2025, "company", 1, 1, 100, 100, 0, "60.00"),
    ],
    "partner_rollup": [
        ("partner", 1, None, None, 16, 2, 2, 1260, 100, 880),
        ("partner", 2, None, None, 1, 1, 1, 100, 0, 0),
        ("semester", 1, 2024, OLD_HALF, 2, 1, 2, 300, 100, 0),
        ("semester", 1, 2025, NEW_HALF, 14, 2, 2, 960, 0, 880),
        ("semester", 2, 2025, NEW_HALF, 1, 1, 1, 100, 0, 0),
        ("total", None, None, None, 17, 3, 2, 1360, 100, 880),
        ("year", 1, 2024, None, 2, 1, 2, 300, 100, 0),
        ("year", 1, 2025, None, 14, 2, 2, 960, 0, 880),
        ("year", 2, 2025, None, 1, 1, 1, 100, 0, 0),
    ],
    "plan_versions": [
        (1, 1, 80, "40.00", "20.00", "2025-02-01 08:00:00", "2025-02-10 08:00:00"),
        (1, 2, 120, None, "20.00", "2025-02-10 08:00:00", None),
        (2, 1, 200, "100.00", "10.00", "2024-05-01 00:00:00", None),
        (8, 1, 1, "1.00", None, "2024-01-01 00:00:00", None),
    ],
    "resolve_plan_terms": [
        (1, DEC, 1, 100, "60.00", "20.00", False, "0.60"),
        (1, JAN, 2, 100, "60.00", "20.00", False, "0.60"),
        (1, FEB, 1, 120, "60.00", "20.00", True, "0.50"),
        *(
            (1, month, 1, 100, "60.00", "20.00", False, "0.60")
            for month in (MAR, APR, MAY)
        ),
        *((2, month, 1, 200, "100.00", "10.00", False, "0.50") for month in (JAN, JUL)),
    ],
    "revenue_bridge": [
        make_bridge_row(1, DEC, 0, new=60),
        make_bridge_row(1, JAN, 60, new=100),
        make_bridge_row(1, FEB, 160, lapsed=-100),
        make_bridge_row(1, MAR, 60),
        make_bridge_row(1, APR, 60, lapsed=-60),
        make_bridge_row(1, MAY, 0, returning=60),
        make_bridge_row(1, JUN, 60, lapsed=-60),
        make_bridge_row(1, JUL, 0, returning=100),
        make_bridge_row(1, AUG, 100, lapsed=-100),
        make_bridge_row(2, JAN, 0, new=60),
        make_bridge_row(2, FEB, 60, lapsed=-60),
    ],
    "subscriber_directory": [
        (1, "1001", "North", 100, 100, [1, 2], [10, 20]),
        (2, "2002", "North", 200, 50, [1], [10]),
        (3, "3003", "South", 100, 100, [2], [20]),
        (4, "3003", None, None, None, [], []),
        (5, None, None, None, None, [], []),
    ],
    "subscriber_savings": [
        (1, 2024, 1, 150, "82.5000", "60.00", "22.5000"),
        (1, 2025, 4, 230, "138.0000", "240.00", "-102.0000"),
        (2, 2025, 1, 250, "200.0000", "100.00", "100.0000"),
        (3, 2025, 1, 100, "60.0000", "60.00", "0.0000"),
    ],
    "tariff_change_impact": [
        (10, 2025, 1, "0.5500", "0.8000", 2, 0, 1),
        (20, 2025, 1, "1.0000", "0.6000", 2, 2, 0),
    ],
    "installation_month_energy": [
        ("01001", JAN, 1, 5, 0, 5),
        ("1001", DEC, 1, 150, 0, 150),
        ("1001", JAN, 1, 70, 10, 80),
        ("1001", FEB, 1, 90, 0, 90),
        ("1001", MAR, 1, 60, 0, 60),
        ("1001", MAY, 1, 0, 0, 0),
        ("2002", JAN, 3, 250, 0, 250),
        ("2002", JUL, 1, 100, 0, 100),
        ("3003", JAN, 1, 100, 0, 100),
    ],
    "subscriber_month_variance": [
        (1, DEC, 150, 100, "60.00", 50),
        (1, JAN, 80, 100, "60.00", -20),
        (1, FEB, 90, 120, "60.00", -30),
        (1, MAR, 60, 100, "60.00", -40),
        (1, MAY, 0, 100, "60.00", 0),
        (2, JAN, 250, 200, "100.00", 50),
        (2, JUL, 100, 200, "100.00", -100),
        (3, JAN, 100, 100, "60.00", 0),
    ],
    "subscriber_year_grid": [
        (1, 2024, *[None] * 11, 150, None, 50),
        (1, 2025, 80, 90, 60, None, 0, *[None] * 7, -90, None),
        (2, 2025, 250, *[None] * 5, 100, *[None] * 5, 50, -100),
        (3, 2025, 100, *[None] * 11, 0, None),
    ],
    "credit_balance": [
        (1, DEC, 50, 50, 50, 0),
        (1, JAN, -20, 30, 30, 0),
        (1, FEB, -30, 0, 0, 0),
        (1, MAR, -40, -40, 0, 40),
        (1, MAY, 0, -40, 0, 0),
        (2, JAN, 50, 50, 50, 0),
        (2, JUL, -100, -50, 0, 50),
        (3, JAN, 0, 0, 0, 0),
    ],
    "shortfall_streaks": [(1, JAN, MAR, 3, 90)],
    "top_shortfalls": [
        (1, NEW_HALF, 1, 2, "2002", 700, 1),
        (1, NEW_HALF, 2, 1, "1001", 90, 3),
        (2, NEW_HALF, 1, 1, "1001", 90, 3),
    ],
    "plant_energy_balance": [
        (1, DEC, None, 150, 1, None),
        (1, JAN, 400, 330, 2, 70),
        (1, FEB, 200, 90, 1, 110),
        (1, MAR, None, 60, 1, None),
        (1, MAY, None, 0, 1, None),
        (1, JUL, None, 100, 1, None),
        (2, DEC, None, 150, 1, None),
        (2, JAN, 200, 180, 2, 20),
        (2, FEB, None, 90, 1, None),
        (2, MAR, None, 60, 1, None),
        (2, MAY, None, 0, 1, None),
    ],
    "plant_subscription_load": [
        (1, 2, 100, 300, 1 / 3),
        (2, 2, 150, 200, 0.75),
        (3, 0, 0, None, None),
    ],
    "allocation_shares": [
        (1, 1, 100, "50.0000"),
        (1, 2, 50, "50.0000"),
        (2, 1, 100, "33.3333"),
        (2, 3, 100, "66.6667"),
    ],
    "balance_shared_quotas": balanced_quotas(),
    "plant_sharing_groups": [(1, 1, 2, 3), (2, 1, 2, 3), (3, 3, 1, 0)],
    "subscriber_identity_groups": [
        (1, 1, 2, 1, 2),
        (2, 1, 2, 1, 2),
        (3, 3, 2, 1, 1),
        (4, 3, 2, 1, 1),
        (5, 5, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a result future for each selected job. Jobs run concurrently because small ones spend most time waiting."""
    source = write_source(tmp_path_factory.mktemp("portfolio"), PORTFOLIO)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda name: jobs()[name](spark, source).collect(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(job, results):
    assert_rows_equal(results[job].result(), EXPECTED_RESULTS[job])
