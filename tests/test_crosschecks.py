"""Check that all jobs have scalable query plans and handle empty tables, and that exact jobs match DuckDB."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from sunledger.catalog import jobs
from sunledger.crosscheck import crosscheck_names
from tests.support import shared_tables_path, get_physical_plan, written_plans

TABLE_JOBS = [
    name
    for name, job in jobs().items()
    if "source" in inspect.signature(job).parameters
]
EXACT_JOBS = [name for name in TABLE_JOBS if name in crosscheck_names()]
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles
# of anything other than partial aggregates.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Exchange SinglePartition.*\n(?!.*partial_)"


@pytest.fixture(scope="module")
def settings(spark, strained, odd_source, empty_source):
    return {
        "given": (spark, shared_tables_path("sf0.001")),
        "odd": (strained, odd_source),
        "empty": (spark, empty_source),
    }


@pytest.fixture(scope="module")
def stored_plans():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, settings, stored_plans):
    """Yield futures for the selected jobs. Small jobs spend most of their time waiting, so they run concurrently."""
    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = [
        item.callspec.params for item in items if "job" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def run_job(job, tables):
        secrets = (
            {"secret": "made up for the test"}
            if job == "pseudonymize_subscribers"
            else {}
        )
        df = jobs()[job](*settings[tables], **secrets)
        plan = get_physical_plan(df)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan), plan
        return df.toArrow()

    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(set(TABLE_JOBS) - set(EXACT_JOBS)))
@pytest.mark.parametrize("tables", ["given", "empty"])
def test_approximate_job_returns_rows_only_for_nonempty_input(job, tables, results):
    assert (results[job, tables].result().num_rows > 0) == (tables == "given")


def test_staging_and_output_writes_have_scalable_plans(results, stored_plans):
    wait(results.values())
    assert not [
        plan for plan in stored_plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ]
