"""Check that plans match their reference SQL, where defined, and that all plans handle empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from netsluice.plans import all_plans
from tests.support import assert_same_rows, run_sql, force_large_input_paths

PLANS = all_plans()
SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


def run_selected_plans(request, spark, data_dir):
    """Run plans concurrently for the selected tests that use the calling fixture."""

    def run_plan(name):
        return PLANS[name](spark, data_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_plan, name)
            for name in sorted(
                {item.callspec.params["name"] for item in selected_tests}
            )
        }


@pytest.fixture(scope="module", params=["given", "awkward"])
def runs(request, spark, data_root, awkward_dir):
    data_dir = str(data_root / "sf0.01") if request.param == "given" else awkward_dir
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "awkward":
            force_large_input_paths(monkeypatch)
        return data_dir, run_selected_plans(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_plans(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_reference_sql(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    expected = run_sql(data_dir, SQL[name])
    assert result.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(empty_runs, name):
    expected_counts = {
        "resume_after_backlog": 12,
        "flow_count": 1,
        "forecast_hourly_bytes": 48,
        "ingest_restart_resume": 4,
    }
    assert len(empty_runs[name].result()) == expected_counts.get(name, 0)
