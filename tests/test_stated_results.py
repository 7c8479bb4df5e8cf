"""Compare every report that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newsweir.expected import list_expected_reports
from newsweir.reports import all_reports
from newsweir.scratch import tidy
from tests.building import LARGE_SCALE_SETTINGS, settings
from tests.comparing import Result, assert_matches_sql

REPORTS = all_reports()

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_selected_reports(request, spark, data_dir):
    """Concurrently run the reports needed by the selected tests that use the calling fixture."""

    def run_report(name):
        with tidy():
            return Result.of(REPORTS[name](spark, data_dir))

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_report, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_reports(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return run_selected_reports(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_awkward_as_if_huge(request, spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr("newsweir.operators.pairs.TILE", 64)
        return run_selected_reports(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_reports(request, spark, empty_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(on_empty, empty_dir, name):
    result = on_empty[name].result()
    if name in list_expected_reports():
        assert_matches_sql(result, name, empty_dir)
    else:
        assert result.rows == []
