"""Verify that each job with a SQL definition returns the same result as its SQL query."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from buyerflow import ReportWindow
from buyerflow.catalog import discover_jobs
from buyerflow.definitions import load_sql_definitions
from buyerflow.operators.purchases import filter_report_window
from tests.comparing import assert_same_table, run_sql

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()


def assert_as_defined(spark, name, data_dir):
    assert_same_table(JOBS[name](spark, data_dir), run_sql(DEFINITIONS[name], data_dir))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core on small inputs."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_equals_its_definition
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, data): pool.submit(
                assert_as_defined, spark, name, request.getfixturevalue(data)
            )
            for name, data in selected_cases
        }


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_equals_its_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "category_year_over_year",
        "core_metrics",
        "daily_sales_anomalies",
        "late_row_restatement",
        "month_to_date_pacing",
        "platform_retention",
        "reactivation_by_gap",
        "rolling_active_buyers",
        "segment_transitions",
    ],
)
def test_narrower_report_window_uses_prior_history(spark, sample_dir, name):
    window = ReportWindow(date(2025, 3, 1), date(2025, 6, 1))
    full_df = JOBS[name](spark, sample_dir)
    expected_df = filter_report_window(full_df, window, full_df.columns[0])
    assert_same_table(JOBS[name](spark, sample_dir, window), expected_df)
