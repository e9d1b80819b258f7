"""Test the query plan properties that the jobs rely on to scale."""

import re

import pytest

from buyerflow.catalog import discover_jobs
from buyerflow.definitions import load_sql_definitions
from tests.comparing import assert_same_table, run_sql
from tests.measuring import measured_work
from tests.tables import label_rows, txn, write_tables

LABEL_SET_JOBS = ["platform_retention", "platform_overlap", "category_affinity"]


@pytest.fixture
def executed_plan(spark, spark_conf, awkward_dir):
    spark_conf("spark.sql.maxMetadataStringLength", 1000)

    def get_plan(name):
        result = discover_jobs()[name](spark, awkward_dir)
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
        return plan.split("== Initial Plan ==")[0]

    return get_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(executed_plan):
    (scan,) = re.findall(
        r"FileScan .*txns\.parquet.*", executed_plan("approx_month_overlap")
    )
    assert "EqualTo(status,SUCCESS)" in scan
    assert "GreaterThanOrEqual(created_at,2024-01-01" in scan
    assert "LessThan(created_at,2026-04-01" in scan
    assert scan.endswith(
        "struct<customer_id:string,created_at:timestamp_ntz,status:string>"
    )


@pytest.mark.parametrize(
    "name", ["classified_purchases", "acquisition_quality", "failed_payment_recovery"]
)
def test_hot_key_splitting_scans_transactions_at_most_twice(
    spark, spark_conf, tmp_path, name
):
    # Simulate customers being too large to broadcast while the product catalog still fits.
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    txns = [
        txn(f"c{n % 3}", "2024-05-05", status=("SUCCESS", "FAILED")[n % 2])
        for n in range(999)
    ]
    data_dir = write_tables(tmp_path / "data", txns=txns)
    with measured_work(spark, tmp_path) as metrics:
        discover_jobs()[name](spark, data_dir).collect()
    assert metrics.rows_read // len(txns) == 2


@pytest.mark.parametrize(("name", "fewer"), [*((job, 300) for job in LABEL_SET_JOBS)])
def test_plan_size_is_independent_of_label_count(spark, tmp_path, name, fewer):
    def count_plan_nodes(n_labels):
        labels = label_rows({f"raw-{n}": f"label-{n}" for n in range(n_labels)})
        data_dir = write_tables(
            tmp_path / str(n_labels), category_map=labels, platform_map=labels
        )
        plan = discover_jobs()[name](spark, data_dir)._jdf.queryExecution().analyzed()
        return plan.toJSON().count('"class"')

    assert count_plan_nodes(fewer) == count_plan_nodes(1000)


@pytest.mark.parametrize("name", LABEL_SET_JOBS)
def test_label_set_array_fallback_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("buyerflow.functions.label_sets.MAX_MASKED_LABELS", 0)
    expected = run_sql(load_sql_definitions()[name], awkward_dir)
    assert_same_table(discover_jobs()[name](spark, awkward_dir), expected)
