"""Test sketch error bounds on edge-case data and at cardinalities above sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import pandas as pd
import pytest

from buyerflow.operators.measures import CUSTOMER_MEASURES
from buyerflow.plans import approximate, steps
from buyerflow.plans.extracts import core_metrics
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW
from buyerflow.sources.schemas import TRANSACTIONS, normalize_types
from tests.awkward import generate_edge_case_rows
from tests.tables import write_tables


def write_high_cardinality_tables(spark, output_dir):
    """Write two months of sales with far more buyers than any sketch holds and a few heavy hitters."""
    data_dir = write_tables(output_dir, **{**generate_edge_case_rows(), "txns": []})
    txns = spark.range(300_000).selectExpr(
        "id AS txn_id",
        """CASE WHEN id % 400 = 0 THEN '' WHEN id % 20 = 0 THEN concat('heavy', int(sqrt(id) / 9))
            ELSE concat('c', pmod(hash(id), 200000)) END AS customer_id""",
        "TIMESTAMP_NTZ '2024-03-02' + make_dt_interval(pmod(hash(id, 1), 60)) AS created_at",
        "'SUCCESS' AS status",
        "pmod(hash(id, 2), 1000000) / 100 AS total_price",
        "NULL AS fees",
        "NULL AS donation_amount",
        "if(id % 7 = 0, 'shop-a', 'app') AS marketplace_name",
        "id % 37 AS variant_id",
        "created_at AS loaded_at",
    )
    normalize_types(txns, TRANSACTIONS).write.parquet(
        TRANSACTIONS.path_in(data_dir), "append"
    )
    return data_dir


@pytest.fixture(scope="module", params=["awkward", "crowd"])
def data_dir(request, spark, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    return write_high_cardinality_tables(spark, tmp_path_factory.mktemp("crowd"))


@pytest.fixture(scope="module")
def sales(spark, data_dir) -> pd.DataFrame:
    inputs = Inputs(spark, data_dir)
    df = inputs.with_category(inputs.with_platform(inputs.sales_in(DEFAULT_WINDOW)))
    columns = ("customer_id", "report_month", "platform", "category", "amount")
    return df.select(*columns).toArrow().to_pandas()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def expected_counts(group):
    return len(group), approx_count(group.customer_id.nunique())


def test_monthly_buyers(spark, data_dir, sales):
    actual = {row[0]: row[1:] for row in steps.approx_buyers(spark, data_dir).collect()}
    assert actual == {
        month: expected_counts(group) for month, group in sales.groupby("report_month")
    }


def test_segment_buyers(spark, data_dir):
    exact = core_metrics(spark, data_dir).where("txn_total > 0").collect()
    assert sorted(approximate.approx_segment_buyers(spark, data_dir).collect()) == [
        (
            row.report_month,
            row.txn_total,
            *(approx_count(row[name]) for name in CUSTOMER_MEASURES),
        )
        for row in exact
    ]


def test_breakdown_buyers(spark, data_dir, sales):
    rows = approximate.approx_breakdown_buyers(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in rows} == {
        (month, dimension, label): expected_counts(group)
        for dimension in ("platform", "category")
        for (month, label), group in sales.groupby(["report_month", dimension])
    }
    assert min(row.buyers_estimate for row in rows) >= 1


def test_period_buyers_reads_only_stored_sketches(spark, data_dir, sales, tmp_path):
    result = approximate.approx_period_buyers(spark, data_dir, output_dir=str(tmp_path))
    assert all(str(tmp_path) in file for file in result.inputFiles())
    period_start_fns = {
        "quarter": lambda month: date(month.year, (month.month - 1) // 3 * 3 + 1, 1),
        "year": lambda month: date(month.year, 1, 1),
        "window": lambda month: DEFAULT_WINDOW.start,
    }
    assert {row[:3]: row[3:] for row in result.collect()} == {
        (grain, start, platform): expected_counts(group)
        for grain, get_start in period_start_fns.items()
        for start, period in sales.groupby(sales.report_month.map(get_start))
        for platform, group in [(None, period), *period.groupby("platform")]
    }


def test_month_overlap(spark, data_dir, sales):
    buyers = {
        month: set(group.customer_id) for month, group in sales.groupby("report_month")
    }
    rows = sorted(approximate.approx_month_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers), 2))
    for row in rows:
        base = buyers[row.base_month]
        later = buyers[row.later_month]
        assert row.base_buyers == approx_count(len(base))
        assert abs(row.shared_buyers - len(base & later)) <= max(
            2, 0.03 * len(base | later)
        )
        assert 0 <= row.shared_buyers <= row.base_buyers


def test_amount_quantiles(spark, data_dir, sales):
    groups = sales.dropna(subset="amount").groupby(["report_month", "platform"])
    rows = approximate.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups.get_group(row[:2]).amount)
        assert row.priced_purchases == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_heavy_buyers(spark, data_dir, sales):
    rows = approximate.approx_heavy_buyers(spark, data_dir).collect()
    for month, group in sales.groupby("report_month"):
        counts = group.customer_id.value_counts()
        purchases = len(group)
        reported = {row.customer_id: row for row in rows if row.report_month == month}
        assert set(counts[counts >= 0.001 * purchases].index) <= reported.keys()
        for customer, row in reported.items():
            assert row.month_purchases == purchases
            assert counts[customer] >= 0.0005 * purchases
            assert abs(row.purchases_estimate - counts[customer]) <= 0.0005 * purchases
