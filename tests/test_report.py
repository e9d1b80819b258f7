"""Test the monthly report on a synthetic dataset small enough to verify by hand."""

import csv
import logging
from dataclasses import replace
from datetime import date, datetime
from math import inf

import pytest
from pyspark.sql import functions as F

from buyerflow import LabelMap, ReportSettings, ReportWindow
from buyerflow.operators.metrics import add_dormant_pool_sizes
from buyerflow.plans.extracts import category_breakdown, raw_category_breakdown
from buyerflow.plans.inputs import Inputs
from buyerflow.plans.steps import breakdown_share
from buyerflow.sources.csv_report import report_csv
from buyerflow.sources.files import FileSystem
from tests.tables import label_rows, product, registration, txn, write_tables

PLATFORMS = {
    "shop-a": "partner",
    "shop-b": "partner",
    "app": "app",
    "fax": 'Fax, "old" ü',
}
CATEGORIES = {"gaming": "gaming", "gsm": "gsm"}
WINDOW = ReportWindow(date(2024, 1, 1), date(2024, 6, 1))
SETTINGS = ReportSettings(WINDOW, LabelMap(PLATFORMS), LabelMap(CATEGORIES))

SAMPLE_TABLES = {
    "registrations": [
        registration("a", "2024-01-05"),
        registration("a", "2024-02-10"),
        registration("b", "2023-12-20"),
        registration("c", "2023-10-01"),
        registration("d", "2023-10-15"),
        registration("e", "2023-10-20"),
        registration("g", "2024-03-03"),
        registration("h", "2024-01-09"),
        registration("i", "2023-11-11"),
    ],
    "txns": [
        txn("d", "2023-10-16", 10),
        txn("e", "2023-10-21", 10),
        txn("d", "2023-12-31 23:59:59", 20),
        txn("d", "2024-01-01 00:00:00", 40),
        txn("a", "2024-01-06", 100, fees=5, marketplace_name="shop-a"),
        txn("b", "2024-01-10", 200, fees=0, marketplace_name="shop-a", variant_id=2),
        txn("c", "2024-01-11", 300, variant_id=3),
        txn("e", "2024-01-12", 100, marketplace_name="kiosk", variant_id=9),
        txn("h", "2024-01-13", 999, status="FAILED"),
        txn(
            "a",
            "2024-01-20",
            50,
            donation_amount=5,
            marketplace_name="shop-b",
            variant_id=2,
        ),
        txn("f", "2024-02-02", 70, marketplace_name=None, variant_id=4),
        txn("g", "2024-02-03", 50),
        txn("a", "2024-02-29", 80, marketplace_name="shop-a"),
        txn("g", "2024-03-04", 30),
        txn("b", "2024-03-05", 90, variant_id=2),
        txn("a", "2024-05-07", 60, marketplace_name="shop-b"),
        txn("a", "2024-06-01 00:00:00", 500),
    ],
    "products": [
        product(1, "gaming"),
        product(2, "gsm"),
        product(3, "concerts"),
        product(4, None),
    ],
    "platform_map": label_rows(PLATFORMS),
    "category_map": label_rows(CATEGORIES),
}


def to_alternate_schema(df, time_column, time_zone):
    """Replace `customer_id` with an integer `buyer` column and make timestamps timezone-aware."""
    zoned_timestamp = F.expr(f"timestamp(string({time_column}) || ' {time_zone}')")
    overrides = {time_column: zoned_timestamp, "buyer": F.ascii("customer_id")}
    return df.withColumns(overrides).drop("customer_id")


def test_duplicate_products_inflate_sales_only_under_legacy_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **{**SAMPLE_TABLES, "products": [product(1, "gaming")] * 2}
    )

    def get_january_gaming_totals(job):
        rows = job(spark, data_dir, WINDOW).collect()
        return next(row[2:] for row in rows if row[:2] == (WINDOW.start, "gaming"))

    assert get_january_gaming_totals(category_breakdown) == (145, 2, 2)
    assert get_january_gaming_totals(raw_category_breakdown) == (290, 4, 2)


def test_non_buyer_pool_may_be_negative(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **{**SAMPLE_TABLES, "registrations": SAMPLE_TABLES["registrations"][:-2]},
    )
    pools = add_dormant_pool_sizes(Inputs(spark, data_dir).monthly(WINDOW)).orderBy(
        "report_month"
    )
    assert [row.cumulative_non_buyers for row in pools.collect()] == [2, 0, -2, -1, -1]


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (date(2024, 1, 2), date(2024, 3, 1)),
        (date(2024, 1, 1), date(2024, 2, 29)),
        (datetime(2024, 1, 1, 12), date(2024, 3, 1)),
        (date(2024, 3, 1), date(2024, 3, 1)),
    ],
)
def test_window_must_be_whole_months(start, end):
    with pytest.raises(ValueError, match="window"):
        ReportWindow(start, end)
