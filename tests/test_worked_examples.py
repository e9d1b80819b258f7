"""Tests for analytics jobs on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from buyerflow.catalog import discover_jobs
from tests.tables import change, label_rows, product, registration, txn, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(name, where="true", **tables):
        rows = (
            discover_jobs()[name](spark, write_tables(tmp_path, **tables))
            .filter(where)
            .collect()
        )
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    return run_job


def test_lifecycle_projection(result_of):
    monthly_txns = [
        txn("a", datetime(2025 + month // 12, month % 12 + 1, 5)) for month in range(15)
    ]
    rows = result_of(
        "lifecycle_projection",
        txns=[*monthly_txns, txn("c", "2026-02-10")],
        registrations=[
            registration("b", "2025-01-01"),
            registration("c", "2026-01-10"),
        ],
    )
    # One of 13 transitions from "waiting" was to "first"; one new customer joined in 12 months.
    april_counts = {
        state: customers
        for month, state, customers in rows
        if month == date(2026, 4, 1)
    }
    assert april_counts == pytest.approx(
        {
            "waiting": 12 / 13 + 1 / 12,
            "first": 1 / 13,
            "retained": 1,
            "reactivated": 0,
            "lapsed": 1,
        }
    )
    assert (date(2026, 5, 1), "lapsed", pytest.approx(1 + 1 / 13)) in rows
    assert sum(customers for *_, customers in rows[-5:]) == pytest.approx(3 + 24 / 12)


def test_late_row_restatement(result_of):
    assert result_of(
        "late_row_restatement",
        "report_month < '2024-03-01'",
        txns=[
            txn("a", "2024-01-20", 10, loaded_at="2024-03-05"),
            txn("a", "2024-02-10", 20),
            txn("b", "2024-02-28", 5, loaded_at="2024-03-01 00:00:00"),
        ],
        registrations=[
            registration("a", "2024-02-01"),
            registration("a", "2024-01-02", loaded_at="2024-03-09"),
        ],
    ) == [
        (JANUARY, "at_close", 0, 0, 0, 0, 0, 0),
        (JANUARY, "final", 10, 1, 1, 1, 0, 1),
        (FEBRUARY, "at_close", 20, 1, 1, 1, 0, 1),
        (FEBRUARY, "final", 25, 2, 2, 1, 1, 0),
    ]


def test_second_purchase_survival(result_of):
    purchases = {
        "back after 10 days": [
            "2026-01-01",
            "2026-01-01 18:00:00",
            "2026-01-11",
            "2026-01-12",
        ],
        "also after 10": ["2026-02-01", "2026-02-11"],
        "back after 30": ["2026-01-01", "2026-01-31"],
        "seen for 5 days": ["2026-03-26", "2026-04-01"],
        "seen for 30 days": ["2026-03-01"],
        "too early": ["2023-12-31", "2026-01-02"],
    }
    txns = [
        txn(customer, ts)
        for customer, timestamps in purchases.items()
        for ts in timestamps
    ]
    assert result_of("second_purchase_survival", txns=txns) == [
        (date(2026, 1, 1), 10, 4, 2, pytest.approx(0.5)),
        (date(2026, 1, 1), 30, 2, 1, pytest.approx(0.25)),
    ]


def test_revenue_concentration(result_of):
    jan_txns = [
        txn(buyer, "2024-01-05", price)
        for buyer, price in zip("abcc", (10, 30, 25, 35))
    ]
    assert result_of(
        "revenue_concentration", txns=[*jan_txns, txn("a", "2024-02-05", -5)]
    ) == [
        (
            JANUARY,
            3,
            100,
            *map(pytest.approx, (0.6, 0.6, 0.6, (2 * 60 - 2 * 10) / 300)),
        ),
        (FEBRUARY, 1, -5, None, None, None, None),
    ]


def test_rfm_scores(result_of):
    txns = [
        txn("a", "2026-03-31", 10),
        txn("b", "2024-01-01", 4),
        txn("b", "2026-03-01", 6),
        txn("c", "2026-03-01", 50),
        txn("c", "2026-04-01", 99),
    ]
    assert result_of("rfm_scores", txns=txns) == [
        ("a", 1, 1, 10, 4, 1, 1),
        ("b", 31, 2, 10, 1, 4, 1),
        ("c", 31, 1, 50, 1, 1, 4),
    ]


def test_cube_counts_distinct_buyers_in_every_subtotal(result_of):
    assert result_of(
        "segment_platform_category_cube",
        txns=[
            txn("a", "2024-01-05", 10),
            txn("a", "2024-01-06", 5, marketplace_name="kiosk"),
        ],
        products=[product(1, "gaming")],
        platform_map=label_rows({"app": "app"}),
        category_map=label_rows({"gaming": "games"}),
    ) == [
        (JANUARY, segment, platform, category, revenue, purchases, 1)
        for segment in ("unknown", None)
        for platform, revenue, purchases in (
            ("Other", 5, 1),
            ("app", 10, 1),
            (None, 15, 2),
        )
        for category in ("games", None)
    ]


def test_person_buyer_flows(result_of):
    assert result_of(
        "person_buyer_flows",
        "report_month = '2024-02-01'",
        txns=[txn("a", "2024-01-05"), txn("c", "2024-01-05"), txn("b", "2024-02-05")],
        registrations=[
            registration(account, "2023-01-01", phone_hash="same") for account in "ab"
        ],
    ) == [(FEBRUARY, 1, 2, 0, 1, 0, 1, 0, 50, None, 0)]


def test_settlement_impact(result_of):
    assert result_of(
        "settlement_impact",
        txns=[
            txn("a", "2024-01-05", 10, txn_id=1),
            txn("a", "2024-01-06", 20, txn_id=2, status="PENDING"),
            txn("a", "2024-01-07", 40, txn_id=3),
        ],
        txn_status_changes=[
            change(1, 1, "REFUNDED", "2024-02-01"),
            change(2, 2, "SUCCESS", "2024-02-02"),
            change(3, 2, "FAILED", "2024-02-01"),
        ],
    ) == [(JANUARY, 2, 1, 1, 2, 50, 20, 10, 60)]


def test_net_revenue_retention(result_of):
    prior_txns = [
        txn(buyer, "2023-01-05", price) for buyer, price in zip("abc", (100, 50, 50))
    ]
    current_txns = [
        txn(buyer, "2024-01-05", price) for buyer, price in zip("abd", (150, 20, 999))
    ]
    rows = result_of(
        "net_revenue_retention",
        "report_month = '2024-01-01'",
        txns=prior_txns + current_txns,
    )
    assert rows == [(JANUARY, 3, 200, 170, 120, 85, 60)]


def test_buying_frequency(result_of):
    purchases = [("a", 5, 10), ("a", 5, 10), ("b", 9, 20), ("c", 5, 30), ("c", 6, 30)]
    txns = [
        txn(buyer, datetime(2024, 1, day), price) for buyer, day, price in purchases
    ]
    assert result_of("buying_frequency", txns=txns) == [
        (JANUARY, 1, 2, 40, 66.67, 40),
        (JANUARY, 2, 1, 60, 33.33, 60),
    ]


def test_category_price_volume(result_of):
    jan_txns = [
        txn("a", "2024-01-05", p, variant_id=v) for v, p in [(1, 10), (1, 10), (2, 7)]
    ]
    feb_txns = [
        txn("a", "2024-02-05", p, variant_id=v) for v, p in [*[(1, 12)] * 3, (3, 4)]
    ]
    assert result_of(
        "category_price_volume", "report_month = '2024-02-01'", txns=jan_txns + feb_txns
    ) == [(FEBRUARY, "Other", 27, 10, 6, 4, 7, 40)]


def test_checkout_sessions(result_of):
    timestamps = [
        "2024-01-31 23:45:00",
        "2024-02-01 00:15:00",
        "2024-02-01 00:45:00.000001",
    ]
    first_ts, second_ts, third_ts = map(datetime.fromisoformat, timestamps)
    txns = [
        txn("a", first_ts, 10, status="FAILED"),
        txn("a", second_ts, 10, fees=1),
        txn("a", second_ts, None),
        txn("a", third_ts, 5, status=None),
        txn("", second_ts, 3),
    ]
    assert result_of("checkout_sessions", txns=txns) == [
        ("", 1, second_ts, second_ts, 1, 1, 0, 3),
        ("a", 1, first_ts, second_ts, 3, 2, 1, 11),
        ("a", 2, third_ts, third_ts, 1, 0, 0, 0),
    ]
