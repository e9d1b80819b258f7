"""Derive purchases from raw transactions: filter by status and date, and compute gross amounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import MONEY
from buyerflow.functions.dates import month_start
from buyerflow.settings import SUCCESS, ReportWindow, shift_month

_GROSS_AMOUNT = (
    f"CAST(total_price + coalesce(fees, 0) + coalesce(donation_amount, 0) AS {MONEY})"
)


def filter_successful_txns(txns: DataFrame, status: str = SUCCESS) -> DataFrame:
    """Return transactions whose status exactly matches `status`."""
    return txns.filter(F.col("status") == status)


def filter_date_range(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter to `start <= column < end`; a bound of `None` leaves that side unbounded.

    The bounds are coerced to the column's type, allowing predicate pushdown to the Parquet scan.
    """
    predicates = [
        f"{column} {op} '{bound}'" for op, bound in ((">=", start), ("<", end)) if bound
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def filter_report_window(
    df: DataFrame, window: ReportWindow, column: str = "report_month"
) -> DataFrame:
    """Filter to the report window. Apply after any step that depends on earlier history."""
    return filter_date_range(df, column, window.start, window.end)


def filter_lookback_window(
    txns: DataFrame, window: ReportWindow, months_before: int = 1, months_after: int = 0
) -> DataFrame:
    """Filter transactions to the report window extended by `months_before` and `months_after`."""
    start = shift_month(window.start, -months_before)
    end = shift_month(window.end, months_after)
    return filter_date_range(txns, "created_at", start, end)


def add_gross_amount(txns: DataFrame) -> DataFrame:
    """Add `report_month` and `amount` (price + fees + donation, or null if the price is null)."""
    return txns.withColumns(
        {"report_month": month_start("created_at"), "amount": F.expr(_GROSS_AMOUNT)}
    )


def to_sales(txns: DataFrame, status: str = SUCCESS) -> DataFrame:
    """Return one sales row per purchase. Purchases with a null price count with zero revenue."""
    return add_gross_amount(filter_successful_txns(txns, status)).selectExpr(
        "*", "1L AS purchases", "coalesce(amount, 0) AS revenue"
    )
