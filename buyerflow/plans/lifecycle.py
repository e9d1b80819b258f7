"""Detailed lifecycle segments, and the buyer and revenue flows between them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.dates import WEEK
from buyerflow.operators import flows
from buyerflow.operators.lifecycle import (
    buyer_months,
    customer_window_spec,
    enrich_transactions,
)
from buyerflow.operators.measures import compute_segment_totals
from buyerflow.operators.purchases import filter_date_range, filter_report_window
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow


def classified_purchases(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Enrich each purchase with its buyer's milestones and segment, for report drill-down.

    One row per purchase in the window. All of a customer's purchases in one month share a segment.
    """
    inputs = Inputs(spark, data_dir)
    purchases = inputs.sales_in(window).select(
        "txn_id", "customer_id", "report_month", "amount"
    )
    enriched = enrich_transactions(
        purchases, filter_report_window(inputs.segmented(window.end), window)
    )
    return enriched.select("txn_id", *enriched.drop("txn_id").columns)


def buyer_month_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyer-months with segment, spend, previous active month and cumulative revenue."""
    lifetime_revenue = (
        F.sum("revenue").over(customer_window_spec()).alias("lifetime_revenue")
    )
    return (
        Inputs(spark, data_dir)
        .segmented()
        .select(
            "customer_id",
            "report_month",
            "segment",
            "purchases",
            "revenue",
            "previous_active_month",
            lifetime_revenue,
        )
        .filter("purchases > 0")
    )


def weekly_segments(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute segment totals for each full Monday-to-Sunday week in the window.

    One row per week and segment with buyers. Applies the monthly segmentation rules at weekly
    grain, for monitoring between reports.
    """
    last_full_week_end = window.end - timedelta(days=window.end.weekday())
    segmented = Inputs(spark, data_dir).segmented(last_full_week_end, WEEK)
    return compute_segment_totals(
        filter_date_range(segmented, WEEK.column, window.start, None), WEEK.column
    )


def monthly_buyer_flows(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count first-time, retained, reactivated and churned buyers, with rates and the quick ratio.

    One row per month: last month's buyers + first-time + reactivated - churned = this month's. A
    quick ratio above 1 means that the buyer base is growing.
    """
    return flows.compute_buyer_flows(
        Inputs(spark, data_dir).buyer_months(window.end), window
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Break down the month-over-month change in gross sales by customer activity.

    One row per month: opening + first_time + reactivated + expansion - contraction - churned =
    closing. Any purchase makes a customer active, even with zero or negative revenue.
    """
    return flows.compute_revenue_bridge(
        Inputs(spark, data_dir).buyer_months(window.end), window
    )


def net_revenue_retention(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    months: int = 12,
) -> DataFrame:
    """Compute the share of a month's revenue retained from the same buyers `months` months later.

    One row per month in the window that had buyers `months` months earlier. Unlike the monthly
    retention rate, it weights customers by spend, and the default one-year lag removes seasonality.
    """
    sales = Inputs(spark, data_dir).sales_in(window, lookback_months=months)
    return flows.compute_revenue_retention(buyer_months(sales), window, months)


def segment_transitions(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute month-to-month customer transitions between segments, including the inactive state.

    One row per month and observed state pair, covering all customers who have purchased by then.
    Shares sum to 1 for each `from_state`.
    """
    return flows.compute_transition_shares(
        Inputs(spark, data_dir).segmented(window.end), window
    )


def reactivation_by_gap(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the reactivation rate by length of inactivity.

    One row per month and number of inactive months, showing how long win-back efforts pay off.
    """
    return flows.compute_reactivation_gaps(
        Inputs(spark, data_dir).buyer_months(window.end), window
    )
