"""Daily time series for monitoring performance between monthly reports."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import daily
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow


def rolling_active_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count daily, trailing 7-day and trailing 30-day distinct buyers, with a stickiness ratio.

    One row per day in the window. Counts are exact, and stickiness is the daily count divided by
    the 30-day count.
    """
    # Look back two months because February is shorter than the 30-day window.
    return daily.active_buyers(
        Inputs(spark, data_dir).sales_in(window, lookback_months=2), window
    )


def month_to_date_pacing(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare month-to-date sales and buyers with the same day of the previous month.

    One row per day, to track a month in progress. If the previous month has no matching day, its
    last day is used.
    """
    return daily.compute_mtd_pacing(
        Inputs(spark, data_dir).sales_in(window, lookback_months=1), window
    )


def daily_sales_anomalies(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Score each platform's daily purchases against a baseline of its previous four weeks.

    One row per day and platform, including days without sales. A large absolute `z_score` helps
    trace an anomalous monthly metric to an outage or a launch.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window, lookback_months=1))
    return daily.detect_purchase_anomalies(
        sales, inputs.platforms.labels_with_other, window
    )
