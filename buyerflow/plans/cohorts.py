"""Cohort analyses: retention, lifetime value, activation and time to first or repeat purchase."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import cohorts
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow


def cohort_retention(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """The retention triangle: how much of each first-purchase cohort buys in each later month.

    One row per cohort of the window and month since its start. `unbroken_buyers` have bought in
    every month so far.
    """
    return cohorts.compute_retention_triangle(
        Inputs(spark, data_dir).buyer_months(window.end), window
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute cumulative revenue per customer by first-purchase cohort and entry segment.

    One row per cohort, segment and month since cohort start, to compare quick converters with
    late-converting (harvested) signups.
    """
    return cohorts.compute_lifetime_value(
        Inputs(spark, data_dir).segmented(window.end), window
    )


def signup_activation_curve(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each signup cohort's conversion to first-time buyers over the following months.

    One row per cohort in the window and month since signup. Non-buyers stay in the denominator, and
    customers who bought before their signup month never count as activated.
    """
    return cohorts.compute_activation_curve(
        Inputs(spark, data_dir).customers(window.end), window
    )


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the exact median and 90th percentile of hours from signup to first purchase.

    One row per signup month. The quantiles cover customers who bought after signing up and before
    the end of the window.
    """
    return cohorts.compute_time_to_first_purchase(
        Inputs(spark, data_dir).customers(window.end), window
    )


def second_purchase_survival(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute survival curves for time to second purchase, accounting for right-censoring.

    One row per first-purchase quarter and elapsed day count with a repeat purchase. `survival` is
    the estimated fraction of buyers who have not yet repurchased.
    """
    return cohorts.compute_repurchase_survival(
        Inputs(spark, data_dir).sales(window.end), window
    )
