"""All-time monthly counts of signups and first-time buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.frames import union_by_name
from buyerflow.operators.grids import group_by_month
from buyerflow.operators.lifecycle import (
    first_purchase_month,
    get_registration_periods,
    signup_month,
)
from buyerflow.operators.purchases import filter_report_window
from buyerflow.settings import ReportWindow


def compute_cohort_sizes(milestones: DataFrame, milestone_col: str) -> DataFrame:
    """Count `customers` by the `report_month` in which they reached a milestone."""
    cohorts = milestones.groupBy(F.col(milestone_col).alias("report_month"))
    return cohorts.agg(F.count("*").alias("customers"))


def build_cohort_history(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Union the `signup` and `first_buyer` cohort sizes, identified by the `milestone` column."""
    signups = compute_cohort_sizes(signup_month(registrations), "signup_month")
    first_buyers = compute_cohort_sizes(
        first_purchase_month(sales), "first_purchase_month"
    )
    return signups.selectExpr("'signup' AS milestone", "*").unionByName(
        first_buyers.selectExpr("'first_buyer' AS milestone", "*")
    )


def pivot_cohort_history(history: DataFrame) -> DataFrame:
    """Pivot `build_cohort_history` output to one row per month with `signups` and `first_buyers`."""
    return history.groupBy("report_month").agg(
        total("customers", "milestone = 'signup'", "signups"),
        total("customers", "milestone = 'first_buyer'", "first_buyers"),
    )


def add_cumulative_counts(history: DataFrame) -> DataFrame:
    """Add running totals `cum_signups` and `cum_first_buyers` to `pivot_cohort_history` output."""
    cumulative_spec = Window.orderBy("report_month")
    return history.withColumns(
        {
            f"cum_{name}": F.sum(name).over(cumulative_spec)
            for name in ("signups", "first_buyers")
        }
    )


def count_signups(registrations: DataFrame, window: ReportWindow) -> DataFrame:
    """Count first-time registrations and total registration rows for each month of the window."""
    new_signups = compute_cohort_sizes(signup_month(registrations), "signup_month")
    in_window = filter_report_window(registrations, window, "system_created_at")
    row_counts = (
        get_registration_periods(in_window)
        .groupBy("report_month")
        .agg(*sum_columns("registrations"))
    )
    counts = union_by_name(filter_report_window(new_signups, window), row_counts)
    return group_by_month(counts, window).agg(
        total("customers", name="total_new_signups"),
        total("registrations", name="registration_rows"),
    )
