"""Tidy monthly extracts of the report's underlying metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.functions.ratios import percent
from buyerflow.operators import history, legacy, measures
from buyerflow.operators.breakdowns import (
    aggregate_sales,
    monthly_sums,
    with_measure_suffix,
)
from buyerflow.operators.grids import group_by_month, fill_missing_months, sort_by_month
from buyerflow.operators.metrics import lifecycle_rates, add_mom_growth
from buyerflow.operators.purchases import filter_report_window
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow, shift_month


def core_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly revenue, purchases and buyers by segment.

    One row per month in the window, zero-filled for months without activity. Includes the previous
    month's buyers and non-buyers. The report's lifecycle sections are derived from this table.
    """
    return sort_by_month(Inputs(spark, data_dir).monthly(window)).select(
        "report_month",
        *measures.REVENUE_MEASURES,
        *measures.TRANSACTION_MEASURES,
        *measures.CUSTOMER_MEASURES,
        "prev_month_total_buyers",
        "prev_month_non_buyers_from_signups",
    )


def activation_rates(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute activation rate, harvesting rate and new-user share, with the underlying counts.

    One row per month. Includes the non-buyer pool, a denominator that the report does not display.
    """
    return sort_by_month(
        lifecycle_rates(Inputs(spark, data_dir).monthly(window))
    ).select(
        "report_month",
        "total_new_signups",
        "cust_new_same_month",
        "cust_new_prev_month",
        "cust_harvested_new",
        "cust_total",
        "cumulative_non_buyers",
        "activation_rate",
        "harvesting_activation_rate",
        "new_user_share",
    )


def monthly_signups(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count monthly signups, deduplicated by customer, alongside the raw registration count.

    One row per month. Customers are assigned to the month of their earliest registration, so the
    difference between the two counts is repeat registrations.
    """
    counts = history.count_signups(Inputs(spark, data_dir).registrations, window)
    with_growth = add_mom_growth(counts, ["total_new_signups"])
    return with_growth.withColumnRenamed("report_month", "signup_month")


def cumulative_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly signups and first-time buyers over the full history, with running totals.

    Covers every month from the earliest milestone to the latest; placeholder dates such as 1970
    are not filtered out. The dormant pools are derived from these totals.
    """
    inputs = Inputs(spark, data_dir)
    monthly_counts = history.pivot_cohort_history(
        history.build_cohort_history(inputs.sales(), inputs.registrations)
    )
    cumulative_counts = history.add_cumulative_counts(
        fill_missing_months(monthly_counts)
    )
    return cumulative_counts.withColumnRenamed("report_month", "history_month")


def platform_breakdown(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate monthly revenue, purchases and buyers by platform; unmapped names go under Other.

    One row per month and platform with sales. Revenue and purchases sum to the monthly totals;
    buyer counts are non-additive because a customer can use several platforms.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window))
    return with_measure_suffix(aggregate_sales(sales, "platform"), "platform")


def category_breakdown(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate monthly revenue, purchases and buyers by category; unmapped values go under Other.

    One row per month and category with sales. Duplicate catalogue entries for a variant do not
    cause join fan-out.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.sales_in(window))
    return with_measure_suffix(aggregate_sales(sales, "category"), "category")


def preview_months(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    months: int = 3,
) -> DataFrame:
    """Return gross sales and growth for the window's first and last months, as a sanity check."""
    revenue = monthly_sums(Inputs(spark, data_dir).sales_in(window))
    monthly_sales = group_by_month(revenue, window).agg(
        total("revenue", name="gross_sales")
    )
    stack_expr = f"""stack(2,
        'first', report_month < '{shift_month(window.start, months)}',
        'last', report_month >= '{shift_month(window.end, -months)}'
    ) AS (side, shown)"""
    return (
        add_mom_growth(monthly_sales, ["gross_sales"])
        .selectExpr("report_month", stack_expr, "gross_sales", "gross_sales_mom")
        .filter("shown")
        .drop("shown")
    )


def raw_platform_breakdown(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate monthly sales by raw marketplace name, flagging names shown in the legacy report.

    One row per month and name, treating null and empty names as distinct. A label's rows that are
    not flagged `printed` are the sales omitted from earlier reports.
    """
    inputs = Inputs(spark, data_dir)
    gross_sales = F.expr("sum(revenue) OVER (PARTITION BY report_month)")
    revenue_share = percent("revenue", gross_sales, legacy.SHARE_DECIMALS)
    raw_breakdown = legacy.aggregate_by_raw_platform(
        inputs.sales_in(window)
    ).withColumn("rev_share", revenue_share)
    flagged_breakdown = legacy.mark_printed(
        raw_breakdown, "platform", inputs.platforms
    ).select(
        "report_month",
        "platform_raw",
        "platform",
        "revenue",
        "purchases",
        "buyers",
        "printed",
        "rev_share",
    )
    return with_measure_suffix(flagged_breakdown, "platform")


def raw_category_breakdown(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate monthly sales by raw category, keeping the legacy fan-out on duplicate listings.

    One row per month and catalogue value; sales of unlisted variants are grouped under null.
    """
    inputs = Inputs(spark, data_dir)
    raw_breakdown = legacy.aggregate_by_raw_category(
        inputs.sales_in(window), inputs.products
    )
    return with_measure_suffix(raw_breakdown, "category")


def user_metrics_as_coded(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the legacy signup and buyer metrics that deviate from their definitions.

    One row per month with sales, for comparison with `activation_rates` and `core_metrics`.
    """
    inputs = Inputs(spark, data_dir)
    legacy_counts = legacy.aggregate_legacy_counts(inputs.sales(), inputs.registrations)
    monthly_measures = legacy.apply_legacy_rules(
        measures.compute_monthly_measures(legacy_counts, window)
    )
    rates = lifecycle_rates(filter_report_window(monthly_measures, window))
    return add_mom_growth(rates, ["total_new_signups"], infinite_from_zero=True).select(
        "report_month",
        "total_new_signups",
        "total_new_signups_mom",
        "cust_harvested_new",
        "cust_existing_retained",
        "prev_month_non_buyers_from_signups",
        "activation_rate",
        "harvesting_activation_rate",
    )
