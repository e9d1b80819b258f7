"""Approximate buyer metrics, for inputs where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import sketches
from buyerflow.operators.purchases import filter_report_window
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import new_scratch_path
from buyerflow.sources.stored_table import PartitionedTable


def approx_segment_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the eight monthly buyer counts in the core metrics with approximate distinct counts.

    One row per month with sales. Estimates may not add up. Segmentation still shuffles by customer,
    so prefer `core_metrics` unless you are comparing with another system's estimates.
    """
    segmented = Inputs(spark, data_dir).segmented(window.end)
    return sketches.estimate_segment_customers(filter_report_window(segmented, window))


def approx_breakdown_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate monthly distinct buyers per platform and per category in one pass.

    One row per month, dimension and label with sales. Purchase counts are exact, and no shuffle by
    customer is needed.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.with_platform(inputs.sales_in(window)))
    unpivoted = sales.unpivot(
        ["report_month", "customer_id", "purchases"],
        ["platform", "category"],
        "dimension",
        "label",
    )
    return sketches.estimate_buyers(unpivoted, "report_month", "dimension", "label")


def approx_period_buyers(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a buyer sketch per month and platform, then merge the sketches for longer periods.

    One row per period (quarter, year or whole window) and platform, plus an all-platform total with
    a null platform. Each buyer is counted once per row.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window))
    monthly_sketches = sketches.buyer_sketches(sales, "report_month", "platform")
    path = output_dir or new_scratch_path(spark, "buyer-sketches")
    table = PartitionedTable(spark, path, monthly_sketches.schema, "report_month")
    table.replace(monthly_sketches.hint("rebalance", "report_month"), window.months)
    return sketches.estimate_period_buyers(
        filter_report_window(table.read(), window), window.start
    )


def approx_month_overlap(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the buyer overlap between any two months, giving retention at any lag.

    One row per pair of months with sales. The error is a small fraction of the union of both
    months' buyers, so small overlaps have a high relative error.
    """
    return sketches.estimate_buyer_overlap(
        Inputs(spark, data_dir).sales_in(window), window
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the median and tail quantiles of purchase amounts per month and platform.

    Shows the distribution behind the report's averages. Purchases without a price are excluded.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window))
    return sketches.estimate_amount_quantiles(sales, "report_month", "platform")


def approx_heavy_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find each month's heavy hitters by purchase count, such as shared or reseller accounts.

    One row per month and account with roughly 0.1% of purchases or more. These accounts distort
    every per-customer metric.
    """
    return sketches.find_heavy_buyers(Inputs(spark, data_dir).sales_in(window))
