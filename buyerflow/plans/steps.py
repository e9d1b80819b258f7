"""The monthly report's intermediate tables, in pipeline order, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import (
    audits,
    breakdowns,
    grids,
    history,
    labels,
    layout,
    lifecycle,
    measures,
    metrics,
    purchases,
    sketches,
)
from buyerflow.operators.report_lines import build_figure_rows, build_report_lines
from buyerflow.plans.inputs import Inputs
from buyerflow.plans.report import REPORT_FILE, monthly_metrics_report
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.csv_report import read_report_csv
from buyerflow.sources.scratch import new_scratch_path

# Transactions


def successful_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful transactions, which count as purchases."""
    return purchases.filter_successful_txns(Inputs(spark, data_dir).txns)


def report_window(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the transactions created within the window, regardless of status."""
    return purchases.filter_report_window(
        Inputs(spark, data_dir).txns, window, "created_at"
    )


def lookback_window(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return transactions in the window plus a month on each side, for retention at its bounds."""
    return purchases.filter_lookback_window(
        Inputs(spark, data_dir).txns, window, months_after=1
    )


def gross_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's month and gross amount, with the amount's three components."""
    components = ("total_price", "fees", "donation_amount")
    return (
        Inputs(spark, data_dir)
        .sales()
        .select("txn_id", "report_month", *components, "amount")
    )


def platform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw marketplace name and mapped platform label."""
    inputs = Inputs(spark, data_dir)
    return inputs.with_platform(inputs.sales()).select(
        "txn_id", "marketplace_name", "platform"
    )


def join_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw category and the number of catalogue listings for its variant."""
    inputs = Inputs(spark, data_dir)
    joined = labels.join_product_category(inputs.sales(), inputs.products)
    return joined.select("txn_id", "variant_id", "category_raw", "listings")


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw category and mapped category label."""
    inputs = Inputs(spark, data_dir)
    return inputs.with_category(inputs.sales()).select(
        "txn_id", "category_raw", "category"
    )


# Customers


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first purchase month across the full history."""
    return lifecycle.first_purchase_month(Inputs(spark, data_dir).sales())


def signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered customer's earliest registration month."""
    return lifecycle.signup_month(Inputs(spark, data_dir).registrations)


def signup_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signup, first and last purchase, and lifetime totals."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.compute_customer_milestones(inputs.sales(), inputs.registrations)


def buyer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by customer and active month."""
    return lifecycle.buyer_months(Inputs(spark, data_dir).sales())


def bought_prev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each buyer-month in which the buyer also purchased in the previous calendar month."""
    with_history = lifecycle.add_purchase_history(buyer_months(spark, data_dir))
    return with_history.select("customer_id", "report_month", "bought_prev_month")


def classify_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's monthly segment and the three columns that determine it."""
    rule_columns = ("first_purchase_month", "signup_month", "bought_prev_month")
    active_months = Inputs(spark, data_dir).segmented().filter("purchases > 0")
    return active_months.select("customer_id", "report_month", *rule_columns, "segment")


# All-time history


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by first purchase month."""
    return history.compute_cohort_sizes(
        first_purchase_month(spark, data_dir), "first_purchase_month"
    )


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly signup and first-time buyer counts in long format."""
    inputs = Inputs(spark, data_dir)
    return history.build_cohort_history(inputs.sales(), inputs.registrations)


def split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot signup and first-time buyer counts into columns, for the months that have either."""
    return history.pivot_cohort_history(cohort_history(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signup and first-time buyer counts with missing months filled in."""
    return grids.fill_missing_months(split_history(spark, data_dir))


# Monthly measures and metrics


def _select_monthly_measures(
    spark: SparkSession, data_dir: str, window: ReportWindow, *columns: str
) -> DataFrame:
    return Inputs(spark, data_dir).monthly(window).select("report_month", *columns)


def segment_revenue(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly gross sales and revenue by lifecycle group."""
    return _select_monthly_measures(spark, data_dir, window, *measures.REVENUE_MEASURES)


def segment_transactions(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly purchase counts, in total and by lifecycle group."""
    return _select_monthly_measures(
        spark, data_dir, window, *measures.TRANSACTION_MEASURES
    )


def segment_customers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly distinct buyer counts, in total and by lifecycle group."""
    return _select_monthly_measures(
        spark, data_dir, window, *measures.CUSTOMER_MEASURES
    )


def prev_month_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each month's buyer count alongside the previous month's."""
    return _select_monthly_measures(
        spark, data_dir, window, "cust_total", "prev_month_total_buyers"
    )


def prev_month_non_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each month, count the previous month's signups who had not purchased by its end."""
    return _select_monthly_measures(
        spark, data_dir, window, "prev_month_non_buyers_from_signups"
    )


def attach_signups(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly sales totals with new signup counts."""
    return _select_monthly_measures(
        spark, data_dir, window, *breakdowns.MONTH_TOTALS.values(), "total_new_signups"
    )


def prior_month_cumulatives(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return cumulative signups and first-time buyers as of the start of each month."""
    return _select_monthly_measures(
        spark, data_dir, window, "cum_signups_prev_month", "cum_buyers_prev_month"
    )


def mom_growth(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute month-over-month growth for every measure whose growth is reported."""
    columns = [column for column in layout.CORE_COLUMNS if layout.has_growth(column)]
    return metrics.add_mom_growth(
        _select_monthly_measures(spark, data_dir, window, *columns), columns
    ).drop(*columns)


def pct_share(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each lifecycle group's share of monthly revenue, buyers and purchases."""
    denominators = {
        column: total
        for column in layout.CORE_COLUMNS
        if (total := layout.get_share_denominator(column))
    }
    shares = metrics.add_pct_share(
        Inputs(spark, data_dir).monthly(window), denominators
    )
    return shares.select("report_month", *(f"{column}_pct" for column in denominators))


def _select_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow, rate: str
) -> DataFrame:
    numerator, denominator = metrics.RATES[rate]
    rates = metrics.lifecycle_rates(Inputs(spark, data_dir).monthly(window))
    return rates.selectExpr(
        "report_month", f"{numerator} AS customers", f"{denominator} AS base", rate
    )


def activation_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of each month's signups who made their first purchase that month."""
    return _select_rate(spark, data_dir, window, "activation_rate")


def cumulative_non_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the monthly harvesting denominator: prior signups minus prior first-time buyers."""
    pool_sizes = metrics.add_dormant_pool_sizes(Inputs(spark, data_dir).monthly(window))
    return pool_sizes.select("report_month", "cumulative_non_buyers")


def harvesting_activation_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of cumulative non-buyers who made their first purchase in each month."""
    return _select_rate(spark, data_dir, window, "harvesting_activation_rate")


def new_user_share(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of each month's buyers who are new."""
    return _select_rate(spark, data_dir, window, "new_user_share")


def retention_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of the previous month's buyers who purchased again."""
    return _select_rate(spark, data_dir, window, "retention_rate")


def reactivation_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of past buyers inactive in the previous month who purchased again."""
    return _select_rate(spark, data_dir, window, "reactivation_rate")


def transactions_per_customer(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly purchases per buyer for six lifecycle groups."""
    ratios = metrics.add_transactions_per_customer(
        Inputs(spark, data_dir).monthly(window)
    )
    return ratios.select(
        "report_month", *(f"tpc_{group}" for group in metrics.UNIT_GROUPS)
    )


def revenue_per_user(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly revenue per buyer for six lifecycle groups."""
    ratios = metrics.add_revenue_per_user(Inputs(spark, data_dir).monthly(window))
    return ratios.select(
        "report_month", *(f"rpu_{group}" for group in metrics.UNIT_GROUPS)
    )


def metric_rows(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Unpivot the report's lifecycle metrics to one row per month and metric column name."""
    monthly = metrics.unit_metrics(
        metrics.lifecycle_rates(Inputs(spark, data_dir).monthly(window))
    )
    return monthly.unpivot("report_month", layout.CORE_COLUMNS, "metric", "value")


def core_sections(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the report lines for the four lifecycle sections in long format."""
    monthly = metrics.unit_metrics(
        metrics.lifecycle_rates(Inputs(spark, data_dir).monthly(window))
    )
    return build_report_lines(build_figure_rows(monthly, layout.get_core_figures()))


# Platforms and categories


def tracked_labels(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter the category breakdown to the reported categories and add their display order."""
    inputs = Inputs(spark, data_dir)
    category_sales = breakdowns.aggregate_sales(
        inputs.with_category(inputs.sales_in(window)), "category"
    )
    return labels.filter_tracked_labels(
        category_sales, "category", inputs.categories.labels
    )


def attach_month_totals(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    dimension: str = "platform",
) -> DataFrame:
    """Return monthly measures for each reported platform or category, with the month's totals."""
    breakdown = (
        Inputs(spark, data_dir)
        .label_months(window, dimension)
        .filter("label_order > 0")
    )
    measure_columns = (*breakdowns.MONTH_TOTALS, *breakdowns.MONTH_TOTALS.values())
    return breakdown.selectExpr(
        "report_month", f"label AS {dimension}", *measure_columns
    )


def breakdown_growth(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    dimension: str = "platform",
) -> DataFrame:
    """Compute each reported label's growth; null in a month it has no sales and the month after."""
    breakdown = attach_month_totals(spark, data_dir, window, dimension)
    return metrics.add_mom_growth(
        breakdown, breakdowns.MONTH_TOTALS, per=[dimension]
    ).select("report_month", dimension, "revenue_mom", "purchases_mom", "buyers_mom")


def breakdown_share(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    dimension: str = "platform",
) -> DataFrame:
    """Compute each reported label's share of monthly revenue, purchases and buyers."""
    breakdown = attach_month_totals(spark, data_dir, window, dimension)
    return metrics.add_pct_share(breakdown, breakdowns.MONTH_TOTALS).select(
        "report_month", dimension, "revenue_pct", "purchases_pct", "buyers_pct"
    )


def approx_buyers(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly purchases and approximate distinct buyers, to cheaply check exact counts."""
    return sketches.estimate_buyers(
        Inputs(spark, data_dir).sales_in(window), "report_month"
    )


def unmapped_platforms(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return marketplace names that have sales but are missing from the platform mapping."""
    inputs = Inputs(spark, data_dir)
    return audits.unmapped_values(
        inputs.sales_in(window), "marketplace_name", inputs.platforms
    )


def unmapped_categories(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return raw categories that have sales but are missing from the category mapping."""
    inputs = Inputs(spark, data_dir)
    sales = labels.join_product_category(inputs.sales_in(window), inputs.products)
    return audits.unmapped_values(sales, "category_raw", inputs.categories)


def null_category_groups(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the months that have sales with no category."""
    inputs = Inputs(spark, data_dir)
    sales = labels.join_product_category(inputs.sales_in(window), inputs.products)
    return audits.missing_categories(sales).selectExpr("count(*) AS months")


# CSV output


def report_csv(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the report to CSV and read it back, as consumers would receive it."""
    output_dir = new_scratch_path(spark, "report-csv")
    monthly_metrics_report(spark, data_dir, window, output_dir)
    return read_report_csv(spark, f"{output_dir}/{REPORT_FILE}")
