"""Customer cohort analysis. Inputs must cover all history up to the window's end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total
from buyerflow.functions.dates import month_start, month_diff, seconds_between
from buyerflow.functions.ratios import safe_ratio
from buyerflow.operators.grids import fill_missing_months
from buyerflow.operators.lifecycle import customer_window_spec
from buyerflow.operators.purchases import filter_report_window
from buyerflow.operators.ranks import nearest_rank_percentile, compute_value_ranks
from buyerflow.settings import ReportWindow


def _build_cohort_triangle(
    counts: DataFrame, window: ReportWindow, start_col: str, *group_cols: str
) -> DataFrame:
    """Fill each cohort's missing months to the window's end and add `months_since` `start_col`."""
    dense = fill_missing_months(
        counts, per=[start_col, *group_cols], through=window.last_month
    )
    return dense.withColumn("months_since", month_diff("report_month", start_col))


def compute_retention_triangle(
    buyer_months: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count active and continuously active buyers per first-purchase cohort and month."""
    cohort_activity = buyer_months.withColumns(
        {
            "cohort_month": F.first("report_month").over(customer_window_spec()),
            "active_months": F.row_number().over(customer_window_spec()),
        }
    )
    is_consecutive = "add_months(cohort_month, active_months - 1) = report_month"
    counts = (
        filter_report_window(cohort_activity, window, "cohort_month")
        .groupBy("cohort_month", "report_month")
        .agg(
            F.count("*").alias("active_buyers"),
            count_where(is_consecutive, "unbroken_buyers"),
        )
    )
    cohort_spec = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _build_cohort_triangle(counts, window, "cohort_month")
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_spec))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_buyers",
            "unbroken_buyers",
        )
        .withColumn("retention", safe_ratio("active_buyers", "cohort_size"))
    )


def compute_lifetime_value(segmented: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute cumulative revenue per customer, by first-purchase month and segment."""
    cohort_cols = ["cohort_month", "entry_segment"]
    cohort_activity = segmented.filter("purchases > 0").withColumns(
        {
            "cohort_month": F.col("first_purchase_month"),
            "entry_segment": F.first("segment").over(customer_window_spec()),
        }
    )
    counts = (
        filter_report_window(cohort_activity, window, "cohort_month")
        .groupBy(*cohort_cols, "report_month")
        .agg(F.count("*").alias("buyers"), total("revenue"))
    )
    cohort_spec = Window.partitionBy(*cohort_cols).orderBy("months_since")
    return (
        _build_cohort_triangle(counts, window, *cohort_cols)
        .select(
            *cohort_cols,
            "months_since",
            F.first("buyers").over(cohort_spec).alias("cohort_size"),
            "revenue",
            F.sum("revenue").over(cohort_spec).alias("cum_revenue"),
        )
        .withColumn("value_per_customer", safe_ratio("cum_revenue", "cohort_size"))
    )


def _assign_signup_cohorts(customers: DataFrame, window: ReportWindow) -> DataFrame:
    signups = filter_report_window(customers, window, "signup_at")
    return signups.withColumn("signup_month", month_start("signup_at"))


def compute_activation_curve(customers: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute monthly buyer conversion per signup cohort from `compute_customer_milestones`."""
    counts = (
        _assign_signup_cohorts(customers, window)
        .withColumn("first_month", month_start("first_purchase_at"))
        .groupBy(
            "signup_month",
            F.greatest("signup_month", "first_month").alias("report_month"),
        )
        .agg(
            F.count("*").alias("members"),
            count_where("first_month < signup_month", "early"),
            count_where("first_month >= signup_month", "activated"),
        )
    )
    # Ensure every cohort has a row for its signup month, even if all its members activate later.
    months_sql = "explode(array_distinct(array(signup_month, report_month))) AS month"
    counts = (
        counts.selectExpr("*", months_sql)
        .groupBy("signup_month", "month")
        .agg(
            *(
                total(name, "month = report_month")
                for name in ("members", "early", "activated")
            )
        )
        .withColumnRenamed("month", "report_month")
    )
    cohort_spec = Window.partitionBy("signup_month")
    return (
        _build_cohort_triangle(counts, window, "signup_month")
        .select(
            "signup_month",
            "months_since",
            F.sum("members").over(cohort_spec).alias("signups"),
            F.sum("early").over(cohort_spec).alias("bought_before"),
            "activated",
            F.sum("activated")
            .over(cohort_spec.orderBy("months_since"))
            .alias("cum_activated"),
        )
        .withColumn("activated_share", safe_ratio("cum_activated", "signups"))
    )


def compute_time_to_first_purchase(
    customers: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute the exact median and p90 hours from signup to first purchase, per cohort."""
    durations = (
        _assign_signup_cohorts(customers, window)
        .withColumn("wait", seconds_between("first_purchase_at", "signup_at"))
        .selectExpr(
            "signup_month",
            "if(wait >= 0, 'converted', if(wait < 0, 'before', 'none')) AS outcome",
            "greatest(wait, 0) AS seconds",
        )
    )
    is_converted = "outcome = 'converted'"
    percentile_hours = {
        name: nearest_rank_percentile("seconds", percentile, is_converted).cast(
            "double"
        )
        / 3600
        for name, percentile in (("median_hours", 50), ("p90_hours", 90))
    }
    return (
        compute_value_ranks(durations, "seconds", "signup_month", "outcome")
        .groupBy("signup_month")
        .agg(
            total("ties", name="signups"),
            total("ties", "outcome = 'before'", "bought_before"),
            total("ties", is_converted, "converted"),
            *(value.alias(name) for name, value in percentile_hours.items()),
        )
    )


def compute_repurchase_survival(sales: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute Kaplan-Meier curves of the days between a buyer's first two distinct purchase dates.

    Cohorts are calendar quarters. Customers who have not returned are censored at the window's end.
    """
    purchase_days = sales.select(
        "customer_id", F.to_date("created_at").alias("day")
    ).distinct()
    history_spec = customer_window_spec("day")
    first_purchases = purchase_days.withColumns(
        {
            "place": F.row_number().over(history_spec),
            "next_day": F.lead("day").over(history_spec),
        }
    ).filter("place = 1")
    durations = (
        filter_report_window(first_purchases, window, "day")
        .groupBy(
            F.trunc("day", "quarter").alias("cohort_quarter"),
            F.datediff(F.coalesce("next_day", F.lit(window.last_day)), "day").alias(
                "days_since"
            ),
        )
        .agg(F.count("*").alias("customers"), F.count("next_day").alias("returned"))
    )
    cohort_spec = Window.partitionBy("cohort_quarter")
    survival = F.product(F.expr("1 - returned / at_risk")).over(
        cohort_spec.orderBy("days_since")
    )
    at_risk = F.sum("customers").over(cohort_spec.orderBy(F.desc("days_since")))
    return (
        durations.withColumn("at_risk", at_risk)
        .filter("returned > 0")
        .select(
            "cohort_quarter",
            "days_since",
            "at_risk",
            "returned",
            survival.alias("survival"),
        )
    )
