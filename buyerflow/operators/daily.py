"""Daily time series for monitoring performance between monthly reports.

Inputs must cover the report window plus the lookback period of each series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.frames import union_by_name
from buyerflow.functions.ratios import safe_ratio
from buyerflow.operators.grids import (
    build_day_grid,
    expand_grid_by_labels,
    group_on_grid,
    build_month_grid,
)
from buyerflow.operators.lifecycle import customer_window_spec
from buyerflow.operators.purchases import filter_report_window
from buyerflow.settings import ReportWindow

ACTIVE_WINDOW_DAYS = (1, 7, 30)
BASELINE_DAYS = 28


def active_buyers(sales: DataFrame, window: ReportWindow) -> DataFrame:
    """Count exact distinct buyers over the trailing 1, 7 and 30 days, for every day.

    Each purchase day opens an active interval that ends after the trailing span or on the buyer's
    next purchase day, whichever comes first. A running sum of +1 at each start and -1 at each end
    gives the counts without exploding intervals into one row per day.
    """
    purchase_days = sales.select(
        "customer_id", F.to_date("created_at").alias("day")
    ).distinct()
    days_to_next = F.datediff(F.lead("day").over(customer_window_spec("day")), "day")
    intervals = purchase_days.withColumn(
        "gap", F.least(days_to_next, F.lit(max(ACTIVE_WINDOW_DAYS)))
    )
    stack_args = ", ".join(
        f"{span}, day, count, {span}, day + least(gap, {span}), -count"
        for span in ACTIVE_WINDOW_DAYS
    )
    deltas = (
        intervals.groupBy("day", "gap")
        .count()
        .selectExpr(
            f"stack({2 * len(ACTIVE_WINDOW_DAYS)}, {stack_args}) AS (span, report_date, change)"
        )
    )
    count_cols = {span: f"buyers_{span}d" for span in ACTIVE_WINDOW_DAYS}
    counts = (
        group_on_grid(deltas, build_day_grid(sales.sparkSession, window))
        .agg(
            *(
                total("change", f"span = {span}", name)
                for span, name in count_cols.items()
            )
        )
        .withColumns(
            {
                c: F.sum(c).over(Window.orderBy("report_date"))
                for c in count_cols.values()
            }
        )
    )
    in_window = filter_report_window(counts, window, "report_date")
    return in_window.withColumn("stickiness", safe_ratio("buyers_1d", "buyers_30d"))


def compute_mtd_pacing(sales: DataFrame, window: ReportWindow) -> DataFrame:
    """Compare month-to-date revenue and distinct buyers with the same day of the previous month.

    Every month is padded to 31 days so that shorter months carry their final totals forward.
    """
    sales = sales.withColumn("day", F.dayofmonth("created_at"))
    daily_revenue = sales.groupBy("report_month", "day").agg(total("revenue"))
    incremental_buyers = (
        sales.groupBy("customer_id", "report_month")
        .agg(F.min("day").alias("day"))
        .groupBy("report_month", "day")
        .agg(F.count("*").alias("buyers"))
    )
    months = build_month_grid(sales.sparkSession, window.reaching_back(1))
    grid = months.selectExpr("*", "explode(sequence(1, 31)) AS day")
    mtd_spec = Window.partitionBy("report_month").orderBy("day")
    same_day_spec = Window.partitionBy("day").orderBy("report_month")
    measures = ("revenue", "buyers")
    daily = (
        group_on_grid(union_by_name(daily_revenue, incremental_buyers), grid)
        .agg(*sum_columns(*measures))
        .withColumns({f"mtd_{m}": F.sum(m).over(mtd_spec) for m in measures})
        .withColumns(
            {f"prev_mtd_{m}": F.lag(f"mtd_{m}").over(same_day_spec) for m in measures}
        )
        .filter("day <= dayofmonth(last_day(report_month))")
    )
    growth_rate = safe_ratio(
        F.expr("mtd_revenue - prev_mtd_revenue"), F.abs("prev_mtd_revenue")
    )
    return filter_report_window(daily, window).select(
        F.expr("report_month + (day - 1) AS report_date"),
        "mtd_revenue",
        "mtd_buyers",
        "prev_mtd_revenue",
        "prev_mtd_buyers",
        (growth_rate * 100).alias("revenue_growth"),
    )


def detect_purchase_anomalies(
    sales: DataFrame, platforms: list[str], window: ReportWindow
) -> DataFrame:
    """Compute the z-score of each platform's daily purchases against its previous four weeks."""
    report_date = F.to_date("created_at").alias("report_date")
    counts = sales.groupBy(report_date, "platform").agg(total("purchases"))
    day_grid = build_day_grid(sales.sparkSession, window.reaching_back(1))
    baseline_spec = (
        Window.partitionBy("platform")
        .orderBy("report_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    daily = (
        group_on_grid(counts, expand_grid_by_labels(day_grid, "platform", platforms))
        .agg(total("purchases"))
        .withColumns(
            {
                "baseline_mean": F.avg("purchases").over(baseline_spec),
                "baseline_sd": F.stddev_samp("purchases").over(baseline_spec),
            }
        )
    )
    z_score = safe_ratio(F.expr("purchases - baseline_mean"), "baseline_sd")
    return filter_report_window(daily, window, "report_date").withColumn(
        "z_score", z_score
    )
