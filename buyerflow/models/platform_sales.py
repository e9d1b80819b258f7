"""Forecast each platform's monthly revenue a quarter ahead.

The forecast is the platform's current level (the median of its last three months) times a growth
factor per horizon. The factor is pooled across platforms from historical revenue-to-level ratios:
the last twelve observations (trend) and the same month a year ago (seasonality). Medians make the
forecast robust to a single promotion, launch or outage.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerflow.functions.dates import month_diff
from buyerflow.operators.breakdowns import monthly_sums
from buyerflow.operators.grids import fill_missing_months
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow

HORIZON_MONTHS = 3
LEVEL_MONTHS = 3
# Fraction of past growth that is expected to continue.
DAMPING = 0.7
# Last year is a single observation, so cap its deviation from the trend.
MAX_SEASON_GAP = 0.3


def forecast_platforms(sales: DataFrame, holdout: ReportWindow) -> DataFrame:
    """Forecast revenue for the `holdout` months from earlier sales, alongside the actuals.

    Each platform-month is a forecast origin, `age` months before the last observed month, with a
    horizon of `step` + 1 months. Only outcomes observed before the holdout get a training `ratio`.
    The `baseline` for comparison is the simple mean of the last three months.
    """
    platform_window = Window.partitionBy("platform").orderBy("report_month")
    trailing_window = platform_window.rowsBetween(1 - LEVEL_MONTHS, 0)
    outcomes = [
        F.lead("revenue", step + 1).over(platform_window)
        for step in range(len(holdout.months))
    ]
    observations = (
        fill_missing_months(
            monthly_sums(sales, "platform"),
            per=["platform"],
            through=holdout.last_month,
        )
        .select(
            "platform",
            "report_month",
            (month_diff(F.lit(holdout.start), "report_month") - 1).alias("age"),
            (
                F.sum("revenue").over(trailing_window).cast("double") / LEVEL_MONTHS
            ).alias("baseline"),
            F.percentile("revenue", 0.5).over(trailing_window).alias("level"),
            F.array(*outcomes).alias("outcomes"),
        )
        .selectExpr("*", "posexplode(outcomes) AS (step, actual_revenue)")
        .selectExpr(
            "*", "if(age > step AND level > 0, actual_revenue / level, NULL) AS ratio"
        )
        .selectExpr(
            "*",
            "median(if(age - step <= 12, ratio, NULL)) OVER (PARTITION BY step) AS trend",
            "median(if(age = 12, ratio, NULL)) OVER (PARTITION BY step) AS season",
        )
    )
    season_gap = f"least(greatest(coalesce(season - trend, 0), -{MAX_SEASON_GAP}), {MAX_SEASON_GAP})"
    growth = f"coalesce(trend - 1, 0) + {season_gap} / 2"
    return observations.filter("age = 0").selectExpr(
        "platform",
        "add_months(report_month, step + 1) AS report_month",
        "actual_revenue",
        "baseline",
        f"greatest(level, 0) * least(greatest(1 + {DAMPING} * ({growth}), 0.5), 2) AS forecast",
    )


def platform_sales_forecast(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Forecast each platform's revenue in the window's last three months.

    Returns one row per month and platform with prior sales, including the actual revenue and a flat
    baseline.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales(window.end))
    return forecast_platforms(sales, window.latest(HORIZON_MONTHS))
