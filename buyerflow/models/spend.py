"""Forecast each buyer's revenue for the next quarter.

A buyer's run rate is the weighted mean revenue of their last four quarters, with outliers capped.
For each buyer group (`kind`), the model learns the ratio of next-quarter spend to run rate from all
earlier quarters. The ratio is scale-independent, so it applies equally to a high-volume shared
account and a one-time buyer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.dates import month_diff
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import materialize

# Run rate weights for the last four quarters, most recent first.
RUN_RATE_WEIGHTS = (0.5, 0.25, 0.15, 0.1)
# Quarterly revenue is capped at the larger of two values: a multiple of the buyer's second-highest
# quarter, and a multiple of a typical buyer's highest quarter.
BUYER_CAP_MULTIPLIER = 3
TYPICAL_CAP_MULTIPLIER = 20
# Shrink each group's multiplier towards 1 by adding this many pseudo-observations with ratio 1.
PRIOR_BUYERS = 2
# Bounds on the ratio of the forecast total to the last observed quarter's total.
TOTAL_RATIO_BOUNDS = (0.6, 1.25)

# Buyer group key: recency in months, bucketed purchases over the last year, and tenure in quarters.
_KIND = """concat_ws('/',
    least(months_quiet, 4), least(floor(log(4, 1 + recent_purchases)), 5), least(quarters_known, 3)
) AS kind"""


def quarter_start_snapshots(sales: DataFrame, quarter: ReportWindow) -> DataFrame:
    """Build each buyer's `kind`, `recent` revenues and target at each quarter start to `quarter`.

    `origin` counts quarters back from `quarter`. Within a snapshot, `age` 0 is the forecast quarter
    and 1 is the last observed quarter. Rows are repartitioned by customer before exploding by
    origin, so the exploded rows are not shuffled. Historical snapshots with a zero run rate carry
    no training signal and are dropped.
    """
    ages = range(1, len(RUN_RATE_WEIGHTS) + 1)
    revenue_exprs = (
        f"double(greatest(sum(revenue) FILTER (WHERE age = {age}), 0))" for age in ages
    )
    return (
        sales.withColumn(
            "months_back", month_diff(F.lit(quarter.start), "report_month")
        )
        .groupBy("customer_id", F.expr("int((months_back + 2) div 3) AS back"))
        .agg(
            *sum_columns("purchases", "revenue"),
            F.min("months_back").alias("months_back"),
        )
        .repartition("customer_id")
        .selectExpr("*", "explode(sequence(0, back)) AS origin")
        .withColumn("age", F.expr("back - origin"))
        .groupBy("customer_id", "origin")
        .agg(
            total("revenue", "age = 1", "last_quarter_revenue"),
            total("revenue", "age = 0", "actual_revenue"),
            F.array(*map(F.expr, revenue_exprs)).alias("recent"),
            total("purchases", f"age BETWEEN 1 AND {len(ages)}", "recent_purchases"),
            F.expr(
                "min(months_back - 3 * origin) FILTER (WHERE age > 0) AS months_quiet"
            ),
            F.max("age").alias("quarters_known"),
        )
        .filter("quarters_known > 0 AND (origin = 0 OR array_max(recent) > 0)")
        .selectExpr(
            "customer_id",
            "origin",
            "last_quarter_revenue",
            "actual_revenue",
            "recent",
            _KIND,
        )
    )


def with_run_rates(snapshots: DataFrame) -> DataFrame:
    """Add `run_rate`. The quarterly cap never exceeds the top buyer's last-quarter revenue."""
    typical_peak, max_revenue = (
        snapshots.filter("origin = 0")
        .selectExpr("round(exp(avg(ln(array_max(recent)))), 2)", "max(recent[0])")
        .first()
    )
    buyer_cap = BUYER_CAP_MULTIPLIER * F.sort_array("recent", asc=False)[1]
    cap = F.least(
        F.greatest(buyer_cap, F.lit(TYPICAL_CAP_MULTIPLIER * (typical_peak or 0))),
        F.lit(max_revenue),
    )
    terms = (
        w * F.least(F.col("recent")[age], cap) for age, w in enumerate(RUN_RATE_WEIGHTS)
    )
    return snapshots.withColumn("run_rate", sum(terms))


def fit_multipliers(training_df: DataFrame) -> Column:
    """Fit a multiplier per buyer group (at most 72) and return an expression over `kind`.

    Uses the median across training quarters for robustness to an outlier quarter.
    """
    ratio_sql = "double(sum(greatest(actual_revenue, 0))) / sum(run_rate)"
    multiplier_sql = f"(count(*) * {ratio_sql} + {PRIOR_BUYERS}) / (count(*) + {PRIOR_BUYERS}) AS multiple"
    by_quarter = (
        training_df.filter("run_rate > 0")
        .groupBy("kind", "origin")
        .agg(F.expr(multiplier_sql))
    )
    multipliers = by_quarter.groupBy("kind").agg(F.median("multiple")).collect()
    cases = "".join(f"WHEN '{kind}' THEN {value}D " for kind, value in multipliers)
    return F.expr(f"CASE kind {cases} ELSE 1D END" if multipliers else "1D")


def calibrate_forecast(buyers: DataFrame, forecast: Column) -> Column:
    """Blend the forecast with last quarter's revenue as needed to satisfy `TOTAL_RATIO_BOUNDS`."""
    baseline = F.col("recent")[0]
    sums = (
        F.sum(value).cast("double")
        for value in (forecast, baseline, "last_quarter_revenue")
    )
    forecast_total, baseline_total, previous_total = buyers.agg(*sums).first()
    if not previous_total or previous_total < 0:
        return forecast
    lower, upper = (previous_total * ratio for ratio in TOTAL_RATIO_BOUNDS)
    if lower <= forecast_total <= upper:
        return forecast
    weight = (min(max(forecast_total, lower), upper) - previous_total) / (
        forecast_total - previous_total
    )
    return weight * forecast + (1 - weight) * previous_total / baseline_total * baseline


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Forecast each existing buyer's revenue in the window's last three months.

    Returns one row per buyer, with actual revenue for the previous and the forecast quarter. The
    sum of the forecasts estimates the value of the existing customer base.
    """
    sales = Inputs(spark, data_dir).sales(window.end)
    snapshots = materialize(
        quarter_start_snapshots(sales, window.latest(3)), "snapshots"
    )
    snapshots = with_run_rates(snapshots)
    buyers = snapshots.filter("origin = 0")
    forecast = fit_multipliers(snapshots.filter("origin > 0")) * F.col("run_rate")
    return buyers.select(
        "customer_id",
        "last_quarter_revenue",
        "actual_revenue",
        calibrate_forecast(buyers, forecast).alias("predicted_revenue"),
    )
