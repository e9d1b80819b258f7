"""Predict each customer's monthly purchase probability from features as of the month's start."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where
from buyerflow.functions.dates import shift_months, month_diff, month_sequence
from buyerflow.functions.frames import union_by_name
from buyerflow.operators.lifecycle import (
    aggregate_customer_periods,
    customer_window_spec,
)
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import cached, materialize

# Default training window. Limited to recent months because purchase behaviour drifts.
TRAINING_MONTHS = 6
REGULARIZATION = 1e-4

# Customer pool -> logistic regression features, as SQL expressions over the snapshot columns.
FEATURES = {
    "active": (
        "recent_months",
        "ln(recent_months)",
        "ln(tenure)",
        "last_volume",
        "lifetime_volume",
    ),
    "lapsed": (
        "ln(months_quiet)",
        "1 / months_quiet",
        "ln(recent_months)",
        "lifetime_volume",
    ),
    "never_bought": ("ln(tenure)", "1 / tenure"),
}
_POOL = "if(months_quiet = 1, 'active', if(months_quiet > 1, 'lapsed', 'never_bought')) AS pool"


def month_start_snapshots(
    customer_months: DataFrame, window: ReportWindow
) -> DataFrame:
    """Build each known customer's `pool`, features and label at each month start in `window`.

    To avoid leakage, features use only the history up to an input row, and each row yields
    snapshots for later months only. Only the label, `bought`, comes from the snapshot month.
    """
    history_spec = customer_window_spec()
    six_month_spec = "PARTITION BY customer_id ORDER BY report_month RANGE INTERVAL 5 MONTHS PRECEDING"
    history = customer_months.select(
        "customer_id",
        F.col("report_month").alias("seen"),
        F.first("report_month").over(history_spec).alias("entered"),
        F.expr("max(if(purchases > 0, report_month, NULL))")
        .over(history_spec)
        .alias("last_active"),
        F.expr(f"count_if(purchases > 0) OVER ({six_month_spec}) AS recent_months"),
        F.expr("last(nullif(purchases, 0), true)")
        .over(history_spec)
        .alias("last_purchases"),
        F.sum("purchases").over(history_spec).alias("lifetime_purchases"),
        F.lead("report_month").over(history_spec).alias("next_seen"),
        F.lead("purchases").over(history_spec).alias("next_purchases"),
    )
    snapshot_months = month_sequence(
        F.greatest(shift_months("seen", 1), F.lit(window.start)),
        F.least("next_seen", F.lit(window.last_month)),
    )
    return (
        history.withColumn("report_month", F.explode(snapshot_months))
        .withColumns(
            {
                "tenure": month_diff("report_month", "entered"),
                "months_quiet": month_diff("report_month", "last_active"),
            }
        )
        .selectExpr(
            "customer_id",
            "report_month",
            _POOL,
            "least(tenure, 48) AS tenure",
            "least(coalesce(months_quiet, 48), 48) AS months_quiet",
            "greatest(recent_months, 1) AS recent_months",
            "least(floor(log2(1 + coalesce(last_purchases, 0))), 5) AS last_volume",
            "least(floor(log2(1 + lifetime_purchases)), 8) AS lifetime_volume",
            "report_month <=> next_seen AND next_purchases > 0 AS bought",
        )
    )


def fit_propensity_model(training_df: DataFrame, features: tuple[str, ...]) -> Column:
    """Fit a logistic regression on the `bought` label and return its scoring expression.

    Features derive from small, bounded integers, so the training data aggregates to at most about
    100,000 weighted rows. These fit in one partition, making the cost per iteration independent of
    the customer count. A pseudocount of one per class, spread across the rows, keeps the
    coefficients finite when all observed labels are the same.
    """
    label_counts = training_df.groupBy(
        F.array(*map(F.expr, features)).alias("traits")
    ).agg(count_where("bought", "buyers"), count_where("NOT bought", "others"))
    with cached(
        label_counts.repartition(1).sortWithinPartitions("traits")
    ) as label_counts:
        count = label_counts.count()
        if count == 0:
            return F.lit(0.5)
        labels_sql = f"stack(2, 1, buyers + 1 / {count}, 0, others + 1 / {count}) AS (label, weight)"
        weighted = label_counts.select(
            array_to_vector("traits").alias("features"), F.expr(labels_sql)
        )
        regression = LogisticRegression(
            weightCol="weight", regParam=REGULARIZATION, tol=1e-5
        )
        model = regression.fit(weighted)
    terms = [
        f"{weight}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def score_pools(
    inputs: Inputs, window: ReportWindow, training_months: int, *pools: str
) -> DataFrame:
    """Score the window's last month, using one model per pool trained on the preceding months.

    Training uses all customers' labels from the last `training_months`. Features cover all history.
    """
    if training_months < 1:
        raise ValueError("training needs at least one month")
    customer_months = aggregate_customer_periods(
        inputs.sales(window.end), inputs.registrations_before(window.end)
    )
    snapshot_window = window.latest(training_months + 1)
    snapshots = month_start_snapshots(customer_months, snapshot_window).filter(
        F.col("pool").isin(*pools)
    )
    snapshots = materialize(snapshots, "snapshots")
    return union_by_name(
        *(_score_pool(snapshots, pool, snapshot_window) for pool in pools)
    )


def _score_pool(snapshots: DataFrame, pool: str, window: ReportWindow) -> DataFrame:
    pool_df = snapshots.filter(F.col("pool") == pool)
    # Add an indicator for each older month so that a promotion is not attributed to customer
    # behaviour. The scoring month and the month before it share the baseline.
    scoring_month = window.last_month
    older_months = window.months[:-2]
    features = (
        *FEATURES[pool],
        *(f"int(report_month = '{month}')" for month in older_months),
    )
    probability = fit_propensity_model(
        pool_df.filter(F.col("report_month") < scoring_month), features
    )
    return pool_df.filter(F.col("report_month") == scoring_month).select(
        "customer_id", "pool", probability.alias("probability"), "bought"
    )


def retention_propensity(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Predict the probability that each prior-month buyer buys again in the window's last month.

    Returns one row per such buyer, for churn prevention. `retained` is the observed outcome. The
    model is trained on the preceding `training_months`.
    """
    scored = score_pools(Inputs(spark, data_dir), window, training_months, "active")
    return scored.selectExpr("customer_id", "probability", "bought AS retained")


def dormant_conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Predict the probability that each dormant customer buys in the window's last month.

    Returns one row per customer who has lapsed or never bought, for campaign targeting. `bought` is
    the observed outcome. The models are trained on the preceding `training_months`.
    """
    return score_pools(
        Inputs(spark, data_dir), window, training_months, "never_bought", "lapsed"
    )
