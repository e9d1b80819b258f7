"""Cluster buyers by behaviour to complement the rule-based segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.functions.dates import month_diff
from buyerflow.models.kmeans import standardize, with_clusters
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import materialize

FEATURES = {
    "frequency": "ln(1 + purchases)",
    "regularity": "ln(1 + active_months)",
    "idleness": "months_idle",
    "spend": "ln(1 + greatest(revenue, 0))",
}


def build_buyer_profiles(buyer_months: DataFrame, as_of_month: date) -> DataFrame:
    """Compute each buyer's lifetime totals and months since last purchase as of `as_of_month`."""
    return buyer_months.groupBy("customer_id").agg(
        total("purchases"),
        F.expr("int(count(*)) AS active_months"),
        month_diff(F.lit(as_of_month), F.max("report_month")).alias("months_idle"),
        total("revenue"),
    )


def buyer_clusters(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    groups: int = 5,
) -> DataFrame:
    """Cluster buyers with a purchase before the window's end by frequency, recency and spend.

    Returns one row per buyer. Cluster ids are unordered and may differ between runs on different
    data.
    """
    buyer_months = Inputs(spark, data_dir).buyer_months(window.end)
    profiles = materialize(
        build_buyer_profiles(buyer_months, window.last_month), "profiles"
    )
    return with_clusters(standardize(profiles, FEATURES), list(FEATURES), groups).drop(
        *FEATURES
    )
