"""Approximate counts and quantiles from mergeable summaries of fixed size.

A summary is built before the shuffle, so these operators move kilobytes where their exact
counterparts move a row per customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.functions.columns import MONEY
from buyerflow.functions.dates import shift_months, month_sequence
from buyerflow.operators.measures import CUSTOMER_MEASURES
from buyerflow.settings import ReportWindow

HLL_LOG_SIZE = 14  # standard error 0.8%, at most 16 KB
THETA_LOG_SIZE = 15  # standard error 0.6% of the union of two sets, at most 256 KB
QUANTILE_SKETCH_SIZE = 4096  # rank error below 0.1%
FREQUENT_ITEMS_SKETCH_SIZE = (
    10_000  # counts are too high by at most 0.035% of all purchases
)
HEAVY_BUYER_SHARE_DENOMINATOR = (
    1000  # a heavy buyer makes at least one purchase in this many
)


def _buyer_hash(where: str | None = None) -> Column:
    # Sketches skip empty strings, but the empty id is a customer too.
    return F.expr(f"if({where or 'true'}, xxhash64(customer_id), NULL)")


def buyer_sketches(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact `purchases` and a HyperLogLog `buyer_sketch` per group."""
    sketch = F.hll_sketch_agg(_buyer_hash(), HLL_LOG_SIZE).alias("buyer_sketch")
    return sales.groupBy(*keys).agg(total("purchases"), sketch)


def estimate_buyers(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact `purchases` and a `buyers_estimate` per group."""
    estimate = F.hll_sketch_estimate("buyer_sketch").alias("buyers_estimate")
    return buyer_sketches(sales, *keys).select(*keys, "purchases", estimate)


def estimate_segment_customers(segmented: DataFrame) -> DataFrame:
    """The eight monthly buyer counts of the core measures, as estimates."""
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(_buyer_hash(who), HLL_LOG_SIZE)).alias(
            name
        )
        for name, who in CUSTOMER_MEASURES.items()
    ]
    months = segmented.filter("purchases > 0").groupBy("report_month")
    return months.agg(total("purchases", name="txn_total"), *estimates)


def estimate_period_buyers(sketches: DataFrame, window_start: date) -> DataFrame:
    """Merge monthly `buyer_sketches` by platform into quarters, years and the whole window.

    Each period also gets a row with a null platform, for all platforms together.
    """
    periods = f"""stack(3,
        'quarter', trunc(report_month, 'quarter'),
        'year', trunc(report_month, 'year'),
        'window', DATE '{window_start}'
    ) AS (period_kind, period_start)"""
    period = ["period_kind", "period_start"]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias(
        "buyers_estimate"
    )
    return (
        sketches.selectExpr("*", periods)
        .groupingSets([[*period, "platform"], period], *period, "platform")
        .agg(total("purchases"), estimate)
    )


def estimate_buyer_overlap(sales: DataFrame, window: ReportWindow) -> DataFrame:
    """Estimate the buyers that every two months share, by intersecting their theta sketches."""
    # The join implies this filter on one side only; stating it lets both sides share one scan.
    months = sales.filter("report_month IS NOT NULL").groupBy("report_month")
    sketches = months.agg(F.theta_sketch_agg(_buyer_hash(), THETA_LOG_SIZE))
    later_months = month_sequence(
        shift_months("base_month", 1), F.lit(window.last_month)
    )
    base_buyers = F.theta_sketch_estimate("base")
    shared_buyers = F.theta_sketch_estimate(F.theta_intersection("base", "later"))
    return (
        sketches.toDF("base_month", "base")
        .withColumn("later_month", F.explode(later_months))
        .join(sketches.toDF("later_month", "later"), "later_month")
        .select(
            "base_month",
            "later_month",
            base_buyers.alias("base_buyers"),
            F.least(shared_buyers, base_buyers).alias("shared_buyers"),
        )
    )


def estimate_amount_quantiles(sales: DataFrame, *keys: str) -> DataFrame:
    """Approximate `p50`, `p90` and `p99` of the amounts per group.

    The sketch holds whole cents rather than doubles, so each answer is exactly one of the amounts.
    """
    cents = F.kll_sketch_agg_bigint(
        F.expr("bigint(amount * 100)"), QUANTILE_SKETCH_SIZE
    )
    quantiles = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {p / 100}D) * 0.01 AS {MONEY}) AS p{p}"
        for p in (50, 90, 99)
    ]
    return (
        sales.filter("amount IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("priced_purchases"), cents.alias("cents"))
        .selectExpr(*keys, "priced_purchases", *quantiles)
    )


def find_heavy_buyers(sales: DataFrame) -> DataFrame:
    """Each month's customers with about 0.1% of its purchases or more, from one row per purchase.

    The frequent-items sketch never counts too low, so nobody above the line is missed.
    """
    frequent = f"approx_top_k(customer_id, {FREQUENT_ITEMS_SKETCH_SIZE}, {FREQUENT_ITEMS_SKETCH_SIZE}) AS frequent"
    return (
        sales.groupBy("report_month")
        .agg(F.expr(frequent), F.count("*").alias("month_purchases"))
        .selectExpr(
            "report_month",
            "inline(frequent) AS (customer_id, purchases_estimate)",
            "month_purchases",
        )
        .filter(
            f"purchases_estimate * {HEAVY_BUYER_SHARE_DENOMINATOR} >= month_purchases"
        )
    )
