"""Analyze purchases and buyer transitions across platforms, categories and variants.

Each buyer's labels are aggregated into a set, and buyers are counted per distinct set before the
sets are exploded. The exploded row count thus scales with the label maps, not the customer count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.dates import shift_months
from buyerflow.functions.label_sets import create_label_set
from buyerflow.functions.ratios import growth, percent, safe_ratio
from buyerflow.operators.grids import (
    expand_grid_by_labels,
    group_on_grid,
    build_month_grid,
)
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.lifecycle import buyer_months, customer_window_spec
from buyerflow.operators.purchases import filter_date_range, filter_report_window
from buyerflow.settings import ReportWindow, shift_month
from buyerflow.sources.scratch import materialize


def platform_transitions(
    sales: DataFrame, platforms: list[str], window: ReportWindow
) -> DataFrame:
    """Count each platform's prior-month buyers who stayed, switched platforms or lapsed."""
    platform_set = create_label_set("platform", platforms)
    next_month = shift_months("report_month", 1)
    is_retained = F.lead("report_month").over(customer_window_spec()) == next_month
    transitions = (
        buyer_months(sales, *platform_set.gather())
        .withColumn("platforms", platform_set.members())
        .select(
            next_month.alias("month"),
            "platforms",
            F.when(is_retained, F.lead("platforms").over(customer_window_spec())).alias(
                "afterwards"
            ),
        )
    )
    return (
        filter_report_window(transitions, window, "month")
        .groupBy("month", "platforms", "afterwards")
        .count()
        .withColumn("platform", F.explode("platforms"))
        .groupBy(F.col("month").alias("report_month"), "platform")
        .agg(
            total("count", name="prev_buyers"),
            total("count", "array_contains(afterwards, platform)", "stayed"),
            total("count", "NOT array_contains(afterwards, platform)", "moved"),
            total("count", "afterwards IS NULL", "lapsed"),
        )
        .withColumn("retention_rate", percent("stayed", "prev_buyers"))
    )


def platform_combinations(sales: DataFrame, platforms: list[str]) -> DataFrame:
    """Aggregate monthly buyers and sales by the exact set of platforms that each buyer used."""
    platform_set = create_label_set("platform", platforms)
    return (
        buyer_months(sales, *platform_set.gather())
        .groupBy(
            "report_month",
            F.array_join(platform_set.members(), "|").alias("platform_set"),
        )
        .agg(F.count("*").alias("buyers"), *sum_columns("purchases", "revenue"))
    )


def category_pairs(sales: DataFrame, categories: list[str]) -> DataFrame:
    """Compute shared buyers, confidence and lift for each co-occurring ordered category pair."""
    category_set = create_label_set("category", categories)
    baskets = (
        sales.groupBy("customer_id")
        .agg(*category_set.gather())
        .groupBy(*category_set.columns)
        .count()
        .withColumn("basket", category_set.members())
    )
    # Self-pairs give each category's buyer count. Only a basket's first self-pair contributes to
    # the overall total, so each buyer is counted once.
    pairs = (
        baskets.withColumn("category_a", F.explode("basket"))
        .withColumn("category_b", F.explode("basket"))
        .groupBy("category_a", "category_b")
        .agg(
            total("count", name="shared_buyers"),
            total(
                "count",
                "category_a = basket[0] AND category_b = basket[0]",
                "distinct_buyers",
            ),
        )
        .selectExpr(
            "category_a",
            "category_b",
            "max(shared_buyers) OVER (PARTITION BY category_a) AS buyers_a",
            "max(shared_buyers) OVER (PARTITION BY category_b) AS buyers_b",
            "shared_buyers",
            "sum(distinct_buyers) OVER () AS all_buyers",
        )
    )
    return (
        pairs.filter("category_a <> category_b")
        .withColumn("confidence", F.expr("shared_buyers / buyers_a"))
        .withColumn("lift", F.expr("confidence / (buyers_b / all_buyers)"))
        .drop("all_buyers")
    )


def acquisition_outcomes(sales: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute next-month retention and 90-day revenue by first-purchase platform and category.

    Covers customers whose first-ever purchase falls in `window`. `sales` must include all history.
    """
    first_purchase = F.expr(
        "min(struct(created_at AS first_at, txn_id, platform, category)) AS first"
    )
    # The 90-day period can extend into a fourth month.
    sales = filter_date_range(sales, "created_at", None, shift_month(window.end, 4))
    first_purchases = (
        sales.groupBy("customer_id")
        .agg(first_purchase, total("purchases"))
        .select(
            "customer_id",
            "purchases",
            "first.first_at",
            "first.platform",
            "first.category",
        )
    )
    first_purchases = materialize(
        filter_report_window(first_purchases, window, "first_at"), "first-purchases"
    )
    outcome_sales = filter_date_range(sales, "created_at", window.start, None)
    outcome_sales = outcome_sales.select(
        "customer_id", "created_at", "report_month", "revenue"
    )
    is_next_month = F.expr("report_month = add_months(trunc(first_at, 'month'), 1)")
    return (
        lookup_join(
            outcome_sales,
            first_purchases,
            ["customer_id"],
            "inner",
            row_counts="purchases",
        )
        .filter("created_at < first_at + INTERVAL 90 DAYS")
        .groupBy("platform", "category", "customer_id")
        .agg(total("revenue"), F.max(is_next_month).alias("retained"))
        .groupBy("platform", "category")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("retained").alias("retained_next_month"),
            total("revenue", name="revenue_90d"),
        )
        .withColumn("revenue_per_customer", safe_ratio("revenue_90d", "customers"))
    )


def best_sellers(variant_months: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` variants by revenue for each month and category."""
    rank_spec = Window.partitionBy("report_month", "category").orderBy(
        F.desc("revenue"), "variant_id"
    )
    ranked = variant_months.withColumn("sales_rank", F.row_number().over(rank_spec))
    return ranked.filter(F.col("sales_rank") <= top_n).select(
        "report_month",
        "category",
        "sales_rank",
        "variant_id",
        "revenue",
        "purchases",
        "buyers",
    )


def price_volume_effects(variant_months: DataFrame, window: ReportWindow) -> DataFrame:
    """Build a revenue bridge per category from the prior month (`opening`) to this one (`closing`).

    For variants sold in both months, `volume` is the change in purchases valued at the prior mean
    amount (in whole cents), and `price` is the remainder. Variants sold in only one of the months
    count as `added` or `dropped`.
    """
    shifted = variant_months.selectExpr(
        "*", "explode(array(0, 1)) AS shift"
    ).withColumn("report_month", shift_months("report_month", "shift"))
    sold_in_both_months = "sold > 0 AND sold_before > 0"
    volume_effect = (
        "(opening * 100 div nullif(sold_before, 0)) * 0.01 * (sold - sold_before)"
    )
    return (
        filter_report_window(shifted, window)
        .groupBy("report_month", "category", "variant_id")
        .agg(
            total("purchases", "shift = 1", "sold_before"),
            total("revenue", "shift = 1", "opening"),
            total("purchases", "shift = 0", "sold"),
            total("revenue", "shift = 0", "closing"),
        )
        .groupBy("report_month", "category")
        .agg(
            total("opening"),
            total(volume_effect, sold_in_both_months, "volume"),
            total(f"closing - opening - {volume_effect}", sold_in_both_months, "price"),
            total("closing", "sold_before = 0", "added"),
            total("opening", "sold = 0", "dropped"),
            total("closing"),
        )
    )


def year_over_year(
    sales: DataFrame, categories: list[str], window: ReportWindow
) -> DataFrame:
    """Compute monthly category revenue with prior-year, year-to-date and trailing 12-month values.

    `sales` must cover the window and the twelve months before it.
    """
    revenue = sales.groupBy("report_month", "category").agg(total("revenue"))
    month_grid = build_month_grid(sales.sparkSession, window.reaching_back(12))
    category_spec = Window.partitionBy("category").orderBy("report_month")
    ytd_spec = Window.partitionBy("category", F.year("report_month")).orderBy(
        "report_month"
    )
    metrics = (
        group_on_grid(
            revenue, expand_grid_by_labels(month_grid, "category", categories)
        )
        .agg(total("revenue"))
        .withColumns(
            {
                "revenue_year_before": F.lag("revenue", 12).over(category_spec),
                "revenue_ytd": F.sum("revenue").over(ytd_spec),
                "revenue_12m": F.sum("revenue").over(category_spec.rowsBetween(-11, 0)),
            }
        )
    )
    window_metrics = filter_report_window(metrics, window)
    return window_metrics.withColumn(
        "yoy_growth", growth("revenue", "revenue_year_before")
    )
