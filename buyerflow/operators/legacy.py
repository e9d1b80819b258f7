"""Legacy ("as coded") rules, used to reconcile with figures that were published under them.

They differ from the metric definitions as follows:

- Signups count registration rows, so repeat registrations are not deduplicated.
- A missing signup or first purchase defaults to 1970. Unregistered first-time buyers thus count as
  harvested, and customers who never buy are excluded from last month's unconverted signups.
- The empty customer ID never counts as retained.
- Months without sales are omitted, and growth calculations skip them. Growth from zero is infinite.
- Running totals are null before the first and after the last signup or first purchase.
- When several raw names map to the same label, only the one that sorts last is printed.
- Duplicate catalogue listings of a variant multiply its sales (join fan-out).
- Platform and category shares have one decimal place instead of two.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.columns import MONEY, is_non_empty, fill_null
from buyerflow.operators.breakdowns import MONTH_TOTALS, aggregate_sales
from buyerflow.operators.labels import join_catalogue, add_label
from buyerflow.operators.lifecycle import (
    classify_segments,
    add_customer_history,
    aggregate_customer_periods,
)
from buyerflow.operators.measures import aggregate_monthly_counts
from buyerflow.settings import OTHER, LabelMap

PLACEHOLDER_MONTH = date(1970, 1, 1)
SHARE_DECIMALS = 1


def aggregate_legacy_counts(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Run `aggregate_monthly_counts` under the legacy rules.

    Requires all rows, including those after the report window.
    """
    history = add_customer_history(
        aggregate_customer_periods(sales, registrations)
    ).withColumns(
        {
            "signup_month": fill_null("signup_month", PLACEHOLDER_MONTH),
            "first_purchase_month": fill_null(
                "first_purchase_month", PLACEHOLDER_MONTH
            ),
            "bought_prev_month": F.col("bought_prev_month")
            & is_non_empty("customer_id"),
        }
    )
    return aggregate_monthly_counts(classify_segments(history))


def apply_legacy_rules(monthly: DataFrame) -> DataFrame:
    """Apply the legacy rules to the monthly measures.

    `monthly` is the unfiltered result of `compute_monthly_measures` on `aggregate_legacy_counts`.
    """
    milestone_month = "if(total_new_signups + first_buyers > 0, report_month, NULL)"
    in_milestone_range = F.expr(
        f"""add_months(report_month, -1)
            BETWEEN min({milestone_month}) OVER () AND max({milestone_month}) OVER ()"""
    )
    running_totals = ("cum_signups_prev_month", "cum_buyers_prev_month")
    return (
        monthly.withColumns(
            {name: F.when(in_milestone_range, F.col(name)) for name in running_totals}
        )
        .withColumn("total_new_signups", F.col("registration_rows"))
        .filter("txn_total > 0")
    )


def aggregate_by_raw_platform(sales: DataFrame) -> DataFrame:
    """Aggregate sales by `platform_raw`, the marketplace name before label mapping."""
    return aggregate_sales(
        sales.withColumnRenamed("marketplace_name", "platform_raw"), "platform_raw"
    )


def aggregate_by_raw_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by `category_raw`, counting each sale once per catalogue row of its variant.

    Duplicate catalogue rows are collapsed into a weight, so they do not fan out the sales rows.
    """
    listings = products.groupBy(
        "variant_id", F.col("transformed_category").alias("category_raw")
    )
    weighted = join_catalogue(
        sales, listings.agg(F.count("*").alias("listings"))
    ).withColumns(
        {
            "purchases": F.expr("purchases * coalesce(listings, 1)"),
            "revenue": F.expr("revenue * coalesce(listings, 1)").cast(MONEY),
        }
    )
    return aggregate_sales(weighted, "category_raw")


def mark_printed(
    raw_breakdown: DataFrame, dimension: str, mapping: LabelMap
) -> DataFrame:
    """Add the label, and flag as `printed` the mapped raw name that sorts last per month and label."""
    raw_col = f"{dimension}_raw"
    is_mapped = F.isnotnull(dimension)
    label_spec = Window.partitionBy("report_month", dimension)
    return (
        add_label(raw_breakdown, dimension, raw_col, mapping, fallback=None)
        .withColumn(
            "printed", is_mapped & (F.col(raw_col) == F.max(raw_col).over(label_spec))
        )
        .withColumn(dimension, fill_null(dimension, OTHER))
    )


def get_printed_cells(
    raw_breakdown: DataFrame, dimension: str, mapping: LabelMap
) -> DataFrame:
    """Return the `printed` rows of a raw breakdown, keyed by month, `dimension` and `label`."""
    printed = mark_printed(raw_breakdown, dimension, mapping).filter("printed")
    return printed.selectExpr(
        "report_month",
        f"'{dimension}' AS dimension",
        f"{dimension} AS label",
        *MONTH_TOTALS,
    )
