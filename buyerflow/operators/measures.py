"""Core monthly measures: revenue, purchases and buyers by lifecycle segment.

A segment depends only on the customer and month. At that grain, distinct buyer counts reduce to
sums, so they can all be derived from the small output of `aggregate_monthly_counts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total, sum_columns
from buyerflow.functions.segments import POPULATIONS, in_segments
from buyerflow.operators.grids import group_by_month
from buyerflow.settings import ReportWindow

# Revenue column -> buyer predicate. By definition, the two "new" columns marked below cover more
# buyers than the corresponding purchase and buyer counts.
REVENUE_MEASURES = {
    "gross_sales": None,
    "rev_new_same_month": POPULATIONS["new_same_month"],
    "rev_new_prev_month": in_segments(
        "new_prev_month", "harvested_new"
    ),  # any earlier signup
    "rev_new_all": "recently_acquired",  # overlaps with rev_existing_all
    "rev_existing_retained": POPULATIONS["existing_retained"],
    "rev_existing_reactivated": POPULATIONS["existing_reactivated"],
    "rev_existing_all": POPULATIONS["existing_all"],
}
TRANSACTION_MEASURES = {
    "txn_total": None,
    **{f"txn_{name}": predicate for name, predicate in POPULATIONS.items()},
}
CUSTOMER_MEASURES = {
    **{f"cust_{name}": predicate for name, predicate in POPULATIONS.items()},
    "cust_total": None,
}

_SIGNED_UP = "registrations > 0 AND signup_month = report_month"
_NOT_BOUGHT_YET = (
    "(first_purchase_month IS NULL OR first_purchase_month > report_month)"
)


def aggregate_monthly_counts(segmented: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate segmented customer months into additive counts by month and segment.

    Also groups by `recently_acquired`, which flags a first purchase in the current or prior month.
    """
    recently_acquired = F.expr(
        "first_purchase_month >= add_months(report_month, -1) AS recently_acquired"
    )
    return segmented.groupBy("report_month", "segment", recently_acquired).agg(
        *sum_columns("revenue", "purchases", "registrations"),
        count_where("purchases > 0", "buyers"),
        count_where(
            "purchases > 0 AND first_purchase_month = report_month", "first_buyers"
        ),
        count_where(_SIGNED_UP, "signups"),
        count_where(f"{_SIGNED_UP} AND {_NOT_BOUGHT_YET}", "unconverted_signups"),
        *extra_aggs,
    )


def segment_revenue_aggs() -> list[Column]:
    return [
        total("revenue", predicate, name)
        for name, predicate in REVENUE_MEASURES.items()
    ]


def segment_transaction_aggs() -> list[Column]:
    return [
        total("purchases", predicate, name)
        for name, predicate in TRANSACTION_MEASURES.items()
    ]


def segment_customer_aggs() -> list[Column]:
    return [
        total("buyers", predicate, name)
        for name, predicate in CUSTOMER_MEASURES.items()
    ]


def compute_monthly_measures(
    monthly_counts: DataFrame, window: ReportWindow, *extra_aggs: Column
) -> DataFrame:
    """Compute one row of measures for each month in the report window or in `monthly_counts`.

    Running totals need the earlier months; remove them afterwards with `filter_report_window`.
    """
    monthly = group_by_month(monthly_counts, window).agg(
        *segment_revenue_aggs(),
        *segment_transaction_aggs(),
        *segment_customer_aggs(),
        total("first_buyers"),
        total("signups", name="total_new_signups"),
        total("registrations", name="registration_rows"),
        total("unconverted_signups"),
        *extra_aggs,
    )
    return monthly.withColumns(
        {
            "prev_month_total_buyers": previous_month_value("cust_total"),
            "prev_month_non_buyers_from_signups": previous_month_value(
                "unconverted_signups"
            ),
            "cum_signups_prev_month": sum_prior_months("total_new_signups"),
            "cum_buyers_prev_month": sum_prior_months("first_buyers"),
        }
    )


def previous_month_value(measure: str) -> Column:
    """Return `measure` for the previous calendar month in a monthly series, or 0 if missing."""
    return _sum_preceding(measure, "INTERVAL 1 MONTH")


def sum_prior_months(measure: str) -> Column:
    """Sum `measure` over all earlier months in a monthly series."""
    return _sum_preceding(measure, "UNBOUNDED")


def _sum_preceding(measure: str, lookback: str) -> Column:
    frame = f"RANGE BETWEEN {lookback} PRECEDING AND INTERVAL 1 MONTH PRECEDING"
    return F.expr(f"coalesce(sum({measure}) OVER (ORDER BY report_month {frame}), 0)")


def compute_segment_totals(
    segmented: DataFrame, period_column: str = "report_month"
) -> DataFrame:
    """Aggregate revenue, purchases and buyers by period and segment, omitting groups with no buyers."""
    return (
        segmented.filter("purchases > 0")
        .groupBy(period_column, "segment")
        .agg(*sum_columns("revenue", "purchases"), F.count("*").alias("buyers"))
    )
