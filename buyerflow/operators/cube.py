"""Sales cube by segment, platform and category, with exact distinct buyer counts at every level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import sum_columns
from buyerflow.operators.lifecycle import (
    classify_segments,
    add_customer_history,
    aggregate_customer_periods,
)
from buyerflow.operators.purchases import filter_report_window
from buyerflow.settings import ReportWindow

_BUYERS_BY_GROUPING_SQL = """CASE
    WHEN grouping(platform) = 1 AND grouping(category) = 1 THEN sum(month_buyers)
    WHEN grouping(category) = 1 THEN sum(platform_buyers)
    WHEN grouping(platform) = 1 THEN sum(category_buyers)
    ELSE sum(cell_buyers)
END AS buyers"""


def build_segment_cube(
    sales: DataFrame, registrations: DataFrame, window: ReportWindow
) -> DataFrame:
    """Aggregate monthly sales by every subset of the three dimensions. Requires full history.

    A cube with a distinct count would shuffle every purchase eight times. Instead, each buyer is
    flagged once per month, platform and category, which makes buyer counts additive. The cube then
    expands only the pre-aggregated cells.
    """
    customer_periods = aggregate_customer_periods(
        sales, registrations, dimensions=["platform", "category"]
    )
    flagged = customer_periods.selectExpr(
        "*",
        _first_row_flag_sql("month_buyers", order="platform, category"),
        _first_row_flag_sql("platform_buyers", "platform", order="platform, category"),
        _first_row_flag_sql("category_buyers", "category", order="category, platform"),
    )
    group_keys = ["report_month", "segment", "platform", "category"]
    return (
        filter_report_window(classify_segments(add_customer_history(flagged)), window)
        .filter("purchases > 0")
        .groupBy(*group_keys)
        .agg(
            *sum_columns(
                "revenue",
                "purchases",
                "month_buyers",
                "platform_buyers",
                "category_buyers",
            ),
            F.count("*").alias("cell_buyers"),
        )
        .cube(*group_keys)
        .agg(*sum_columns("revenue", "purchases"), F.expr(_BUYERS_BY_GROUPING_SQL))
        .filter("report_month IS NOT NULL")
    )


def _first_row_flag_sql(alias: str, *dimensions: str, order: str) -> str:
    """Return SQL for a 0/1 flag on a customer's first purchase row per month and `dimensions`."""
    over_clause = f"OVER (PARTITION BY customer_id ORDER BY report_month, {order})"
    group_exprs = ("if(purchases > 0, report_month, NULL)", *dimensions)
    matches_previous = " AND ".join(
        f"lag({expr}) {over_clause} <=> {expr}" for expr in group_exprs
    )
    return f"int(NOT ({matches_previous})) AS {alias}"
