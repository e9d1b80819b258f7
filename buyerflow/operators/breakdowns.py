"""Monthly revenue, purchases and distinct buyers by platform or category.

Labels stay in long format and are never pivoted, so query plan size is independent of their number.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import sum_columns
from buyerflow.functions.columns import string_array
from buyerflow.functions.frames import union_by_name
from buyerflow.operators.grids import build_single_row_grid

# Per-label measure -> the monthly total used as the denominator of its share.
MONTH_TOTALS = {
    "revenue": "gross_sales",
    "purchases": "txn_total",
    "buyers": "cust_total",
}
# Dimension -> the column with its raw values.
RAW_COLUMNS = {"platform": "marketplace_name", "category": "category_raw"}


def aggregate_sales(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate `revenue`, `purchases` and exact distinct `buyers` by month and `dimensions`."""
    return sales.groupBy("report_month", *dimensions).agg(
        *sum_columns("revenue", "purchases"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def with_measure_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Rename a breakdown's measures to `rev_<suffix>`, `txn_<suffix>` and `cust_<suffix>`."""
    return df.withColumnsRenamed(
        {
            "revenue": f"rev_{suffix}",
            "purchases": f"txn_{suffix}",
            "buyers": f"cust_{suffix}",
        }
    )


def monthly_sums(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Sum `revenue` and `purchases` by month and `dimensions`, with no customer-level shuffle."""
    return sales.groupBy("report_month", *dimensions).agg(
        *sum_columns("revenue", "purchases")
    )


def aggregate_by_label(sales: DataFrame, dimension: str) -> DataFrame:
    """Run `aggregate_sales` by `dimension` and `label`. Monthly totals have a null dimension."""
    stack_sql = (
        f"stack(2, '{dimension}', {dimension}, NULL, NULL) AS (dimension, label)"
    )
    return aggregate_sales(sales.selectExpr("*", stack_sql), "dimension", "label")


def attach_month_totals(
    aggregates: DataFrame,
    report_labels: Mapping[str, list[str]],
    months: Sequence[date],
) -> DataFrame:
    """Return one row per month, `dimension` and reported `label`, with the month's overall totals.

    `aggregates` matches the output of `aggregate_by_label`, but a month's totals may span several
    rows. Labels without sales have null measures, not 0. `label_order` starts at 1, and each
    dimension also has a header row at position 0 with a null label.
    """
    base_grid = build_single_row_grid(aggregates.sparkSession)
    month = F.explode(string_array(list(map(str, months))).cast("array<date>"))
    label_grids = (
        base_grid.select(
            F.lit(dimension).alias("dimension"),
            F.posexplode(string_array([None, *labels])).alias("label_order", "label"),
        )
        for dimension, labels in report_labels.items()
    )
    grid = union_by_name(*label_grids).withColumn("report_month", month)
    total_sql = "coalesce(sum(if(dimension IS NULL, {}, NULL)) OVER (PARTITION BY report_month), 0)"
    return (
        union_by_name(aggregates.filter("dimension IS NULL OR label IS NOT NULL"), grid)
        # The report layout bounds the row count; a single partition avoids downstream shuffles.
        .repartition(1)
        .groupBy("report_month", "dimension", "label")
        .agg(
            F.max("label_order").alias("label_order"),
            *(F.sum(m).alias(m) for m in MONTH_TOTALS),
        )
        .withColumns(
            {
                total_col: F.expr(total_sql.format(m))
                for m, total_col in MONTH_TOTALS.items()
            }
        )
        .filter("label_order IS NOT NULL")
    )
