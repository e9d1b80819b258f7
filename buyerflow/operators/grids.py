"""Date grids (date spines) that fill gaps in time series, so periods without sales still have rows.

These helpers are only for aggregated data, whose row count depends on the calendar and the labels
rather than the input volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from buyerflow.functions.columns import string_array
from buyerflow.functions.dates import shift_months, month_sequence
from buyerflow.functions.frames import union_by_name
from buyerflow.settings import ReportWindow


def build_single_row_grid(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, used as the base for other grids."""
    return spark.range(1, numPartitions=1).drop("id")


def build_month_grid(spark: SparkSession, window: ReportWindow) -> DataFrame:
    """Return one row per `report_month` in the window."""
    return _build_date_grid(
        spark, "report_month", window.start, window.last_month, "MONTH"
    )


def build_day_grid(spark: SparkSession, window: ReportWindow) -> DataFrame:
    """Return one row per `report_date` in the window."""
    return _build_date_grid(spark, "report_date", window.start, window.last_day, "DAY")


def _build_date_grid(
    spark: SparkSession, date_col: str, start: date, end: date, unit: str
) -> DataFrame:
    return build_single_row_grid(spark).selectExpr(
        f"explode(sequence(DATE '{start}', DATE '{end}', INTERVAL 1 {unit})) AS {date_col}"
    )


def expand_grid_by_labels(
    grid: DataFrame, dimension: str, labels: list[str]
) -> DataFrame:
    """Repeat every row of the grid once per label."""
    return grid.withColumn(dimension, F.explode(string_array(labels)))


def group_on_grid(df: DataFrame, grid: DataFrame) -> GroupedData:
    """Group aggregated rows by the grid's columns, ensuring a group for every grid row.

    The grid adds rows whose other columns are null, so sum instead of counting. The result has a
    single partition, which avoids a shuffle for each downstream running total and sort.
    """
    return union_by_name(df, grid).repartition(1).groupBy(*grid.columns)


def group_by_month(df: DataFrame, window: ReportWindow) -> GroupedData:
    """Apply `group_on_grid` with the window's month grid. Months outside the window are kept."""
    return group_on_grid(df, build_month_grid(df.sparkSession, window))


def fill_missing_months(
    df: DataFrame, per: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Add zero-filled rows for the missing months of each series, partitioned by `per`.

    Each series must have one row per `report_month`. It is filled from its own first month to its
    last, or to the month `through` if given.
    """
    measures = [name for name in df.columns if name not in (*per, "report_month")]
    next_month = F.lead("report_month").over(
        Window.partitionBy(*per).orderBy("report_month")
    )
    fill_end = F.coalesce(
        shift_months(next_month, -1), F.lit(through).cast("date"), "report_month"
    )
    return (
        df.withColumn("last_filled", fill_end)
        .withColumn("filled", F.explode(month_sequence("report_month", "last_filled")))
        .selectExpr(
            *per,
            "filled AS report_month",
            *(f"if(filled = report_month, {name}, 0) AS {name}" for name in measures),
        )
    )


def sort_by_month(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy("report_month", *keys)
