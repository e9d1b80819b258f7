"""Reshape monthly metrics into numbered report lines and pivot months into columns."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import string_array
from buyerflow.functions.frames import union_by_name
from buyerflow.operators import layout
from buyerflow.operators.breakdowns import MONTH_TOTALS
from buyerflow.operators.metrics import add_mom_growth, add_pct_share

# Hard-coded English month names keep report column names independent of the locale.
_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def build_report_lines(
    figure_rows: DataFrame, infinite_from_zero: bool = False
) -> DataFrame:
    """Expand `build_figure_rows` output to long format: `row_order`, `metric`, `report_month`, `value`.

    Labels are not unique, so only `row_order` identifies a report line.
    """
    with_growth = add_mom_growth(
        figure_rows, ["value"], ["first_line"], infinite_from_zero
    )
    explode_expr = "posexplode(slice(array(value, value_mom, value_pct), 1, lines)) AS (place, part)"
    return (
        add_pct_share(with_growth, {"value": "whole"}, decimals="decimals")
        .selectExpr("report_month", "first_line", "label", explode_expr)
        .selectExpr(
            "first_line + place AS row_order",
            f"array(label, '{layout.GROWTH_LABEL}', '{layout.SHARE_LABEL}')[place] AS metric",
            "report_month",
            "part AS value",
        )
        .orderBy("row_order", "report_month")
    )


def build_figure_rows(monthly: DataFrame, figures: list[layout.Figure]) -> DataFrame:
    """Unpivot to one row per figure and month, so growth and share each need only one expression."""
    first_lines = accumulate((figure.lines for figure in figures), initial=1)
    stack_args = ", ".join(
        f"{index}, {first_line}, {figure.lines}, "
        f"double({figure.value or 'NULL'}), double({figure.share_of or 'NULL'})"
        for index, (figure, first_line) in enumerate(zip(figures, first_lines))
    )
    stacked = monthly.selectExpr(
        "report_month",
        f"{layout.SHARE_DECIMALS} AS decimals",
        f"stack({len(figures)}, {stack_args}) AS (number, first_line, lines, value, whole)",
    )
    labels = string_array([figure.label for figure in figures])
    return stacked.withColumn("label", F.get(labels, "number")).drop("number")


def build_breakdown_figure_rows(
    cells: DataFrame,
    printed_labels: Mapping[str, list[str]],
    first_line: int = 1,
    share_decimals: int = layout.SHARE_DECIMALS,
) -> DataFrame:
    """Unpivot the output of `attach_month_totals` to the `build_figure_rows` format.

    Each dimension has a section per measure: a heading, then value, growth and share for each label.
    """
    start_line_cases = dict.fromkeys(layout.BREAKDOWN_HEADINGS, "")
    for dimension, labels in printed_labels.items():
        for measure in start_line_cases:
            start_line_cases[measure] += f" WHEN '{dimension}' THEN {first_line}"
            first_line += 1 + 3 * len(labels)
    stack_args = ", ".join(
        f"coalesce(label, initcap(dimension) || ' {heading}'), "
        f"CASE dimension {start_line_cases[measure]} END + greatest(3 * label_order - 2, 0), "
        f"double({measure}), double({MONTH_TOTALS[measure]})"
        for measure, heading in layout.BREAKDOWN_HEADINGS.items()
    )
    return cells.selectExpr(
        "report_month",
        f"{share_decimals} AS decimals",
        "if(label_order = 0, 1, 3) AS lines",
        f"stack({len(start_line_cases)}, {stack_args}) AS (label, first_line, value, whole)",
    )


def pivot_by_month(lines: DataFrame, months: list[date]) -> DataFrame:
    """Pivot the long-format report to one row per line and one column per month, e.g. `jan_24`."""
    pivoted = (
        lines.groupBy("row_order", "metric").pivot("report_month", months).max("value")
    )
    return pivoted.toDF("row_order", "metric", *map(_month_column_name, months))


def month_rows(table: DataFrame, months: list[date]) -> DataFrame:
    """Unpivot month columns into rows, keeping null values. Inverse of `pivot_by_month`."""
    stack_args = ", ".join(
        f"DATE '{month}', {_month_column_name(month)}" for month in months
    )
    stack_expr = f"stack({len(months)}, {stack_args}) AS (report_month, value)"
    return table.selectExpr("row_order", "metric", stack_expr)


def _month_column_name(month: date) -> str:
    return f"{_MONTH_NAMES[month.month - 1]}_{month:%y}"


def diff_reports(**tables: DataFrame) -> DataFrame:
    """Return the cells that differ between two wide reports, with a value column per keyword name.

    A month missing from either report is treated as null in that report.
    """
    left_name, right_name = tables
    return (
        union_by_name(
            *(table.withColumn("source", F.lit(name)) for name, table in tables.items())
        )
        .unpivot(["source", "row_order", "metric"], None, "month", "value")
        .groupBy("row_order", "metric", "month")
        .pivot("source", [left_name, right_name])
        .max("value")
        .filter(f"{left_name} IS DISTINCT FROM {right_name}")
    )
