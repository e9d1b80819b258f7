"""Build the full monthly report from sales, registrations and the product catalogue."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from buyerflow.functions.frames import union_by_name
from buyerflow.operators import layout, legacy
from buyerflow.operators.audits import raw_value_totals, unlabelled_sales
from buyerflow.operators.breakdowns import (
    MONTH_TOTALS,
    RAW_COLUMNS,
    attach_month_totals,
    aggregate_sales,
)
from buyerflow.operators.grids import build_single_row_grid
from buyerflow.operators.labels import (
    add_category_label,
    join_product_category,
    add_platform_label,
)
from buyerflow.operators.lifecycle import build_segmented_periods
from buyerflow.operators.measures import (
    compute_monthly_measures,
    aggregate_monthly_counts,
)
from buyerflow.operators.metrics import lifecycle_rates, unit_metrics
from buyerflow.operators.purchases import filter_report_window
from buyerflow.operators.report_lines import (
    build_figure_rows,
    build_breakdown_figure_rows,
    pivot_by_month,
    build_report_lines,
)
from buyerflow.settings import OTHER, ReportSettings
from buyerflow.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class Report:
    """The metric-by-month `table`, monthly counts (`tally`) and in-window `unlabelled` sales.

    All three are backed by materialized tables, so reading them does not rescan the transactions.
    """

    table: DataFrame
    tally: DataFrame
    unlabelled: DataFrame


def build_growth_report(
    sales: DataFrame,
    registrations: DataFrame,
    products: DataFrame,
    settings: ReportSettings,
) -> Report:
    """Build the report from the full history of sales and registrations."""
    if settings.as_coded:
        return _build_legacy_report(sales, registrations, products, settings)
    return build_standard_report(
        join_product_category(sales, products), registrations, settings
    )


def build_standard_report(
    sales: DataFrame, registrations: DataFrame, settings: ReportSettings
) -> Report:
    """Build the report using the standard metric definitions. `sales` must include `category_raw`.

    Segments need one full-history scan; both breakdowns share one scan of the report window. Sales
    may be pre-aggregated, provided the grain includes customer, month and raw labels.
    """
    window = settings.window
    monthly_counts, cells = materialize_all(
        "report-summary",
        aggregate_monthly_counts(build_segmented_periods(sales, registrations)),
        _build_breakdown_cells(
            filter_report_window(sales, window, "created_at"), settings
        ),
    )
    monthly = filter_report_window(
        compute_monthly_measures(monthly_counts, window), window
    )
    table = _build_report_table(
        monthly, monthly_counts, cells.filter("NOT is_raw"), window.months, settings
    )
    unlabelled = raw_value_totals(
        cells.filter("is_raw").withColumnRenamed("label", "raw_value")
    )
    return Report(table, monthly_counts, unlabelled)


def _build_breakdown_cells(sales: DataFrame, settings: ReportSettings) -> DataFrame:
    """Aggregate sales by `label` for both dimensions, adding `is_raw` rows for unmapped values."""
    fallback = f"'{OTHER}'" if settings.include_other else "NULL"
    stack_args = ", ".join(
        f"'{dimension}', coalesce({dimension}, {fallback}), false, isnotnull(coalesce({dimension}, {fallback})), "
        f"'{dimension}', {raw_column}, true, isnull({dimension})"
        for dimension, raw_column in RAW_COLUMNS.items()
    )
    labelled = add_platform_label(sales, settings.platforms, fallback=None)
    labelled = add_category_label(labelled, settings.categories, fallback=None)
    columns = "dimension, label, is_raw, applies"
    stacked = labelled.selectExpr(
        "*", f"stack({2 * len(RAW_COLUMNS)}, {stack_args}) AS ({columns})"
    )
    return aggregate_sales(stacked.filter("applies"), "dimension", "label", "is_raw")


def _build_legacy_report(
    sales: DataFrame,
    registrations: DataFrame,
    products: DataFrame,
    settings: ReportSettings,
) -> Report:
    window = settings.window
    platforms = settings.platforms
    categories = settings.categories
    window_sales = filter_report_window(sales, window, "created_at")
    monthly_counts, unlabelled, *cells = materialize_all(
        "report-summary",
        legacy.aggregate_legacy_counts(sales, registrations),
        unlabelled_sales(
            join_product_category(window_sales, products), platforms, categories
        ),
        legacy.get_printed_cells(
            legacy.aggregate_by_raw_platform(window_sales), "platform", platforms
        ),
        legacy.get_printed_cells(
            legacy.aggregate_by_raw_category(window_sales, products),
            "category",
            categories,
        ),
    )
    monthly = filter_report_window(
        legacy.apply_legacy_rules(compute_monthly_measures(monthly_counts, window)),
        window,
    )
    months_with_sales = (
        filter_report_window(monthly_counts, window)
        .filter("purchases > 0")
        .select("report_month")
    )
    months = sorted(row.report_month for row in months_with_sales.distinct().collect())
    return Report(
        _build_report_table(
            monthly, monthly_counts, union_by_name(*cells), months, settings
        ),
        monthly_counts,
        unlabelled,
    )


def _build_report_table(
    monthly: DataFrame,
    monthly_counts: DataFrame,
    cells: DataFrame,
    months: list[date],
    settings: ReportSettings,
) -> DataFrame:
    if not months:
        # Add a placeholder row so the report lines are still generated, without a month column.
        monthly = union_by_name(monthly, build_single_row_grid(monthly.sparkSession))
    figures = layout.get_core_figures(settings.currency)
    printed_labels = settings.printed_labels
    cells = union_by_name(cells, monthly_counts.select("report_month", *MONTH_TOTALS))
    figure_rows = union_by_name(
        build_figure_rows(unit_metrics(lifecycle_rates(monthly)), figures),
        build_breakdown_figure_rows(
            attach_month_totals(
                cells, printed_labels, months or [settings.window.start]
            ),
            printed_labels,
            first_line=1 + sum(figure.lines for figure in figures),
            share_decimals=(
                legacy.SHARE_DECIMALS if settings.as_coded else layout.SHARE_DECIMALS
            ),
        ),
    )
    lines = build_report_lines(
        figure_rows.coalesce(1), infinite_from_zero=settings.as_coded
    )
    return materialize(pivot_by_month(lines, months), "report")
