"""Source tables in a data directory and the derived views shared by most jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from buyerflow.functions.dates import MONTH, Period
from buyerflow.operators import breakdowns, labels, lifecycle, measures
from buyerflow.operators.purchases import (
    filter_date_range,
    filter_lookback_window,
    filter_report_window,
    to_sales,
)
from buyerflow.settings import OTHER, LabelMap, ReportWindow
from buyerflow.sources import schemas, tables


class Inputs:
    """Lazily loads each table in `data_dir` on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._source = (spark, data_dir)

    @cached_property
    def txns(self) -> DataFrame:
        return tables.scan_transactions(*self._source)

    @cached_property
    def registrations(self) -> DataFrame:
        return tables.scan_users(*self._source)

    @cached_property
    def products(self) -> DataFrame:
        return tables.scan_products(*self._source)

    @cached_property
    def status_changes(self) -> DataFrame:
        return tables.scan_table(*self._source, schemas.STATUS_CHANGES)

    @cached_property
    def platforms(self) -> LabelMap:
        return tables.read_label_map(*self._source, schemas.PLATFORM_MAP)

    @cached_property
    def categories(self) -> LabelMap:
        return tables.read_label_map(*self._source, schemas.CATEGORY_MAP)

    def label_map(self, dimension: str) -> LabelMap:
        if dimension not in breakdowns.RAW_COLUMNS:
            raise ValueError(
                f"dimension must be platform or category, not {dimension!r}"
            )
        return self.platforms if dimension == "platform" else self.categories

    def sales(self, before: date | None = None) -> DataFrame:
        """Return all purchases, optionally limited to those before a cutoff date."""
        return to_sales(filter_date_range(self.txns, "created_at", None, before))

    def sales_in(self, window: ReportWindow, lookback_months: int = 0) -> DataFrame:
        return to_sales(filter_lookback_window(self.txns, window, lookback_months))

    def registrations_before(self, end: date) -> DataFrame:
        return filter_date_range(self.registrations, "system_created_at", None, end)

    def with_platform(self, df: DataFrame, fallback: str | None = OTHER) -> DataFrame:
        return labels.add_platform_label(df, self.platforms, fallback)

    def with_category(self, df: DataFrame, fallback: str | None = OTHER) -> DataFrame:
        categorized = labels.join_product_category(df, self.products)
        return labels.add_category_label(categorized, self.categories, fallback)

    def buyer_months(self, before: date) -> DataFrame:
        return lifecycle.buyer_months(self.sales(before))

    def customers(self, before: date) -> DataFrame:
        """Return each customer's milestones and totals from activity before a cutoff date."""
        registrations = self.registrations_before(before)
        return lifecycle.compute_customer_milestones(self.sales(before), registrations)

    def segmented(
        self, before: date | None = None, period: Period = MONTH
    ) -> DataFrame:
        """Segment customer periods using purchases before a cutoff date and all registrations."""
        return lifecycle.build_segmented_periods(
            self.sales(before), self.registrations, period
        )

    def monthly(self, window: ReportWindow) -> DataFrame:
        """Return the monthly measures, one row per month in the window."""
        monthly_counts = measures.aggregate_monthly_counts(self.segmented(window.end))
        return filter_report_window(
            measures.compute_monthly_measures(monthly_counts, window), window
        )

    def label_months(self, window: ReportWindow, dimension: str) -> DataFrame:
        """Return monthly sales for a dimension's reported labels; see `attach_month_totals`."""
        reported_labels = {dimension: self.label_map(dimension).labels}
        add_label = (
            self.with_platform if dimension == "platform" else self.with_category
        )
        label_totals = breakdowns.aggregate_by_label(
            add_label(self.sales_in(window), fallback=None), dimension
        )
        return breakdowns.attach_month_totals(
            label_totals, reported_labels, window.months
        )
