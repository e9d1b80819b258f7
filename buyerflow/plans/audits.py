"""Data quality audits to run before publishing a report or when investigating its metrics."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.functions.frames import union_by_name
from buyerflow.operators import audits, history, revisions
from buyerflow.operators.breakdowns import monthly_sums
from buyerflow.operators.grids import sort_by_month
from buyerflow.operators.labels import join_product_category
from buyerflow.operators.measures import aggregate_monthly_counts
from buyerflow.operators.purchases import filter_date_range, filter_report_window
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.schemas import check_schema, normalize_types
from buyerflow.sources.tables import REPORT_INPUTS, read_raw_table


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows that violate data quality rules; raise `SchemaError` on an invalid schema.

    One row per table and rule, including rules with no violations. Rows of every date and status
    are checked, and none are modified or dropped.
    """
    input_dfs = []
    for table in REPORT_INPUTS:
        raw_df = read_raw_table(spark, data_dir, table)
        check_schema(raw_df.schema, table)
        input_dfs.append(normalize_types(raw_df, table))
    return audits.validate_inputs(*input_dfs)


def unmapped_label_audit(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the raw platform and category values missing from the label maps, with their sales.

    One row per dimension and non-null value, showing which new mappings would reduce Other the
    most.
    """
    inputs = Inputs(spark, data_dir)
    sales = join_product_category(inputs.sales_in(window), inputs.products)
    unmapped_sales = audits.unlabelled_sales(sales, inputs.platforms, inputs.categories)
    return unmapped_sales.filter("raw_value IS NOT NULL")


def missing_category_audit(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize purchases with no category, and their revenue, by month and cause.

    The causes are a purchase without a variant, a variant missing from the catalogue, and a variant
    listed only with null categories.
    """
    inputs = Inputs(spark, data_dir)
    sales = join_product_category(inputs.sales_in(window), inputs.products)
    return audits.missing_categories(sales)


def coverage_summary(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize month coverage and totals for purchases, signups and first-time buyers.

    Four rows: purchases and signups within the window, and all-time signups and first-time buyers.
    A short series suggests a missing load.
    """
    inputs = Inputs(spark, data_dir)
    milestones = history.pivot_cohort_history(
        history.build_cohort_history(inputs.sales(), inputs.registrations)
    )
    series = union_by_name(milestones, monthly_sums(inputs.sales_in(window)))
    return audits.series_coverage(series, window)


def unknown_segment_audit(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count first-time buyers whose registration is missing or later than their purchase.

    One row per month and cause. These buyers explain why the reported segments sum to less than
    the totals.
    """
    segmented = Inputs(spark, data_dir).segmented(window.end)
    return audits.unknown_buyers(filter_report_window(segmented, window))


def revenue_overlap_reconciliation(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile new and existing revenue, which overlap by definition, with gross sales.

    One row per month. Buyers who first bought a month earlier are in both groups; their revenue is
    `rev_counted_twice`.
    """
    monthly_counts = aggregate_monthly_counts(
        filter_report_window(Inputs(spark, data_dir).segmented(window.end), window)
    )
    return sort_by_month(audits.revenue_overlap(monthly_counts, window))


def repeated_txn_audit(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how much duplicate transactions overstate each month's totals.

    Duplicates match on every column except `loaded_at`; sharing a `txn_id` is not enough. The
    report does not deduplicate them.
    """
    txns = Inputs(spark, data_dir).txns
    return audits.duplicate_transaction_totals(
        filter_report_window(txns, window, "created_at")
    )


def late_row_restatement(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare each month's metrics as of month end with those restated for late-arriving data.

    Two rows per month. `at_close` uses only rows loaded before the month ended, including for prior
    history, so late rows can decrease as well as increase first-time buyers and signups.
    """
    inputs = Inputs(spark, data_dir)
    registrations = inputs.registrations_before(window.end)
    restated = revisions.compute_restatement(
        inputs.sales(window.end), registrations, window
    )
    return sort_by_month(restated, "basis")


def segment_corrections(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find customer-months whose segment changes once settlements and refunds are applied.

    A refund can also affect later months by shifting the first purchase or creating an activity
    gap. The segment before or after correction is null if that version has no purchase.
    """
    inputs = Inputs(spark, data_dir)
    txns = filter_date_range(inputs.txns, "created_at", None, window.end)
    corrections = revisions.find_segment_corrections(
        txns, inputs.registrations, inputs.status_changes
    )
    return filter_report_window(corrections, window)


def settlement_impact(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure the impact of later settlements and refunds on monthly purchases and gross sales.

    One row per month with transactions: reported + gained - lost = settled.
    """
    inputs = Inputs(spark, data_dir)
    txns = filter_report_window(inputs.txns, window, "created_at")
    return revisions.compute_settlement_bridge(txns, inputs.status_changes)
