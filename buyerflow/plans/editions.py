"""Republish the report after each load, keeping every edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.columns import MONEY
from buyerflow.operators.breakdowns import RAW_COLUMNS
from buyerflow.operators.labels import join_product_category
from buyerflow.operators.lifecycle import aggregate_customer_periods
from buyerflow.operators.purchases import to_sales
from buyerflow.operators.report import build_standard_report
from buyerflow.operators.report_lines import month_rows
from buyerflow.plans.inputs import Inputs
from buyerflow.plans.report import REPORT_FILE
from buyerflow.settings import DEFAULT_WINDOW, ReportSettings, ReportWindow
from buyerflow.sources.csv_report import report_csv
from buyerflow.sources.deliveries import iter_pending_loads
from buyerflow.sources.schemas import REGISTRATIONS, TRANSACTIONS
from buyerflow.sources.scratch import new_scratch_path
from buyerflow.sources.versioned_table import VersionedTable

_ACTIVITY_SCHEMA = f"""customer_id string, report_month date, marketplace_name string,
    category_raw string, purchases bigint, revenue {MONEY}, registrations bigint"""
_CELLS_SCHEMA = """edition int, row_order int, metric string, report_month date, value double,
    changed boolean"""


def report_editions(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a report edition after each load and flag the changed cells.

    One row per edition, line and month. The first run produces three editions, for data loaded
    before, during and after the window's last month. Later runs add one if there are new files.

    Each load is read once and stored as aggregates by customer, month and raw label. Editions are
    built from these aggregates and saved as immutable `edition-<n>/monthly_metrics.csv` snapshots.
    """
    inputs = Inputs(spark, data_dir)
    settings = ReportSettings(window, inputs.platforms, inputs.categories)
    base_path = output_dir or new_scratch_path(spark, "editions")
    activity_table = VersionedTable(spark, f"{base_path}/activity", _ACTIVITY_SCHEMA)
    cells_table = VersionedTable(spark, f"{base_path}/cells", _CELLS_SCHEMA, "edition")
    cutoff_dates = [] if cells_table.batches() else window.closing_dates

    for load in iter_pending_loads(
        cells_table, data_dir, TRANSACTIONS, REGISTRATIONS, split_at=cutoff_dates
    ):
        activity_table.append(
            load.name, _aggregate_activity(*load.rows, inputs.products)
        )
        report = _build_report_from_activity(activity_table.read(), settings)
        edition = len(cells_table.batches()) + 1
        report_csv(report, f"{base_path}/edition-{edition}/{REPORT_FILE}")
        flagged_cells = _flag_changed_cells(
            month_rows(report, window.months), cells_table.read([edition - 1])
        )
        cells_table.append(
            load.name,
            flagged_cells.withColumn("edition", F.lit(edition)),
            cluster=False,
        )
    return cells_table.read()


def _aggregate_activity(
    txns: DataFrame, registrations: DataFrame, products: DataFrame
) -> DataFrame:
    sales = join_product_category(to_sales(txns), products)
    return aggregate_customer_periods(
        sales, registrations, dimensions=list(RAW_COLUMNS.values())
    )


def _build_report_from_activity(
    activity: DataFrame, settings: ReportSettings
) -> DataFrame:
    month_start_ts = F.col("report_month").cast("timestamp_ntz")
    sales = activity.filter("purchases > 0").withColumn("created_at", month_start_ts)
    signups = activity.filter("registrations > 0").withColumn(
        "system_created_at", month_start_ts
    )
    return build_standard_report(sales.drop("registrations"), signups, settings).table


def _flag_changed_cells(cells: DataFrame, previous_cells: DataFrame) -> DataFrame:
    """Add `changed`, true if the cell exists in the previous edition with a different value."""
    join_keys = ["row_order", "report_month"]
    previous_values = previous_cells.select(
        *join_keys, F.struct("value").alias("before")
    )
    is_changed = F.expr("before IS NOT NULL AND value IS DISTINCT FROM before.value")
    return (
        cells.join(previous_values, join_keys, "left")
        .withColumn("changed", is_changed)
        .drop("before")
    )
