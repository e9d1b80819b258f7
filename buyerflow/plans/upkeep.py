"""Incrementally update stored tables from new batches, without a full recompute.

Rerunning a job with the same `output_dir` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.functions.dates import month_start
from buyerflow.operators.purchases import filter_report_window
from buyerflow.plans import loads
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.deliveries import iter_pending_loads
from buyerflow.sources.schemas import REGISTRATIONS, STATUS_CHANGES, TRANSACTIONS
from buyerflow.sources.scratch import new_scratch_path


def buyer_months_upsert(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally build the buyer-month table, including late-arriving rows.

    One row per customer and active month across the full history, matching a full recompute.
    Rows loaded before, during and after the window's last month are merged in separate batches.
    """
    table = loads.open_buyer_month_table(
        spark, output_dir or new_scratch_path(spark, "buyer-months")
    )
    for batch in iter_pending_loads(
        table, data_dir, TRANSACTIONS, split_at=window.closing_dates
    ):
        loads.merge_buyer_months(table, batch.name, *batch.rows)
    return table.read()


def customer_milestones_upsert(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally build the table of each customer's earliest signup and first purchase.

    A late-arriving row can move a milestone earlier but never later, so batch order does not
    matter.
    """
    sources = (TRANSACTIONS, REGISTRATIONS)
    table = loads.open_milestone_table(
        spark, output_dir or new_scratch_path(spark, "milestones")
    )
    for batch in iter_pending_loads(
        table, data_dir, *sources, split_at=window.closing_dates
    ):
        loads.merge_milestones(table, batch.name, *batch.rows)
    return table.read().select(
        "customer_id",
        "signup_at",
        "first_purchase_at",
        month_start("signup_at").alias("signup_month"),
        month_start("first_purchase_at").alias("first_purchase_month"),
    )


def status_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the transactions and merge later settlements and refunds into them.

    One row per stored transaction. `changed_at` is the time of the change that set its status, or
    null if none did. Unmatched changes stay in the change log (see `loads.get_unmatched_changes`)
    and are applied if their transaction arrives later.
    """
    base_dir = output_dir or new_scratch_path(spark, "settled")
    table = loads.open_transaction_table(spark, f"{base_dir}/txns")
    change_log = loads.open_change_table(spark, f"{base_dir}/changes")
    for batch in iter_pending_loads(table, data_dir, TRANSACTIONS):
        loads.append_transactions(table, change_log, batch.name, *batch.rows)
    for batch in iter_pending_loads(change_log, data_dir, STATUS_CHANGES):
        loads.merge_status_changes(table, change_log, batch.name, *batch.rows)
    return table.read().select(
        "txn_id", "customer_id", "created_at", "status", "total_price", "changed_at"
    )


def segment_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the month-by-segment table in two runs: the first year, then the remaining months.

    Six rows per month, which sum to the month's totals. The second run skips the first year because
    it is already marked complete, just as it would when resuming after an interruption.
    """
    inputs = Inputs(spark, data_dir)
    table = loads.open_segment_table(
        spark, output_dir or new_scratch_path(spark, "segments")
    )
    first_year_months = [
        month for month in window.months if month.year == window.start.year
    ]
    for months in (first_year_months, window.months):
        loads.backfill_segments(table, months, inputs.sales(), inputs.registrations)
    return filter_report_window(table.read(), window)
