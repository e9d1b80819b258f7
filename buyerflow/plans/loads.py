"""Incrementally maintained tables, and the functions that merge a batch into each."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import sum_columns
from buyerflow.functions.columns import MONEY
from buyerflow.functions.dates import month_start
from buyerflow.functions.segments import SEGMENTS
from buyerflow.operators import revisions
from buyerflow.operators.blocks import with_block_id
from buyerflow.operators.grids import (
    expand_grid_by_labels,
    group_on_grid,
    build_month_grid,
)
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.lifecycle import (
    buyer_months,
    build_segmented_periods,
    compute_customer_milestones,
)
from buyerflow.operators.measures import compute_segment_totals
from buyerflow.operators.purchases import filter_date_range, to_sales
from buyerflow.settings import ReportWindow, shift_month
from buyerflow.sources.arrivals import filter_by_batch_keys
from buyerflow.sources.schemas import STATUS_CHANGES, TRANSACTIONS
from buyerflow.sources.scratch import Workspace
from buyerflow.sources.stored_table import PartitionedTable
from buyerflow.sources.versioned_table import (
    VersionedTable,
    make_aggregate_rule,
    make_reducer,
)


def open_buyer_month_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = f"""customer_id string, report_month date, purchases bigint, revenue {MONEY},
        first_at timestamp_ntz, last_at timestamp_ntz"""
    return VersionedTable(spark, path, schema, "report_month")


def merge_buyer_months(table: VersionedTable, batch_id: str, txns: DataFrame) -> None:
    """Merge a transaction batch into the buyer-month table, rewriting only the affected months."""
    time_aggs = (
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    keys = ["customer_id", "report_month"]
    merge_rule = make_aggregate_rule(
        keys, purchases="sum", revenue="sum", first_at="min", last_at="max"
    )
    table.merge(batch_id, buyer_months(to_sales(txns), *time_aggs), merge_rule)


def open_milestone_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the merge-on-read milestone table, which returns each customer's earliest timestamps."""
    schema = (
        "customer_id string, signup_at timestamp_ntz, first_purchase_at timestamp_ntz"
    )
    reducer = make_reducer(["customer_id"], signup_at="min", first_purchase_at="min")
    return VersionedTable(spark, path, schema, fold=reducer)


def merge_milestones(
    table: VersionedTable, batch_id: str, txns: DataFrame, registrations: DataFrame
) -> None:
    """Upsert a batch's customers into the milestone table without reading existing rows."""
    table.append(batch_id, compute_customer_milestones(to_sales(txns), registrations))


def open_transaction_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of all transactions, each with its latest status change applied."""
    extra_columns = "changed_at timestamp_ntz, change_id bigint, report_month date"
    return VersionedTable(
        spark, path, f"{TRANSACTIONS.schema.toDDL()}, {extra_columns}", "report_month"
    )


def open_change_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the deduplicated change log; `matched` flags changes whose transaction is stored."""
    schema = f"{STATUS_CHANGES.schema.toDDL()}, matched boolean"
    reducer = make_reducer(STATUS_CHANGES.schema.names, matched="max")
    return VersionedTable(spark, path, schema, fold=reducer)


def get_unmatched_changes(change_log: VersionedTable) -> DataFrame:
    """Return the logged status changes that have no matching stored transaction."""
    return change_log.read().filter("NOT matched").drop("matched")


def append_transactions(
    table: VersionedTable, change_log: VersionedTable, batch_id: str, txns: DataFrame
) -> None:
    """Append a transaction batch as new files, applying any status changes that arrived earlier."""
    batch_df = txns.withColumn("report_month", month_start("created_at")).to(
        table.schema
    )
    with Workspace(table.spark, "early-changes") as workspace:
        if change_log.has_files():
            logged_changes = _filter_to_batch_id_range(change_log.read(), txns)
            early_changes = workspace.table(
                filter_by_batch_keys(logged_changes, txns, ["txn_id"], workspace)
            )
            change_log.append(
                batch_id,
                early_changes.filter("NOT matched").withColumn("matched", F.lit(True)),
            )
            batch_df = revisions.apply_changes(
                batch_df, revisions.get_latest_changes(early_changes)
            )
        table.append(batch_id, batch_df, cluster=False)


def merge_status_changes(
    table: VersionedTable, change_log: VersionedTable, batch_id: str, changes: DataFrame
) -> None:
    """Apply status changes to the transaction table, rewriting only the affected months.

    Each row stores its latest change, so the merge is idempotent and handles out-of-order changes.
    """
    if change_log.holds(batch_id):
        return
    with Workspace(table.spark, "status-changes") as workspace:
        location_columns = ("txn_id", "report_month", "block")
        stored_df = with_block_id(table.read()).select(
            *location_columns, "changed_at", "change_id"
        )
        latest_changes = revisions.get_latest_changes(changes)
        matches = lookup_join(
            _filter_to_batch_id_range(stored_df, changes),
            latest_changes,
            ["txn_id"],
            "inner",
        )
        matches = workspace.table(matches.distinct())

        # The table may have gained rows since an interrupted run, so each attempt gets a unique ID.
        updates = (
            matches.filter(revisions.CHANGE_IS_NEWER)
            .select(*location_columns, "change")
            .distinct()
        )
        table.merge(
            f"{batch_id}-{uuid4().hex}",
            updates,
            revisions.apply_located_changes,
            cluster=False,
        )

        matched_ids = matches.selectExpr("txn_id", "true AS matched").distinct()
        change_log.append(
            batch_id,
            lookup_join(changes, matched_ids, ["txn_id"]).fillna(False, "matched"),
        )


def _filter_to_batch_id_range(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter to the batch's `txn_id` range; IDs increase over time, so stats prune most files."""
    min_id, max_id = batch_df.agg(F.min("txn_id"), F.max("txn_id")).first()
    return stored_df.filter(F.col("txn_id").between(F.lit(min_id), F.lit(max_id)))


def open_segment_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"report_month date, segment string, revenue {MONEY}, purchases bigint, buyers bigint"
    return PartitionedTable(spark, path, schema, "report_month")


def backfill_segments(
    table: PartitionedTable,
    months: list[date],
    sales: DataFrame,
    registrations: DataFrame,
) -> None:
    """Backfill the six segment rows for each of `months` not yet marked complete.

    A month is marked complete only after its rows are written, so partial writes are retried.
    """
    completed = table.batches()
    pending = [month for month in months if month.isoformat() not in completed]
    if not pending:
        return
    window = ReportWindow(min(pending), shift_month(max(pending), 1))
    segmented = build_segmented_periods(
        filter_date_range(sales, "created_at", None, window.end), registrations
    )
    grid = expand_grid_by_labels(
        build_month_grid(table.spark, window), "segment", list(SEGMENTS)
    )
    grouped = group_on_grid(compute_segment_totals(segmented), grid)
    totals = grouped.agg(*sum_columns("revenue", "purchases", "buyers"))
    table.replace(totals.filter(F.col("report_month").isin(pending)))
    for month in pending:
        table.record(month.isoformat())
