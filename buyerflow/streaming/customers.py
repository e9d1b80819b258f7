"""Streaming jobs that match transactions with registrations, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.functions.dates import month_start
from buyerflow.functions.frames import union_by_name
from buyerflow.functions.segments import lifecycle_segment
from buyerflow.operators.purchases import to_sales
from buyerflow.operators.timeline import compute_signup_activations
from buyerflow.settings import shift_month
from buyerflow.sources.arrivals import filter_by_batch_keys, get_new_rows
from buyerflow.sources.schemas import REGISTRATIONS, TRANSACTIONS
from buyerflow.sources.scratch import Workspace, new_scratch_path
from buyerflow.sources.versioned_table import VersionedTable, make_reducer
from buyerflow.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_stream,
    run_stateful_stream,
    run_stream,
)

ACTIVATION_DAYS = 30
# A 30-day window can cross two month boundaries, e.g. from the end of January into March.
LOOKUP_RANGE_MONTHS = 2

_SEGMENTS_SCHEMA = """customer_id string, report_month date, segment string, purchases bigint,
    revision bigint"""
_ACTIVATIONS_SCHEMA = """customer_id string, registered_at timestamp_ntz,
    activated_at timestamp_ntz, purchases bigint, revenue decimal(38,2)"""


def _read_customer_events(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    """Union purchases and registrations into one stream so they share a checkpoint."""
    purchases = to_sales(
        read_stream(spark, data_dir, TRANSACTIONS, options)
    ).selectExpr(
        "customer_id", "created_at", "purchases", "revenue", "0L AS registrations"
    )
    signups = read_stream(spark, data_dir, REGISTRATIONS, options).selectExpr(
        "customer_id",
        "system_created_at AS created_at",
        "0L AS purchases",
        "0 AS revenue",
        "1L AS registrations",
    )
    return purchases.unionByName(signups).withColumn(
        "report_month", month_start("created_at")
    )


def stream_buyer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each buyer's monthly segment, revising past segments when late data arrives.

    Returns one row per customer and month with purchases, over the full history. A late purchase or
    registration can affect both its own month and later months.

    Spark's state store holds each customer's active months and signup month, so a batch looks up
    only its own customers. It appends their segments as a new revision without reading the table.
    """
    base_dir = output_dir or new_scratch_path(spark, "buyer-segments")
    table = VersionedTable(
        spark, f"{base_dir}/table", _SEGMENTS_SCHEMA, fold=_get_latest_segments
    )
    events = _read_customer_events(spark, data_dir, options)
    purchases = events.filter("purchases > 0").select(
        "customer_id", "report_month", "purchases"
    )

    def append_revision(updates: DataFrame, batch_id: str) -> None:
        revision = F.when(F.isnotnull("segment"), int(batch_id))
        table.append(batch_id, updates.withColumn("revision", revision))

    run_stateful_stream(
        union_by_name(_compute_segments(events), purchases),
        table,
        base_dir,
        options,
        append_revision,
    )
    return table.read().drop("revision")


def _compute_segments(events: DataFrame) -> DataFrame:
    """Compute each buyer's monthly segments from a single per-customer aggregation."""
    histories = events.groupBy("customer_id").agg(
        F.expr(
            "sort_array(collect_set(if(purchases > 0, report_month, NULL))) AS months"
        ),
        F.expr("min(if(registrations > 0, report_month, NULL)) AS signup_month"),
    )
    return (
        histories.selectExpr("*", "posexplode(months) AS (place, report_month)")
        .selectExpr(
            "*",
            "months[0] AS first_purchase_month",
            "get(months, place - 1) <=> add_months(report_month, -1) AS bought_prev_month",
        )
        .select("customer_id", "report_month", lifecycle_segment().alias("segment"))
    )


def _get_latest_segments(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy("customer_id", "report_month").agg(
        F.max_by("segment", "revision").alias("segment"),
        total("purchases"),
        F.max("revision").alias("revision"),
    )


def stream_signup_activation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain purchase totals for the first 30 days after each registration.

    Returns one row per distinct registration with purchases in that window, so activation is
    visible before month end. A purchase counts toward every registration whose window contains it.

    A match is emitted by the batch in which its second side arrives. Historical purchases are
    therefore looked up only for new registrations, regardless of account activity.
    """
    base_dir = output_dir or new_scratch_path(spark, "activations")
    events = _read_customer_events(spark, data_dir, options)
    signup_table, purchase_table = (
        VersionedTable(spark, f"{base_dir}/{name}", events.schema, "report_month")
        for name in ("signups", "purchases")
    )
    keys = ["customer_id", "registered_at"]
    reducer = make_reducer(keys, activated_at="min", purchases="sum", revenue="sum")
    table = VersionedTable(
        spark, f"{base_dir}/table", _ACTIVATIONS_SCHEMA, fold=reducer
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with Workspace(spark, "batch") as workspace:
            purchases = batch_df.filter("purchases > 0")
            signups = batch_df.filter("registrations > 0")
            signups = workspace.table(
                get_new_rows(signup_table, signups, "customer_id", workspace)
            )
            old_signups = _read_rows_in_event_range(
                signup_table, purchases, -LOOKUP_RANGE_MONTHS, workspace
            )
            timelines = [union_by_name(purchases, signups, old_signups)]
            if purchase_table.has_files():
                old_purchases = _read_rows_in_event_range(
                    purchase_table, signups, LOOKUP_RANGE_MONTHS, workspace
                )
                timelines.append(union_by_name(signups, old_purchases))
            matches = (
                compute_signup_activations(timeline, ACTIVATION_DAYS)
                for timeline in timelines
            )
            # Write matches first: they must be computed before the batch's events are committed.
            table.append(batch_id, union_by_name(*matches))
            purchase_table.append(batch_id, purchases, cluster=False)
            signup_table.append(batch_id, signups)

    run_stream(events, base_dir, options, process_batch)
    return table.read()


def _read_rows_in_event_range(
    table: VersionedTable, events: DataFrame, month_offset: int, workspace: Workspace
) -> DataFrame:
    """Read stored rows for the customers in `events`, within `month_offset` months of the events.

    A positive offset looks ahead and a negative offset looks back.
    """
    if not table.has_files():
        return table.read()
    offsets = range(min(month_offset, 0), max(month_offset, 0) + 1)
    months = {
        shift_month(m, offset)
        for m in table.partitions_of(events)
        for offset in offsets
    }
    return filter_by_batch_keys(table.read(months), events, ["customer_id"], workspace)
