"""Restatements caused by late-arriving data, settlements and refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total, sum_columns
from buyerflow.functions.dates import month_start
from buyerflow.functions.frames import union_by_name
from buyerflow.operators.blocks import join_by_block
from buyerflow.operators.grids import (
    expand_grid_by_labels,
    group_on_grid,
    build_month_grid,
)
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.lifecycle import (
    classify_segments,
    add_customer_history,
    customer_window_spec,
    get_registration_periods,
)
from buyerflow.operators.purchases import add_gross_amount, filter_report_window
from buyerflow.settings import SUCCESS, ReportWindow

# Basis -> SQL predicate for whether a row loaded in month `{}` is visible for `report_month`.
_VISIBILITY_PREDICATES = {
    "at_close": "coalesce({} <= report_month, false)",
    "final": "({} IS NOT NULL)",
}
_RESTATED_MEASURES = (
    "gross_sales",
    "txn_total",
    "cust_total",
    "first_buyers",
    "retained_buyers",
    "signups",
)

CHANGE_IS_NEWER = "changed_at IS NULL OR (change.changed_at, change.change_id) > (changed_at, change_id)"


def compute_restatement(
    sales: DataFrame, registrations: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute each month's `at_close` and `final` measures in one pass over the history.

    A customer's state at month-end close is derived from the earliest load time of each customer
    month, which avoids replaying the history for every close.
    """
    customer_months = filter_report_window(
        _aggregate_months_with_load_times(sales, registrations), window
    )
    measures_by_basis = F.inline(
        F.array(*map(F.expr, map(_measures_as_of_sql, _VISIBILITY_PREDICATES)))
    )
    grouped = customer_months.select("report_month", measures_by_basis).groupBy(
        "report_month", "basis"
    )
    grid = expand_grid_by_labels(
        build_month_grid(sales.sparkSession, window),
        "basis",
        list(_VISIBILITY_PREDICATES),
    )
    return group_on_grid(grouped.agg(*sum_columns(*_RESTATED_MEASURES)), grid).agg(
        *sum_columns(*_RESTATED_MEASURES)
    )


def _aggregate_months_with_load_times(
    sales: DataFrame, registrations: DataFrame
) -> DataFrame:
    purchases = sales.withColumn("purchase_loaded", month_start("loaded_at"))
    signups = registrations.select(
        "customer_id",
        month_start("system_created_at").alias("report_month"),
        month_start("loaded_at").alias("signup_loaded"),
    )
    measure_aggs = [
        total(measure, predicate.format("purchase_loaded"), f"{measure}_{basis}")
        for basis, predicate in _VISIBILITY_PREDICATES.items()
        for measure in ("revenue", "purchases")
    ]
    prior_months_window = customer_window_spec().rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_consecutive_month = F.lag("report_month").over(
        customer_window_spec()
    ) == F.add_months("report_month", -1)
    return (
        union_by_name(purchases, signups)
        .groupBy("customer_id", "report_month")
        .agg(
            *measure_aggs,
            *(F.min(name).alias(name) for name in ("purchase_loaded", "signup_loaded")),
        )
        .withColumns(
            {
                "earlier_purchase_loaded": F.min("purchase_loaded").over(
                    prior_months_window
                ),
                "earlier_signup_loaded": F.min("signup_loaded").over(
                    prior_months_window
                ),
                "last_month_loaded": F.when(
                    is_consecutive_month,
                    F.lag("purchase_loaded").over(customer_window_spec()),
                ),
            }
        )
    )


def _measures_as_of_sql(basis: str) -> str:
    is_visible = _VISIBILITY_PREDICATES[basis].format
    has_purchase = is_visible("purchase_loaded")
    return f"""struct(
        '{basis}' AS basis,
        revenue_{basis} AS gross_sales,
        purchases_{basis} AS txn_total,
        int({has_purchase}) AS cust_total,
        int({has_purchase} AND NOT {is_visible("earlier_purchase_loaded")}) AS first_buyers,
        int({has_purchase} AND {is_visible("last_month_loaded")}) AS retained_buyers,
        int({is_visible("signup_loaded")} AND NOT {is_visible("earlier_signup_loaded")}) AS signups
    )"""


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `change` per `txn_id` by `changed_at`, breaking ties by `change_id`."""
    return changes.groupBy("txn_id").agg(
        F.max(F.struct("changed_at", "change_id", "new_status")).alias("change")
    )


def apply_changes(txns: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply `get_latest_changes` output where newer than the row's (`changed_at`, `change_id`)."""
    join_keys = [column for column in latest_changes.columns if column != "change"]
    return _apply_change_if_newer(lookup_join(txns, latest_changes, join_keys)).select(
        *txns.columns
    )


def apply_located_changes(stored: DataFrame, located: DataFrame) -> DataFrame:
    """Like `apply_changes`, for stored files and changes that include `report_month` and `block`."""
    return _apply_change_if_newer(
        join_by_block(stored, located, "report_month", "txn_id")
    )


def _apply_change_if_newer(txns: DataFrame) -> DataFrame:
    is_newer = F.expr(f"change IS NOT NULL AND ({CHANGE_IS_NEWER})")
    column_to_field = {
        "status": "new_status",
        "changed_at": "changed_at",
        "change_id": "change_id",
    }
    return txns.withColumns(
        {
            column: F.when(is_newer, F.col(f"change.{field}")).otherwise(F.col(column))
            for column, field in column_to_field.items()
        }
    ).drop("change")


def _add_settlement_flags(
    txns: DataFrame, changes: DataFrame, *columns: str
) -> DataFrame:
    """Select `columns` plus `was_purchase` (before status changes) and `is_purchase` (after)."""
    original_txns = add_gross_amount(txns).select("txn_id", "status", *columns)
    latest_statuses = get_latest_changes(changes).select("txn_id", "change.new_status")
    return lookup_join(original_txns, latest_statuses, ["txn_id"]).selectExpr(
        *columns,
        f"status <=> '{SUCCESS}' AS was_purchase",
        f"coalesce(new_status, status) <=> '{SUCCESS}' AS is_purchase",
    )


def compute_settlement_bridge(txns: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile reported and settled purchases and sales by month, showing gains and losses."""
    predicates = {
        "reported": "was_purchase",
        "gained": "is_purchase AND NOT was_purchase",
        "lost": "was_purchase AND NOT is_purchase",
        "settled": "is_purchase",
    }
    grouped = _add_settlement_flags(txns, changes, "report_month", "amount").groupBy(
        "report_month"
    )
    return grouped.agg(
        *(
            count_where(predicate, f"{prefix}_purchases")
            for prefix, predicate in predicates.items()
        ),
        *(
            total("amount", predicate, f"{prefix}_sales")
            for prefix, predicate in predicates.items()
        ),
    )


def find_segment_corrections(
    txns: DataFrame, registrations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the customer months whose segment differs after applying status changes.

    The old and new versions share a single aggregation and a single shuffle by customer.
    """
    flagged_txns = _add_settlement_flags(txns, changes, "customer_id", "report_month")
    customer_months = (
        union_by_name(flagged_txns, get_registration_periods(registrations))
        .groupBy("customer_id", "report_month")
        .agg(
            count_where("was_purchase", "old_purchases"),
            count_where("is_purchase", "new_purchases"),
            total("registrations"),
        )
    )
    for version in ("old", "new"):
        history = add_customer_history(
            customer_months.withColumn("purchases", F.col(f"{version}_purchases"))
        )
        segmented = classify_segments(history)
        customer_months = segmented.selectExpr(
            *customer_months.columns, f"segment AS {version}_segment"
        )
    return customer_months.filter("old_segment IS DISTINCT FROM new_segment").select(
        "customer_id", "report_month", "old_segment", "new_segment"
    )
