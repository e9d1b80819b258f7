"""Month-over-month buyer and revenue flows.

Inputs must cover the full history up to the end of the window and nothing later. Inactive customers
have no rows, so inactivity intervals are first counted by start and end month, and only that small
aggregate is exploded into the months in between.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total, sum_columns
from buyerflow.functions.dates import shift_months, month_diff, month_sequence
from buyerflow.functions.ratios import percent, safe_ratio
from buyerflow.operators.grids import group_by_month
from buyerflow.operators.lifecycle import customer_window_spec, add_purchase_history
from buyerflow.operators.measures import sum_prior_months, previous_month_value
from buyerflow.operators.purchases import filter_report_window
from buyerflow.settings import ReportWindow

_FIRST_TIME = "previous_active_month IS NULL"
_RETAINED = "bought_prev_month"
_REACTIVATED = "previous_active_month IS NOT NULL AND NOT bought_prev_month"


def compute_buyer_flows(buyer_months: DataFrame, window: ReportWindow) -> DataFrame:
    """Count first-time, retained and reactivated buyers per month, and churn from the prior month."""
    counts = (
        add_purchase_history(buyer_months)
        .groupBy("report_month")
        .agg(
            F.count("*").alias("buyers"),
            count_where(_FIRST_TIME, "first_buyers"),
            count_where(_RETAINED, "retained"),
            count_where(_REACTIVATED, "reactivated"),
        )
    )
    prev_month_buyers = previous_month_value("buyers")
    flows = (
        group_by_month(counts, window)
        .agg(*sum_columns("buyers", "first_buyers", "retained", "reactivated"))
        .select(
            "report_month",
            "buyers",
            prev_month_buyers.alias("prev_month_total_buyers"),
            "first_buyers",
            "retained",
            "reactivated",
            (prev_month_buyers - F.col("retained")).alias("churned"),
            (sum_prior_months("first_buyers") - prev_month_buyers).alias(
                "inactive_base"
            ),
        )
    )
    return filter_report_window(flows, window).withColumns(
        {
            "retention_rate": percent("retained", "prev_month_total_buyers"),
            "reactivation_rate": percent("reactivated", "inactive_base"),
            "quick_ratio": safe_ratio(F.expr("first_buyers + reactivated"), "churned"),
        }
    )


def compute_revenue_bridge(buyer_months: DataFrame, window: ReportWindow) -> DataFrame:
    """Break down the change in gross sales from last month (`opening`) to this month (`closing`)."""
    movements = (
        add_purchase_history(buyer_months)
        .withColumn("before", F.lag("revenue").over(customer_window_spec()))
        .groupBy("report_month")
        .agg(
            total("revenue", _FIRST_TIME, "first_time"),
            total("revenue", _REACTIVATED, "reactivated"),
            total("revenue - before", f"{_RETAINED} AND revenue > before", "expansion"),
            total(
                "before - revenue", f"{_RETAINED} AND revenue < before", "contraction"
            ),
            total("before", _RETAINED, "carried_over"),
            total("revenue", name="closing"),
        )
    )
    monthly = group_by_month(movements, window).agg(
        *sum_columns(*movements.columns[1:])
    )
    with_opening = monthly.withColumn("opening", previous_month_value("closing"))
    return filter_report_window(with_opening, window).selectExpr(
        "report_month",
        "opening",
        "first_time",
        "reactivated",
        "expansion",
        "contraction",
        "opening - carried_over AS churned",
        "closing",
    )


def compute_revenue_retention(
    buyer_months: DataFrame, window: ReportWindow, lag_months: int
) -> DataFrame:
    """Compute net and gross revenue retention for the buyers of `lag_months` months earlier.

    Both are current revenue as a percentage of base-month revenue. Gross retention caps each
    customer at their base-month revenue; net retention does not.
    """
    bound = f"INTERVAL {lag_months} MONTHS FOLLOWING"
    window_sql = f"PARTITION BY customer_id ORDER BY report_month RANGE BETWEEN {bound} AND {bound}"
    revenue_pairs = buyer_months.select(
        shift_months("report_month", lag_months).alias("month"),
        "revenue",
        F.expr(f"coalesce(sum(revenue) OVER ({window_sql}), 0) AS later_revenue"),
    )
    return (
        filter_report_window(revenue_pairs, window, "month")
        .groupBy(F.col("month").alias("report_month"))
        .agg(
            F.count("*").alias("base_buyers"),
            total("revenue", name="base_revenue"),
            total("later_revenue", name="net_revenue"),
            total("least(revenue, later_revenue)", name="kept_revenue"),
        )
        .withColumns(
            {
                "net_retention": percent("net_revenue", "base_revenue"),
                "gross_retention": percent("kept_revenue", "base_revenue"),
            }
        )
    )


def compute_reactivation_gaps(
    buyer_months: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute each month's inactive base and reactivations, grouped by months of inactivity."""
    intervals = (
        buyer_months.withColumn(
            "returned", F.lead("report_month").over(customer_window_spec())
        )
        .groupBy(F.col("report_month").alias("last_active"), "returned")
        .count()
    )
    inactive_months = month_sequence(
        F.greatest(shift_months("last_active", 2), F.lit(window.start)),
        F.least("returned", F.lit(window.last_month)),
    )
    return (
        intervals.withColumn("report_month", F.explode(inactive_months))
        .withColumn("months_idle", month_diff("report_month", "last_active") - 1)
        .groupBy("report_month", "months_idle")
        .agg(
            total("count", name="inactive_base"),
            total("count", "report_month = returned", "reactivated"),
        )
        .withColumn("reactivation_rate", percent("reactivated", "inactive_base"))
    )


def count_state_transitions(states: DataFrame, window: ReportWindow) -> DataFrame:
    """Count `customers` per month of the window, by `from_state` (prior month) and `to_state`.

    The input has one row per customer and month with activity: the `state` in that month, and the
    `idle_state` that applies until the next row. `from_state` is null in a customer's first month.
    """
    customer_spec = customer_window_spec()
    intervals = (
        states.select(
            F.col("report_month").alias("start"),
            "state",
            "idle_state",
            F.isnull(F.lag("report_month").over(customer_spec)).alias("is_entry"),
            F.lead("report_month").over(customer_spec).alias("next_start"),
            F.lead("state").over(customer_spec).alias("next_state"),
        )
        .groupBy("start", "state", "idle_state", "is_entry", "next_start", "next_state")
        .count()
    )
    transition_months = month_sequence(
        F.greatest(
            F.expr("if(is_entry, start, add_months(start, 1))"), F.lit(window.start)
        ),
        F.least("next_start", F.lit(window.last_month)),
    )
    from_state = """CASE report_month
        WHEN start THEN NULL WHEN add_months(start, 1) THEN state ELSE idle_state END"""
    to_state = """CASE report_month
        WHEN start THEN state WHEN next_start THEN next_state ELSE idle_state END"""
    return (
        intervals.withColumn("report_month", F.explode(transition_months))
        .withColumns({"from_state": F.expr(from_state), "to_state": F.expr(to_state)})
        .groupBy("report_month", "from_state", "to_state")
        .agg(total("count", name="customers"))
    )


def compute_transition_shares(segmented: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute monthly transition counts and shares between segments, `not_yet` and `inactive`."""
    states = segmented.filter("purchases > 0").selectExpr(
        "customer_id", "report_month", "segment AS state", "'inactive' AS idle_state"
    )
    from_state_total = F.sum("customers").over(
        Window.partitionBy("report_month", "from_state")
    )
    transitions = count_state_transitions(states, window).fillna(
        "not_yet", "from_state"
    )
    return transitions.withColumn("share", safe_ratio("customers", from_state_total))
