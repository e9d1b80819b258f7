"""Customer purchase history and lifecycle segmentation at monthly or weekly grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from buyerflow.functions.aggregates import sum_columns
from buyerflow.functions.dates import MONTH, Period, month_start
from buyerflow.functions.frames import union_by_name
from buyerflow.functions.segments import lifecycle_segment, segment_group
from buyerflow.operators.joins import lookup_join
from buyerflow.sources.scratch import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRIOR_PERIODS_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def customer_window_spec(order_column: str = "report_month") -> WindowSpec:
    """Return a time-ordered window per customer. Use only on data aggregated to a calendar grain."""
    return Window.partitionBy("customer_id").orderBy(order_column)


def buyer_months(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate purchases, revenue and `extra_aggs` by customer and month."""
    grouped = sales.groupBy("customer_id", "report_month")
    return grouped.agg(*sum_columns("purchases", "revenue"), *extra_aggs)


def aggregate_customer_periods(
    sales: DataFrame,
    registrations: DataFrame,
    *extra_aggs: Column,
    period: Period = MONTH,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Aggregate purchases, revenue, registrations and `extra_aggs` by customer and period.

    Registrations are unioned with sales to avoid a join. When also grouping by `dimensions`,
    registrations get a separate row with null dimension values.
    """
    period_sales = sales.withColumn(period.column, period.start_of("created_at"))
    return (
        union_by_name(period_sales, get_registration_periods(registrations, period))
        .groupBy("customer_id", period.column, *dimensions)
        .agg(*sum_columns("purchases", "revenue", "registrations"), *extra_aggs)
    )


def get_registration_periods(
    registrations: DataFrame, period: Period = MONTH
) -> DataFrame:
    """Return one row per registration with its customer, period and `registrations` = 1."""
    period_start = period.start_of("system_created_at").alias(period.column)
    return registrations.select(
        "customer_id", period_start, F.expr("1L AS registrations")
    )


def add_purchase_history(
    customer_periods: DataFrame, period: Period = MONTH
) -> DataFrame:
    """Add `first_purchase_month`, `previous_active_month` and `bought_prev_month`.

    At weekly grain the column names end in `week`. A customer may have multiple rows per period.
    """
    return _add_history_columns(customer_periods, period, first_purchase="purchases")


def add_customer_history(
    customer_periods: DataFrame, period: Period = MONTH
) -> DataFrame:
    """Add the `add_purchase_history` columns and `signup_month`, the first registration month."""
    return _add_history_columns(
        customer_periods, period, first_purchase="purchases", signup="registrations"
    )


def _add_history_columns(
    customer_periods: DataFrame, period: Period, **milestones: str
) -> DataFrame:
    """Add history columns in one window pass. Each milestone is the first period with its count > 0."""
    unit, period_column = period.unit, period.column
    window_sql = f"PARTITION BY customer_id ORDER BY {period_column}"
    milestone_exprs = (
        f"min(if({count_column} > 0, {period_column}, NULL)) OVER ({window_sql} {_UNBOUNDED_FRAME}) AS {milestone}_{unit}"
        for milestone, count_column in milestones.items()
    )
    previous_active_expr = f"max(if(purchases > 0, {period_column}, NULL)) OVER ({window_sql} {_PRIOR_PERIODS_FRAME})"
    return customer_periods.selectExpr(
        "*", *milestone_exprs, f"{previous_active_expr} AS previous_active_{unit}"
    ).withColumn(
        f"bought_prev_{unit}",
        F.equal_null(f"previous_active_{unit}", period.previous()),
    )


def classify_segments(history: DataFrame, period: Period = MONTH) -> DataFrame:
    """Add `segment` to the output of `add_customer_history`; null for rows without a purchase."""
    return history.withColumn(
        "segment", F.when(F.expr("purchases > 0"), lifecycle_segment(period))
    )


def build_segmented_periods(
    sales: DataFrame, registrations: DataFrame, period: Period = MONTH
) -> DataFrame:
    """Build customer periods with history and segment columns. Inputs must cover the full history."""
    customer_periods = aggregate_customer_periods(sales, registrations, period=period)
    return classify_segments(add_customer_history(customer_periods, period), period)


def enrich_transactions(sales: DataFrame, segmented: DataFrame) -> DataFrame:
    """Enrich each purchase with the customer's milestones and segment for that month."""
    join_keys = ["customer_id", "report_month"]
    lookup_columns = (
        "first_purchase_month",
        "signup_month",
        "bought_prev_month",
        "segment",
    )
    lookup = segmented.filter("purchases > 0").selectExpr(
        *join_keys, *lookup_columns, "purchases AS month_rows"
    )
    enriched = lookup_join(
        sales, materialize(lookup, "buyer-months"), join_keys, row_counts="month_rows"
    )
    return enriched.drop("month_rows").withColumn(
        "segment_group", segment_group("segment")
    )


def first_purchase_month(sales: DataFrame) -> DataFrame:
    """Return the earliest purchase month for each buyer."""
    return sales.groupBy("customer_id").agg(
        F.min("report_month").alias("first_purchase_month")
    )


def signup_month(registrations: DataFrame) -> DataFrame:
    """Return the earliest registration month for each registered customer."""
    earliest_month = month_start(F.min("system_created_at"))
    return registrations.groupBy("customer_id").agg(
        earliest_month.alias("signup_month")
    )


def compute_customer_milestones(
    sales: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compute milestones and lifetime totals for each customer with a registration or purchase.

    `signup_at`, `first_purchase_at` and `last_purchase_at` are null if the event never occurred.
    """
    return (
        union_by_name(sales, registrations)
        .groupBy("customer_id")
        .agg(
            F.min("system_created_at").alias("signup_at"),
            F.min("created_at").alias("first_purchase_at"),
            F.max("created_at").alias("last_purchase_at"),
            *sum_columns("purchases", "revenue"),
        )
    )
