"""Forward-looking purchase aggregates per customer, using window functions to avoid range joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.dates import hour_start, month_start, seconds_between
from buyerflow.functions.ratios import safe_ratio
from buyerflow.operators.joins import KeySkewStats
from buyerflow.settings import FAILED, SUCCESS


def purchases_ahead(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each customer's purchases at or after each probe (an event with `probes > 0`).

    `events` has `customer_id`, `at` and the measures `probes`, `purchases` and `revenue`.
    `extra_keys` distinguish probes with the same timestamp. Returns one row per distinct probe,
    with `next_purchase_at`, `purchases_ahead` and `revenue_ahead`.

    A non-skewed customer's events are sorted in one window partition. Skewed customers are split
    into time buckets sorted in separate tasks, and one row per bucket propagates the totals.
    """
    event_totals = events.groupBy("customer_id", "at", *extra_keys).agg(
        *sum_columns("probes", "purchases", "revenue")
    )
    running_totals = _accumulate_within_buckets(
        _assign_time_buckets(event_totals, events), extra_keys
    )
    return _accumulate_across_buckets(
        running_totals, "customer_id", "at", *extra_keys, "probes"
    )


def _assign_time_buckets(event_totals: DataFrame, events: DataFrame) -> DataFrame:
    """Add the bucket key `span`: hourly for skewed customers (finer in hot hours), else null."""
    hour = hour_start("at")
    customer_key = ["customer_id"]
    customer_hour_key = ["customer_id", "hour"]
    skew_stats = KeySkewStats(
        events.withColumn("hour", hour), customer_key, customer_hour_key
    )
    with_splits = skew_stats.with_pieces(event_totals, customer_key).withColumnRenamed(
        "pieces", "customer_pieces"
    )
    sub_bucket = F.floor(
        seconds_between("at", "hour").cast("double") / 3600 * F.col("pieces")
    )
    # Bucket keys only need to be distinct and chronological, so use a microsecond offset.
    bucket = F.col("hour") + sub_bucket * F.expr("INTERVAL 1 MICROSECOND")
    return skew_stats.with_pieces(
        with_splits.withColumn("hour", hour), customer_hour_key
    ).select(
        *event_totals.columns,
        F.when(F.col("customer_pieces") > 1, bucket).alias("span"),
    )


def _accumulate_within_buckets(
    event_totals: DataFrame, extra_keys: tuple[str, ...]
) -> DataFrame:
    """Compute reverse running totals, keeping probes and each bucket's earliest row (`opens`)."""
    bucket_window = Window.partitionBy("customer_id", "span")
    desc_window = bucket_window.orderBy(F.desc("at"), F.desc("purchases"), *extra_keys)
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = event_totals.withColumns(
        {
            "next_at": F.expr("min(if(purchases > 0, at, NULL))").over(running_window),
            "purchases": F.sum("purchases").over(running_window),
            "revenue": F.sum("revenue").over(running_window),
            "opens": F.isnull(F.lead("at").over(desc_window)),
        }
    )
    return running_totals.filter("probes > 0 OR (opens AND span IS NOT NULL)")


def _accumulate_across_buckets(
    running_totals: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add the totals of a customer's later buckets to each probe's within-bucket totals."""
    # Only the buckets' earliest rows share a partition; other rows stay partitioned by bucket
    # and just pass through.
    later_buckets_window = (
        Window.partitionBy("customer_id", "opens", F.expr("if(opens, NULL, span)"))
        .orderBy(F.desc("span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_later_totals = running_totals.withColumns(
        {
            "later_at": F.min("next_at").over(later_buckets_window),
            "later_purchases": F.sum("purchases").over(later_buckets_window),
            "later_revenue": F.sum("revenue").over(later_buckets_window),
        }
    )
    first_row_sql = (
        "max(if(opens, {}, NULL)) OVER (PARTITION BY customer_id, span)".format
    )
    return with_later_totals.selectExpr(
        *passthrough_cols,
        f"coalesce(next_at, {first_row_sql('later_at')}) AS next_purchase_at",
        f"purchases + coalesce({first_row_sql('later_purchases')}, 0) AS purchases_ahead",
        f"revenue + coalesce({first_row_sql('later_revenue')}, 0) AS revenue_ahead",
    ).filter("probes > 0")


def compute_failure_recovery(txns: DataFrame, hours: int = 24) -> DataFrame:
    """Count failed payments and those followed by a purchase within `hours`, by month and platform."""
    events = txns.filter(F.col("status").isin(FAILED, SUCCESS)).selectExpr(
        "customer_id",
        "created_at AS at",
        f"if(status = '{FAILED}', platform, NULL) AS platform",
        f"int(status = '{FAILED}') AS probes",
        f"int(status = '{SUCCESS}') AS purchases",
        "0 AS revenue",
    )
    is_recovered = f"wait <= {hours * 3600}"
    return (
        purchases_ahead(events, "platform")
        .withColumn("wait", seconds_between("next_purchase_at", "at"))
        .groupBy(month_start("at").alias("report_month"), "platform")
        .agg(
            total("probes", name="failures"),
            total("probes", is_recovered, "recovered"),
            total("probes * wait", is_recovered, "total_wait"),
        )
        .withColumn("mean_wait_seconds", safe_ratio("total_wait", "recovered"))
        .drop("total_wait")
    )


def compute_signup_activations(events: DataFrame, days: int = 30) -> DataFrame:
    """Return the activation time and totals per distinct registration with purchases within `days`.

    Each event is a purchase or a registration, with `customer_id`, `created_at` and the measures
    `purchases`, `revenue` and `registrations`. A registration's totals are the forward-looking
    totals at the start of its activation window minus those at the end.
    """
    signed_events = events.selectExpr(
        "*", "explode(if(registrations > 0, array(1, -1), array(0))) AS sign"
    )
    timeline_events = signed_events.selectExpr(
        "customer_id",
        f"if(sign < 0, created_at + INTERVAL {days} DAYS, created_at) AS at",
        "sign",
        "registrations AS probes",
        "purchases",
        "revenue",
    )
    registered_at = F.expr(
        f"if(sign < 0, at - INTERVAL {days} DAYS, at) AS registered_at"
    )
    return (
        purchases_ahead(timeline_events, "sign")
        .groupBy("customer_id", registered_at)
        .agg(
            F.min("next_purchase_at").alias("activated_at"),
            total("sign * purchases_ahead", name="purchases"),
            total("sign * revenue_ahead", name="revenue"),
        )
        .filter("purchases > 0")
    )
