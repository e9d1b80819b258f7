"""Group each customer's payment attempts into checkout sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total, sum_columns
from buyerflow.functions.dates import seconds_between
from buyerflow.operators.lifecycle import customer_window_spec
from buyerflow.operators.purchases import add_gross_amount
from buyerflow.settings import FAILED, SUCCESS


def sessionize(txns: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per customer session, numbered from 1 and split at gaps over `gap_minutes`.

    Attempts are pre-aggregated into `gap_minutes`-wide time buckets, which never span sessions.
    The number of rows to sort is therefore bounded by the time range, even for skewed accounts.
    """
    if gap_minutes < 1:
        raise ValueError("the gap between sessions must be at least a minute")
    bucket_expr = f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', created_at) div {gap_minutes}"
    time_buckets = (
        add_gross_amount(txns)
        .groupBy("customer_id", F.expr(bucket_expr))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            count_where(f"status = '{SUCCESS}'", "purchases"),
            count_where(f"status = '{FAILED}'", "failures"),
            total("amount", f"status = '{SUCCESS}'", "revenue"),
        )
    )
    window_spec = customer_window_spec("started_at")
    idle_seconds = seconds_between("started_at", F.lag("ended_at").over(window_spec))
    return (
        time_buckets.withColumn(
            "opens", F.when(idle_seconds <= 60 * gap_minutes, 0).otherwise(1)
        )
        .withColumn("session_number", F.sum("opens").over(window_spec))
        .groupBy("customer_id", "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("attempts", "purchases", "failures", "revenue"),
        )
    )
