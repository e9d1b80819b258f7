"""Streaming jobs that deduplicate transactions and maintain sales aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total
from buyerflow.functions.columns import MONEY
from buyerflow.functions.dates import hour_start, month_start
from buyerflow.functions.frames import union_by_name
from buyerflow.functions.ratios import safe_ratio
from buyerflow.operators.breakdowns import monthly_sums
from buyerflow.operators.purchases import filter_report_window, to_sales
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, SUCCESS, ReportWindow
from buyerflow.sources.arrivals import get_new_rows
from buyerflow.sources.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from buyerflow.sources.scratch import Workspace, new_scratch_path
from buyerflow.sources.versioned_table import VersionedTable, make_aggregate_rule
from buyerflow.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_stream,
    run_stream,
    upsert_aggregate,
)


def stream_unique_txns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each transaction exactly once, regardless of how late its duplicates arrive.

    Duplicates match on every column except `loaded_at`. Rows that share a `txn_id` but differ in
    other columns are all kept.
    """
    base_dir = output_dir or new_scratch_path(spark, "unique-txns")
    txns = read_stream(spark, data_dir, TRANSACTIONS, options).select(
        *TRANSACTION_COLUMNS, month_start("created_at").alias("report_month")
    )
    table = VersionedTable(spark, f"{base_dir}/table", txns.schema, "report_month")

    def append_new_txns(batch_df: DataFrame, batch_id: str) -> None:
        with Workspace(spark, "batch") as workspace:
            table.append(batch_id, get_new_rows(table, batch_df, "txn_id", workspace))

    run_stream(txns, base_dir, options, append_new_txns)
    return table.read().select(*TRANSACTION_COLUMNS)


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly gross sales, purchase counts and exact distinct buyer counts.

    A buyer is counted once per month, in the first batch where they appear for that month.
    """
    base_dir = output_dir or new_scratch_path(spark, "monthly-sales")
    sales = to_sales(read_stream(spark, data_dir, TRANSACTIONS, options))
    sales = sales.select("customer_id", "report_month", "purchases", "revenue")
    keys = ["customer_id", "report_month"]
    buyers = VersionedTable(
        spark, f"{base_dir}/buyers", sales.select(*keys).schema, "report_month"
    )
    schema = (
        f"report_month date, gross_sales {MONEY}, txn_total bigint, cust_total bigint"
    )
    table = VersionedTable(spark, f"{base_dir}/table", schema)
    merge_rule = make_aggregate_rule(
        ["report_month"], gross_sales="sum", txn_total="sum", cust_total="sum"
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        with Workspace(spark, "batch") as workspace:
            new_buyers = get_new_rows(
                buyers, batch_df.select(*keys), "customer_id", workspace
            )
            new_buyers = workspace.table(new_buyers)
            table.merge(
                batch_id, _compute_monthly_increments(batch_df, new_buyers), merge_rule
            )
            buyers.append(batch_id, new_buyers)

    run_stream(sales, base_dir, options, merge_batch)
    return table.read()


def _compute_monthly_increments(sales: DataFrame, new_buyers: DataFrame) -> DataFrame:
    return (
        union_by_name(sales, new_buyers.withColumn("buyers", F.lit(1)))
        .groupBy("report_month")
        .agg(
            total("revenue", name="gross_sales"),
            total("purchases", name="txn_total"),
            total("buyers", name="cust_total"),
        )
    )


def stream_breakdowns(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly revenue and purchase counts by platform and category.

    Returns one row per month in the window, platform and category. Label maps are loaded at job
    startup, and previously processed rows are not relabelled.
    """
    lookups = Inputs(spark, data_dir)
    txns = filter_report_window(
        read_stream(spark, data_dir, TRANSACTIONS, options), window, "created_at"
    )
    base_dir = output_dir or new_scratch_path(spark, "breakdowns")
    schema = f"""report_month date, platform string, category string, revenue {MONEY},
        purchases bigint"""
    table = VersionedTable(spark, f"{base_dir}/table", schema)
    merge_rule = make_aggregate_rule(
        ["report_month", "platform", "category"], revenue="sum", purchases="sum"
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Pre-aggregate so best-selling variants do not skew the catalogue join.
        totals = monthly_sums(batch_df, "marketplace_name", "variant_id")
        labelled = lookups.with_category(lookups.with_platform(totals))
        table.merge(batch_id, labelled.select(*table.schema.names), merge_rule)

    sales = to_sales(txns).select(
        "report_month", "marketplace_name", "variant_id", "revenue", "purchases"
    )
    run_stream(sales, base_dir, options, merge_batch)
    return table.read()


def stream_payment_success(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the hourly transaction success rate per platform to detect outages.

    Returns one row per clock hour and platform with transactions. Attempts include every status.
    """
    lookups = Inputs(spark, data_dir)
    txns = lookups.with_platform(read_stream(spark, data_dir, TRANSACTIONS, options))
    keys = ["hour_start", "platform"]
    hourly_metrics = (
        txns.withColumn("hour_start", hour_start("created_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("attempts"),
            count_where(f"status = '{SUCCESS}'", "successes"),
        )
        .withColumns(
            {
                "success_share": safe_ratio("successes", "attempts"),
                "year": F.year("hour_start"),
            }
        )
    )
    base_dir = output_dir or new_scratch_path(spark, "payment-success")
    return upsert_aggregate(hourly_metrics, keys, "year", base_dir, options).drop(
        "year"
    )
