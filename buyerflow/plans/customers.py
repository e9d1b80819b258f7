"""Customer-level campaign audiences, scores and revenue contribution analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import customers
from buyerflow.operators.flows import compute_buyer_flows
from buyerflow.operators.identity import link_accounts, add_person_id
from buyerflow.operators.lifecycle import buyer_months
from buyerflow.operators.purchases import filter_date_range, filter_report_window
from buyerflow.operators.sessions import sessionize
from buyerflow.operators.timeline import compute_failure_recovery
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import new_scratch_path
from buyerflow.sources.stored_table import PartitionedTable


def dormant_audience(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Write separate campaign audiences for non-buyers and lapsed buyers as of the window's end.

    One row per customer who did not buy in the window's last month, with their lifetime totals.
    `months_idle` is measured from the last purchase, or from signup if there is none.
    """
    customer_milestones = Inputs(spark, data_dir).customers(window.end)
    audience = customers.get_dormant_customers(customer_milestones, window.last_month)
    path = output_dir or new_scratch_path(spark, "audience")
    audience_table = PartitionedTable(spark, path, audience.schema, "pool")
    audience_table.replace(audience, customers.DORMANT_POOLS)
    return audience_table.read()


def buying_streaks(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find each customer's streaks of consecutive purchase months, up to the window's end.

    One row per streak, with its sales and the inactive months before it. A streak is `ongoing` if
    it includes the window's last month.
    """
    return customers.compute_buying_streaks(
        Inputs(spark, data_dir).buyer_months(window.end), window.last_month
    )


def buying_frequency(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count monthly buyers by number of purchase days, a distribution hidden by averages.

    One row per month and observed day count, with its share of buyers and of revenue.
    """
    return customers.compute_buying_day_distribution(
        Inputs(spark, data_dir).sales_in(window)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Score the window's buyers from 1 to 5 on recency, frequency and revenue.

    One row per buyer, for prioritizing retention and win-back campaigns. 5 is best, and tied buyers
    share a score.
    """
    return customers.score_rfm(Inputs(spark, data_dir).sales_in(window), window.end)


def revenue_concentration(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure the concentration of each month's revenue among its top buyers.

    One row per month with sales. The shares and the Gini coefficient are null unless gross sales
    are positive.
    """
    return customers.compute_revenue_concentration(
        buyer_months(Inputs(spark, data_dir).sales_in(window))
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how often and how soon a failed payment is followed by a purchase within 24 hours.

    One row per month and platform of the failure. The purchase may be on any platform, and one
    purchase can recover several failures.
    """
    inputs = Inputs(spark, data_dir)
    txns_with_lookahead = filter_date_range(
        inputs.txns, "created_at", window.start, window.end + timedelta(days=1)
    )
    return filter_report_window(
        compute_failure_recovery(inputs.with_platform(txns_with_lookahead), hours=24),
        window,
    )


def checkout_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each customer's checkout attempts to distinguish retries from repeat purchases.

    One row per session, across all statuses and platforms. An inactivity gap of more than
    `gap_minutes` ends a session. A session without purchases is an abandoned checkout.
    """
    return sessionize(Inputs(spark, data_dir).txns, gap_minutes)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts that share a phone or device to one person, who counts as new only once.

    One row per registered account. Links are transitive, null and empty tokens are ignored, and
    the person id is the smallest account id in the connected component.
    """
    inputs = Inputs(spark, data_dir)
    return link_accounts(inputs.registrations, inputs.sales())


def person_buyer_flows(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute person-level monthly buyer flows, so a second account is not counted as a new buyer.

    Returns the same columns as `monthly_buyer_flows`. A shared device merges all its accounts into
    one person, so check the largest clusters in `linked_accounts` before relying on the result.
    """
    inputs = Inputs(spark, data_dir)
    accounts = add_person_id(inputs.buyer_months(window.end), inputs.registrations)
    persons = accounts.drop("customer_id").withColumnRenamed("person_id", "customer_id")
    return compute_buyer_flows(buyer_months(persons), window)
