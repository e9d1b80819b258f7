"""Customer-level analytics: dormancy, buying streaks, RFM scores and revenue concentration."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total, sum_columns
from buyerflow.functions.columns import MONEY
from buyerflow.functions.dates import month_start, month_diff
from buyerflow.functions.ratios import percent
from buyerflow.operators.lifecycle import buyer_months, customer_window_spec
from buyerflow.operators.ranks import nearest_rank_percentile, compute_value_ranks
from buyerflow.sources.scratch import materialize

DORMANT_POOLS = ("never_bought", "lapsed")

# Score column -> the measure it is based on, signed so that higher is better.
RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "purchases",
    "m_score": "revenue",
}


def get_dormant_customers(customers: DataFrame, month: date) -> DataFrame:
    """Return the customers with no purchase in `month`.

    `customers` is the output of `compute_customer_milestones` up to and including that month.
    """
    last_active_month = month_start(F.coalesce("last_purchase_at", "signup_at"))
    return customers.filter(
        f"last_purchase_at IS NULL OR last_purchase_at < '{month}'"
    ).select(
        "customer_id",
        F.expr("if(last_purchase_at IS NULL, 'never_bought', 'lapsed') AS pool"),
        "signup_at",
        "last_purchase_at",
        month_diff(F.lit(month), last_active_month).alias("months_idle"),
        "purchases",
        "revenue",
    )


def compute_buying_streaks(
    buyer_months_df: DataFrame, current_month: date
) -> DataFrame:
    """Return one row per customer and streak of consecutive purchase months."""
    gap = (
        month_diff("report_month", F.lag("report_month").over(customer_window_spec()))
        - 1
    )
    streak_number = F.expr("count_if(gap IS NULL OR gap > 0)").over(
        customer_window_spec()
    )
    return (
        buyer_months_df.withColumn("gap", gap)
        .withColumn("streak_number", streak_number.cast("int"))
        .groupBy("customer_id", "streak_number")
        .agg(
            F.min("report_month").alias("start_month"),
            F.max("report_month").alias("end_month"),
            F.expr("int(count(*)) AS streak_months"),
            F.min_by("gap", "report_month").alias("gap_before"),
            *sum_columns("purchases", "revenue"),
        )
        .withColumn("ongoing", F.col("end_month") == current_month)
    )


def compute_buying_day_distribution(sales: DataFrame) -> DataFrame:
    """Aggregate monthly buyers and revenue by each buyer's number of distinct purchase days."""
    buying_days = F.expr(
        "bit_count(bit_or(shiftleft(1L, dayofmonth(created_at)))) AS buying_days"
    )
    month_spec = Window.partitionBy("report_month")
    return (
        buyer_months(sales, buying_days)
        .groupBy("report_month", "buying_days")
        .agg(F.count("*").alias("buyers"), total("revenue"))
        .withColumns(
            {
                f"{m}_pct": percent(m, F.sum(m).over(month_spec))
                for m in ("buyers", "revenue")
            }
        )
    )


def score_rfm(sales: DataFrame, as_of: date) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus one point for each full 20% of buyers who rank strictly lower. This is the same
    as counting the exact quintile cutoffs the buyer exceeds, which avoids joining ranks back.
    """
    buyers = materialize(
        sales.groupBy("customer_id").agg(
            F.datediff(F.lit(as_of), F.max("created_at")).alias("recency_days"),
            *sum_columns("purchases", "revenue"),
        ),
        "buyers",
    )
    measures = {
        score: F.expr(measure).cast(MONEY) for score, measure in RFM_SCORE_EXPRS.items()
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    quintiles = F.array(
        *(nearest_rank_percentile("value", pct) for pct in (20, 40, 60, 80))
    )
    cutoffs = dict(
        compute_value_ranks(unpivoted, "value", "score")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    def build_score_sql(score: str) -> str:
        increments = "".join(
            f" + int({RFM_SCORE_EXPRS[score]} > {cutoff})"
            for cutoff in cutoffs.get(score, [])
        )
        return f"1{increments} AS {score}"

    return buyers.selectExpr("*", *map(build_score_sql, RFM_SCORE_EXPRS))


def compute_revenue_concentration(buyer_months_df: DataFrame) -> DataFrame:
    """Compute monthly revenue shares of the top buyer, 1% and 10%, and the Gini coefficient."""
    buyers_above = "population - below - ties"

    def build_top_revenue_sql(top_n: str) -> str:
        return f"sum(revenue * greatest(0, least(ties, {top_n} - ({buyers_above}))))"

    # Each is divided by gross sales. The Gini sum covers the ranks of all tied buyers in one term.
    numerators = {
        "top_buyer_share": "max(revenue)",
        "top_1pct_share": build_top_revenue_sql("(population + 99) div 100"),
        "top_10pct_share": build_top_revenue_sql("(population + 9) div 10"),
        "gini": f"double(sum(revenue * ties * (below - ({buyers_above})))) / sum(ties)",
    }
    gross_sales = "sum(revenue * ties)"
    return (
        compute_value_ranks(buyer_months_df, "revenue", "report_month")
        .groupBy("report_month")
        .agg(
            total("ties", name="buyers"),
            F.expr(gross_sales).alias("gross_sales"),
            *(
                F.expr(
                    f"if({gross_sales} > 0, {numerator} / double({gross_sales}), NULL) AS {name}"
                )
                for name, numerator in numerators.items()
            ),
        )
    )
