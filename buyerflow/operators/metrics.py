"""Growth, shares, rates and per-customer averages, derived from the monthly measures."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.ratios import growth, percent, round_half_even, safe_ratio

UNIT_GROUPS = (
    "new_all",
    "new_same_month",
    "new_prev_month",
    "existing_all",
    "existing_retained",
    "existing_reactivated",
)

# Rate -> (numerator, denominator), as SQL expressions over the monthly measures.
RATES = {
    "activation_rate": ("cust_new_same_month", "total_new_signups"),
    "harvesting_activation_rate": (
        "cust_new_prev_month + cust_harvested_new",
        "cumulative_non_buyers",
    ),
    "new_user_share": ("cust_new_all", "cust_total"),
    "retention_rate": ("cust_existing_retained", "prev_month_total_buyers"),
    "reactivation_rate": ("cust_existing_reactivated", "inactive_base"),
}


def add_mom_growth(
    df: DataFrame,
    columns: Iterable[str],
    per: Sequence[str] = (),
    infinite_from_zero: bool = False,
) -> DataFrame:
    """Add `<column>_mom`, the percentage change from the previous row in each `per` partition.

    Each partition must have one row for every month and be filtered to the report window.
    Growth is undefined for the first month.
    """
    window_spec = Window.partitionBy(*per).orderBy("report_month")
    return df.withColumns(
        {
            f"{c}_mom": growth(c, F.lag(c).over(window_spec), infinite_from_zero)
            for c in columns
        }
    )


def add_pct_share(
    df: DataFrame, denominators: Mapping[str, str], decimals: int | str = 2
) -> DataFrame:
    """Add `<column>_pct`, the percentage share, for each column -> denominator column pair."""
    return df.withColumns(
        {
            f"{column}_pct": percent(column, denominator, decimals)
            for column, denominator in denominators.items()
        }
    )


def add_dormant_pool_sizes(monthly: DataFrame) -> DataFrame:
    """Add the counts of customers eligible for activation and reactivation at each month start.

    `cumulative_non_buyers` is signups minus first-time buyers. Unregistered buyers can make it
    negative; it is not clamped. `inactive_base` counts past buyers with no purchase last month.
    """
    return monthly.selectExpr(
        "*",
        "cum_signups_prev_month - cum_buyers_prev_month AS cumulative_non_buyers",
        "cum_buyers_prev_month - prev_month_total_buyers AS inactive_base",
    )


def lifecycle_rates(monthly: DataFrame) -> DataFrame:
    """Add the `add_dormant_pool_sizes` columns, then the five `RATES` as percentages."""
    return add_dormant_pool_sizes(monthly).withColumns(
        {
            rate: percent(F.expr(numerator), denominator)
            for rate, (numerator, denominator) in RATES.items()
        }
    )


def add_transactions_per_customer(monthly: DataFrame) -> DataFrame:
    """Add `tpc_<group>`, purchases per buyer rounded to one decimal place."""
    return _add_per_customer_ratios(monthly, "tpc", "txn", decimals=1)


def add_revenue_per_user(monthly: DataFrame) -> DataFrame:
    """Add `rpu_<group>`, revenue per buyer rounded to whole currency units."""
    return _add_per_customer_ratios(monthly, "rpu", "rev", decimals=0)


def unit_metrics(monthly: DataFrame) -> DataFrame:
    return add_revenue_per_user(add_transactions_per_customer(monthly))


def _add_per_customer_ratios(
    monthly: DataFrame, output_prefix: str, measure_prefix: str, decimals: int
) -> DataFrame:
    ratios = {
        group: safe_ratio(f"{measure_prefix}_{group}", f"cust_{group}")
        for group in UNIT_GROUPS
    }
    return monthly.withColumns(
        {
            f"{output_prefix}_{group}": round_half_even(ratio, decimals)
            for group, ratio in ratios.items()
        }
    )
