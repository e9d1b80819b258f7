"""Monthly report layout: line labels, line order and the underlying metrics.

Downstream spreadsheets depend on these exact labels and positions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from buyerflow.operators.metrics import lifecycle_rates, unit_metrics
from buyerflow.settings import ReportSettings

GROWTH_LABEL = "  Growth"
SHARE_LABEL = "  %share"
SHARE_DECIMALS = 2


@dataclass(frozen=True)
class Figure:
    """A labelled report line with optional growth and share lines. Headings have no value.

    `value` and `share_of` are SQL expressions over a table with one row per month.
    """

    label: str
    value: str | None = None
    growth: bool = False
    share_of: str | None = None

    @property
    def lines(self) -> int:
        return 3 if self.share_of else 2 if self.growth else 1


@dataclass(frozen=True)
class Section:
    """A report section: a heading and a mapping of monthly metric columns to labels.

    `derive` adds the columns that the section needs beyond the monthly measures.
    """

    heading: str
    labels: dict[str, str]
    derive: Callable[[DataFrame], DataFrame] = lambda monthly: monthly

    def figures(self, currency: str = ReportSettings.currency) -> list[Figure]:
        figures = [
            Figure(
                label.format(currency=currency),
                column,
                has_growth(column),
                get_share_denominator(column),
            )
            for column, label in self.labels.items()
        ]
        return [Figure(self.heading), *figures]


def get_share_denominator(column: str) -> str | None:
    """Return the total column that a measure is a share of, or None for totals, rates and averages."""
    totals_by_prefix = {"rev": "gross_sales", "txn": "txn_total", "cust": "cust_total"}
    denominator = totals_by_prefix.get(column.partition("_")[0])
    return None if denominator == column else denominator


def has_growth(column: str) -> bool:
    """Return whether a column gets a growth line: totals and components do, rates and averages don't."""
    return column in ("gross_sales", "txn_total", "total_new_signups") or bool(
        get_share_denominator(column)
    )


REVENUE_SECTION = Section(
    "Global Calculations",
    {
        "gross_sales": "Gross Sales ({currency})",
        "rev_new_all": "Revenue from New Customers",
        "rev_existing_all": "Revenue from Existing Customers",
        "rev_new_same_month": "Revenue from New Customers Same Month",
        "rev_new_prev_month": "Revenue from New Customers Prev Month",
        "rev_existing_retained": "Revenue from Existing Retained Customers",
        "rev_existing_reactivated": "Revenue from Existing Reactivated Customers",
    },
)
USERS_SECTION = Section(
    "Users",
    {
        "total_new_signups": "Total New Signups",
        "cust_new_same_month": "Total New Customers Same Month",
        "cust_new_prev_month": "Total New Customers Prev Month",
        "activation_rate": "Activation Rate",
        "harvesting_activation_rate": "Harvesting Activation Rate",
        "new_user_share": "New User Share",
        "cust_existing_all": "Total Existing Customers",
        "cust_existing_retained": "Total Existing Retained Customers",
        "cust_existing_reactivated": "Total Existing Reactivated Customers",
        "retention_rate": "Retention Rate",
        "reactivation_rate": "Reactivation Rate",
    },
    lifecycle_rates,
)
TRANSACTIONS_SECTION = Section(
    "Transactions",
    {
        "txn_total": "Total Transactions",
        "txn_new_all": "Total Transactions New Customers",
        "txn_new_same_month": "Total Transactions New Customers Same Month",
        "txn_new_prev_month": "Total Transactions New Customers Prev Month",
        "txn_harvested_new": "Total Transactions Harvested New Customers",
        "txn_existing_all": "Total Transactions Existing Customers",
        "txn_existing_retained": "Total Transactions Existing Retained",
        "txn_existing_reactivated": "Total Transactions Existing Reactivated",
    },
)

_UNIT_GROUP_LABELS = {
    "new_all": "New Customers Blended",
    "new_same_month": "New Customers Same Month",
    "new_prev_month": "New Customers Prev Month",
    "existing_all": "Existing Customers Blended",
    "existing_retained": "Existing Retained Customers",
    "existing_reactivated": "Existing Reactivated Customers",
}
UNIT_METRICS_SECTION = Section(
    "Unit Metrics",
    {
        f"{metric.lower()}_{group}": f"{metric} {label}"
        for metric in ("TPC", "RPU")
        for group, label in _UNIT_GROUP_LABELS.items()
    },
    unit_metrics,
)

CORE_SECTIONS = (
    REVENUE_SECTION,
    USERS_SECTION,
    TRANSACTIONS_SECTION,
    UNIT_METRICS_SECTION,
)
CORE_COLUMNS = [column for section in CORE_SECTIONS for column in section.labels]

# Measure -> its block heading, which is appended to the dimension name.
BREAKDOWN_HEADINGS = {
    "revenue": "Breakdown - Revenue",
    "purchases": "Breakdown - Transactions",
    "buyers": "Breakdown - Users",
}


def get_core_figures(currency: str = ReportSettings.currency) -> list[Figure]:
    return [figure for section in CORE_SECTIONS for figure in section.figures(currency)]
