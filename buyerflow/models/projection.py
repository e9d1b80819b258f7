"""Project the customer base with a Markov chain over lifecycle states."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.operators.flows import count_state_transitions
from buyerflow.operators.grids import (
    expand_grid_by_labels,
    group_on_grid,
    build_single_row_grid,
)
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow

STATES = ["waiting", "first", "retained", "reactivated", "lapsed"]
FITTED_MONTHS = 12

_STATE = """CASE
    WHEN purchases = 0 THEN 'waiting'
    WHEN report_month = first_purchase_month THEN 'first'
    WHEN bought_prev_month THEN 'retained'
    ELSE 'reactivated'
END AS state"""
_IDLE_STATE = "if(purchases > 0, 'lapsed', 'waiting') AS idle_state"

# Customer count per state after `step` months. Each month's count is intake plus inflows.
_PROJECTION_SQL = """aggregate(
    sequence(1, step),
    chain.start,
    (before, month) -> transform(
        chain,
        target -> aggregate(
            zip_with(before, target.inflows.rate, (customers, rate) -> customers * rate),
            target.intake,
            (so_far, inflow) -> so_far + inflow
        )
    )
)"""


def fit_markov_chain(segmented: DataFrame, fit_window: ReportWindow) -> DataFrame:
    """Estimate each state's `start` count, monthly `intake` and transition rates (`inflows`).

    A state with no observed outgoing transitions in `fit_window` is treated as absorbing.
    """
    starts_waiting = "report_month = signup_month AND previous_active_month IS NULL"
    event_months = segmented.filter(f"purchases > 0 OR {starts_waiting}")
    states = event_months.selectExpr("customer_id", "report_month", _STATE, _IDLE_STATE)
    from_states = expand_grid_by_labels(
        build_single_row_grid(segmented.sparkSession), "from_state", STATES
    )
    in_last_month = f"report_month = '{fit_window.last_month}'"
    transitions = (
        group_on_grid(
            count_state_transitions(states, fit_window),
            expand_grid_by_labels(from_states, "to_state", STATES),
        )
        .agg(total("customers"), total("customers", in_last_month, "last"))
        .withColumn(
            "leaving", F.sum("customers").over(Window.partitionBy("from_state"))
        )
        .selectExpr(
            "*",
            "if(leaving > 0, customers / leaving, int(from_state = to_state)) AS rate",
        )
    )
    inflows = (
        "collect_list(struct(from_state, rate)) FILTER (WHERE from_state IS NOT NULL)"
    )
    return transitions.groupBy(F.col("to_state").alias("state")).agg(
        F.sum("last").cast("double").alias("start"),
        total(f"customers / {len(fit_window.months)}", "from_state IS NULL", "intake"),
        F.expr(f"sort_array({inflows}) AS inflows"),
    )


def project_markov_chain(
    chain: DataFrame, fit_window: ReportWindow, months: int
) -> DataFrame:
    """Project a chain from `fit_markov_chain` for `months` months after `fit_window`."""
    return (
        chain.selectExpr(
            "sort_array(collect_list(struct(state, start, intake, inflows))) AS chain"
        )
        .selectExpr("chain", f"explode(sequence(1, {months})) AS step")
        .selectExpr(
            f"add_months(DATE '{fit_window.last_month}', step) AS projected_month",
            f"inline(arrays_zip(chain.state, {_PROJECTION_SQL})) AS (state, customers)",
        )
    )


def lifecycle_projection(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    months: int = 24,
) -> DataFrame:
    """Project customer counts per lifecycle state beyond the end of the window.

    Returns one row per future month and state, assuming the transition rates and intake of the
    window's last year stay constant. The total grows by exactly the intake each month.
    """
    fit_window = window.latest(FITTED_MONTHS)
    chain = fit_markov_chain(Inputs(spark, data_dir).segmented(window.end), fit_window)
    return project_markov_chain(chain, fit_window, months)
