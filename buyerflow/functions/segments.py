"""Customer lifecycle segments and their classification rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerflow.functions.columns import ColumnOrName, as_column
from buyerflow.functions.dates import MONTH, Period

NEW_SEGMENTS = ("new_same_month", "new_prev_month", "harvested_new")
EXISTING_SEGMENTS = ("existing_retained", "existing_reactivated")
SEGMENTS = (*NEW_SEGMENTS, *EXISTING_SEGMENTS, "unknown")


def lifecycle_segment(period: Period = MONTH) -> Column:
    """Return the lifecycle segment of a customer who purchased in the row's period.

    A first-time buyer is `unknown` if the signup is missing or falls in a later period.
    """
    unit, period_col = period.unit, period.column
    return F.expr(f"""CASE
            WHEN bought_prev_{unit} THEN 'existing_retained'
            WHEN first_purchase_{unit} < {period_col} THEN 'existing_reactivated'
            WHEN signup_{unit} = {period_col} THEN 'new_same_{unit}'
            WHEN signup_{unit} = {period_col} - INTERVAL 1 {unit} THEN 'new_prev_{unit}'
            WHEN signup_{unit} < {period_col} THEN 'harvested_new'
            ELSE 'unknown'
        END""")


def segment_group(segment: ColumnOrName) -> Column:
    """Map a monthly segment to its group: `new`, `existing` or `unknown`."""
    segment = as_column(segment)
    return (
        F.when(segment.isin(*NEW_SEGMENTS), "new")
        .when(segment.isin(*EXISTING_SEGMENTS), "existing")
        .otherwise("unknown")
    )


def in_segments(*segments: str) -> str:
    """Build a SQL predicate matching rows whose `segment` is in `segments`."""
    return f"segment IN ({', '.join(map(repr, segments))})"


# Column suffix -> SQL predicate, for each buyer population counted by the core measures.
POPULATIONS = {
    **{segment: in_segments(segment) for segment in NEW_SEGMENTS},
    "new_all": in_segments(*NEW_SEGMENTS),
    **{segment: in_segments(segment) for segment in EXISTING_SEGMENTS},
    "existing_all": in_segments(*EXISTING_SEGMENTS),
}
