"""Ratio expressions for reports: double precision, null when undefined, rounded half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerflow.functions.columns import ColumnOrName, as_column


def _to_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(numerator, _to_double(denominator))


def round_half_even(value: ColumnOrName, decimals: ColumnOrName | int) -> Column:
    """Round to `decimals` places by scaling, rounding half to even, and scaling back.

    `bround` uses a double's decimal string representation, so it differs from NumPy near ties.
    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0 ** decimals if isinstance(decimals, int) else F.pow(10.0, decimals)
    return F.rint(as_column(value) * scale) / scale + 0.0


def percent(
    part: ColumnOrName, whole: ColumnOrName, decimals: ColumnOrName | int = 2
) -> Column:
    return round_half_even(safe_ratio(part, whole) * 100, decimals)


def growth(
    value: ColumnOrName, previous: ColumnOrName, infinite_from_zero: bool = False
) -> Column:
    """Compute percentage change relative to `abs(previous)`, so an increase is always positive.

    A change from zero is null, or signed infinity if `infinite_from_zero` is set.
    """
    baseline = _to_double(previous)
    change = _to_double(value) - baseline
    pct_change = percent(change, F.abs(baseline))
    if not infinite_from_zero:
        return pct_change
    return F.when((baseline == 0) & (change != 0), change * float("inf")).otherwise(
        pct_change
    )
