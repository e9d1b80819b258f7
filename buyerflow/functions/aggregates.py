"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(measure: str, where: str | None = None, name: str | None = None) -> Column:
    """Sum a SQL expression over rows matching `where`, returning 0 rather than null if none do."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"coalesce(sum({measure}){filter_clause}, 0) AS {name or measure}")


def sum_columns(*measures: str) -> list[Column]:
    """Sum each column with `total`, preserving its name."""
    return [total(measure) for measure in measures]


def count_where(condition: str, name: str) -> Column:
    """Count the rows matching a SQL condition."""
    return F.expr(f"count_if({condition}) AS {name}")
