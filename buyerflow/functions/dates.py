"""Date and time expressions.

Timestamps are local wall-clock times without a time zone (`timestamp_ntz`). Months and weeks are
represented by their start dates. No result depends on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerflow.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """A time grain for buyer segmentation, and the column that holds the period's start date."""

    unit: str
    column: str

    def start_of(self, timestamp: ColumnOrName) -> Column:
        return F.trunc(timestamp, self.unit)

    def previous(self) -> Column:
        """Return the start date of the previous period for each row."""
        return F.expr(f"{self.column} - INTERVAL 1 {self.unit}")


MONTH = Period("month", "report_month")
WEEK = Period("week", "week_start")


def month_start(timestamp: ColumnOrName) -> Column:
    return MONTH.start_of(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour without `date_trunc`, which shifts hours that fall in a DST gap."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_local_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert an instant to local wall-clock time in `zone`."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def shift_months(month: ColumnOrName, months: ColumnOrName | int) -> Column:
    return F.add_months(month, months)


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole months from one first day of a month to another."""
    return F.months_between(end, start).cast("int")


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the wall-clock seconds between two timestamps, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def month_sequence(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of months from `first` to `last` inclusive, or null if `last` is earlier."""
    is_valid_range = as_column(first) <= as_column(last)
    return F.when(is_valid_range, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def month_label(month: ColumnOrName) -> Column:
    """Format a month as an English label, e.g. `Jan-24`."""
    return F.date_format(month, "MMM-yy")


def month_key(month: ColumnOrName) -> Column:
    """Format a month as a sortable string, e.g. `2024-01`."""
    return F.date_format(month, "yyyy-MM")
