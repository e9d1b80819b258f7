"""Report configuration: the reporting window and label mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

SUCCESS = "SUCCESS"
FAILED = "FAILED"
OTHER = "Other"


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month `offset` months after `month`."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class ReportWindow:
    """A range of full calendar months from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound != date(bound.year, bound.month, 1):
                raise ValueError(
                    f"window bound {bound} is not the first day of a month"
                )
        if self.start >= self.end:
            raise ValueError(
                f"window start {self.start} is not before its end {self.end}"
            )

    @property
    def months(self) -> list[date]:
        num_months = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return [shift_month(self.start, offset) for offset in range(num_months)]

    @property
    def last_month(self) -> date:
        return shift_month(self.end, -1)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def closing_dates(self) -> list[date]:
        """The cutoff dates that split loads into before, during and after the last month."""
        return [self.last_month, self.end]

    def reaching_back(self, num_months: int) -> ReportWindow:
        """Return a copy of this window that starts `num_months` months earlier."""
        return ReportWindow(shift_month(self.start, -num_months), self.end)

    def latest(self, num_months: int) -> ReportWindow:
        """Return a trailing window of `num_months` months with the same end date."""
        return ReportWindow(shift_month(self.end, -num_months), self.end)


DEFAULT_WINDOW = ReportWindow(date(2024, 1, 1), date(2026, 4, 1))


@dataclass(frozen=True)
class LabelMap:
    """A mapping from raw names to report labels, in display order.

    Several names may share a label. Matching is exact, including case, whitespace and Unicode form.
    """

    entries: Mapping[str, str]

    @property
    def labels(self) -> list[str]:
        """The distinct labels, in order of first appearance."""
        return list(dict.fromkeys(self.entries.values()))

    @property
    def labels_with_other(self) -> list[str]:
        """The distinct labels, including the `OTHER` fallback."""
        return list(dict.fromkeys([*self.entries.values(), OTHER]))


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for the monthly report.

    `as_coded` switches from the metric definitions to the legacy rules used for previously
    published figures (see `buyerflow.operators.legacy`). `include_other` adds report lines for
    sales that match no configured label.
    """

    window: ReportWindow
    platforms: LabelMap
    categories: LabelMap
    as_coded: bool = False
    include_other: bool = False
    currency: str = "IQD"
    success_status: str = SUCCESS

    def __post_init__(self) -> None:
        if self.as_coded and self.include_other:
            raise ValueError(
                "the legacy rules never print Other; drop as_coded or include_other"
            )

    @property
    def printed_labels(self) -> dict[str, list[str]]:
        """The labels shown in the report, keyed by dimension."""
        label_maps = {"platform": self.platforms, "category": self.categories}
        return {
            dimension: (
                mapping.labels_with_other if self.include_other else mapping.labels
            )
            for dimension, mapping in label_maps.items()
        }
