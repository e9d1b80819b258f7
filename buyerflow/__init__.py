"""Customer lifecycle and growth analytics on Apache Spark."""

from buyerflow.settings import DEFAULT_WINDOW, LabelMap, ReportSettings, ReportWindow

__all__ = ["DEFAULT_WINDOW", "LabelMap", "ReportSettings", "ReportWindow"]
