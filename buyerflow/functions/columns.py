"""Small general-purpose column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(38,2)"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in `value` with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether `text` is neither null nor empty. The result is never null."""
    return fill_null(text, "") != ""


def string_array(values: list[str | None]) -> Column:
    """Build an `array<string>` literal that keeps its type even when empty."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")
