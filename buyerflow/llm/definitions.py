"""Reference DuckDB queries for the corpus jobs that can be expressed in plain SQL."""

from importlib.resources import files

_FOLDER = files("buyerflow.llm") / "sql"

LINE_QUALITY_SQL = (_FOLDER / "line_quality.sql").read_text(encoding="utf-8")
NEAREST_VECTORS_SQL = (_FOLDER / "nearest_vectors.sql").read_text(encoding="utf-8")
