"""Compare job results with their SQL definitions, or with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerflow.definitions import with_shared_ctes
from tests.tables import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table in TABLES.values():
            path = Path(table.path_in(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def run_sql_with_shared_terms(query: str, data_dir: str) -> pa.Table:
    return run_sql(with_shared_ctes(query), data_dir)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            mismatched_cols = [
                name
                for name in actual_row
                if not _is_close(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatched_cols
            ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
