"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each query is named after its job and stored in the `sql` directory of the job's package. The queries
favour clarity, using row-level joins and distinct counts with none of the jobs' optimisations, so
they serve as both documentation and an independent correctness check.
"""

from importlib.resources import files

from buyerflow.catalog import JOB_PACKAGES


def load_sql_definitions() -> dict[str, str]:
    """Map each job name to a standalone query over the input tables, for the default window."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for package in JOB_PACKAGES
        for file in sorted(
            files("buyerflow").joinpath(package, "sql").iterdir(), key=str
        )
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs in `shared_terms.sql`, such as `sales` and `months`, to a query."""
    ctes = files("buyerflow").joinpath("shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
