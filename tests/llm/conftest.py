from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import make_docs_df, make_edge_case_docs, with_clashing_columns


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def odd(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    return with_clashing_columns(make_docs_df(spark, make_edge_case_docs()))


@pytest.fixture
def empty(spark: SparkSession) -> DataFrame:
    return make_docs_df(spark, [])
