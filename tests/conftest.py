import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from buyerflow.session import SESSION_SETTINGS
from tests.awkward import generate_edge_case_rows
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # DST skips midnight in this zone, which exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Beirut")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def at_scale(spark_conf, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-input code paths on small inputs: disable broadcasts and split hot keys."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("buyerflow.operators.labels.CATALOGUE_BROADCAST_BYTES", -1)
    monkeypatch.setattr("buyerflow.operators.labels.INLINE_MAP_ENTRIES", 0)
    monkeypatch.setattr("buyerflow.operators.joins.SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr("buyerflow.sources.arrivals.BATCH_KEY_BYTES", -1)
    monkeypatch.setattr("buyerflow.operators.joins.MIN_ROWS_PER_PIECE", 20)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
