"""Scratch storage in the cluster's shared checkpoint directory."""

import atexit
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.frames import union_by_name
from buyerflow.sources.files import UniqueFolder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path that every executor can reach, under the folder in `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return _materialize_at(rows, new_scratch_path(rows.sparkSession, prefix))


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(prefix: str, *dfs: DataFrame) -> list[DataFrame]:
    """Materialize several small DataFrames in one job so their stages run in parallel."""
    tagged_dfs = (df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs))
    materialized = materialize(union_by_name(*tagged_dfs), prefix)
    return [
        materialized.filter(f"_part = {index}").selectExpr(*df.columns)
        for index, df in enumerate(dfs)
    ]


class Workspace(UniqueFolder):
    """A temporary directory for intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, _get_checkpoint_root(spark), prefix)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The result is readable only until the workspace is deleted."""
        return _materialize_at(rows, f"{self.path}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost cache blocks are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return f"{configured_dir.rstrip('/')}/buyerflow-{sc.applicationId}"
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is deleted at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="buyerflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir
