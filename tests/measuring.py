"""Collect Spark task row counts from an event log scoped to a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the block exits.

    `most_rows_in_a_task` counts shuffle read records only.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = folder / "events"
    log_dir.mkdir(parents=True)
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "block").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_in_a_task = max(
                metrics.most_rows_in_a_task, shuffle_rows_read
            )
