"""Spark session setup for running jobs from the command line."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution (AQE) splits the write of a large partition across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    # Use RocksDB because per-customer streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The jobs build many wide query plans. These settings reduce planning and codegen time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(app_name: str = "buyerflow") -> SparkSession:
    """Get or create a session; master, memory and `spark.checkpoint.dir` come from the deployment.

    Any other session gives the same results.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
