"""Read input tables as streams and write micro-batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from buyerflow.sources.schemas import InputTable, normalize_types
from buyerflow.sources.tables import read_raw_table
from buyerflow.sources.versioned_table import VersionedTable, make_upsert_rule

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming job.

    Set `interval` (e.g. `"5 minutes"`) to keep the job running; otherwise it stops after processing
    all available data.
    """

    max_bytes_per_batch: int = 256 * 1024**3
    interval: str | None = None


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession, data_dir: str, table: InputTable, options: StreamOptions
) -> DataFrame:
    """Read a table from `data_dir` as a file stream, cast to its declared schema."""
    # By default Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(
        read_raw_table(spark, data_dir, table).schema
    ).options(maxFileAge="36500d", maxBytesPerTrigger=options.max_bytes_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    return normalize_types(
        reader.parquet(f"{data_dir}/{{{table.name}.parquet}}"), table
    )


def run_stream(
    stream: DataFrame,
    output_dir: str,
    options: StreamOptions,
    handle_batch: BatchHandler,
) -> None:
    """Call `handle_batch` with each micro-batch and its ID until the query terminates.

    Progress is checkpointed under `output_dir`. After an interruption, the last batch is replayed
    with the same rows and batch ID.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(lambda batch_df, batch_id: handle_batch(batch_df, str(batch_id)))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    updates: DataFrame,
    table: VersionedTable,
    output_dir: str,
    options: StreamOptions,
    write_batch: BatchHandler,
) -> None:
    """Run a streaming aggregation, using `write_batch` to write its updates to `table`."""

    def handle_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.holds(batch_id):
            # Consume the replayed batch: Spark commits aggregation state only once it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    run_stream(updates, output_dir, options, handle_batch)


def upsert_aggregate(
    agg_df: DataFrame,
    keys: list[str],
    partition_col: str,
    output_dir: str,
    options: StreamOptions,
) -> DataFrame:
    """Sync a table with a streaming aggregation by upserting the rows updated in each batch."""
    table = VersionedTable(
        agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, partition_col
    )

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        table.merge(batch_id, updates, make_upsert_rule(*keys))

    run_stateful_stream(agg_df, table, output_dir, options, upsert_batch)
    return table.read()
