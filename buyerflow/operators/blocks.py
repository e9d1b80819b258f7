"""Join updates to stored rows by physical location, so a rewrite shuffles them only once.

A block is a contiguous range of rows in one Parquet file. Its size is bounded regardless of key
skew, and it belongs to one table partition, so rows repartitioned by block can be written directly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.frames import union_by_name
from buyerflow.operators.joins import estimate_size_bytes

ROWS_PER_BLOCK = 250_000
# Average on-disk bytes per task. Sorting them needs about ten times as much memory.
STORED_BYTES_PER_TASK = 8 << 20


def with_block_id(df: DataFrame) -> DataFrame:
    """Add a `block` ID that is stable across reads. `df` must come directly from a file scan."""
    if not df.inputFiles():
        return df.withColumn("block", F.lit(0))
    metadata = df.metadataColumn("_metadata")
    block_index = F.floor(metadata["row_index"] / ROWS_PER_BLOCK)
    return df.withColumn("block", F.hash(metadata["file_name"], block_index))


def join_by_block(
    target: DataFrame, updates: DataFrame, partition_col: str, key: str
) -> DataFrame:
    """Left join file-backed `target` to `updates`, unique by `partition_col`, `block` and `key`.

    A regular join would shuffle on all join keys, then again for the write. A window over the union
    of both sides keeps each block in one task, and its sort order is the one the writer needs.
    """
    update_cols = [
        column
        for column in updates.columns
        if column not in (partition_col, "block", key)
    ]
    parallelism = target.sparkSession.sparkContext.defaultParallelism
    stored_bytes = estimate_size_bytes(target) if target.inputFiles() else 0
    key_spec = Window.partitionBy(partition_col, "block", key)
    return (
        union_by_name(
            with_block_id(target), updates.withColumn("_is_update", F.lit(True))
        )
        .repartition(
            max(parallelism, stored_bytes // STORED_BYTES_PER_TASK),
            partition_col,
            "block",
        )
        .withColumns(
            {
                column: F.first(column, ignorenulls=True).over(key_spec)
                for column in update_cols
            }
        )
        .filter("_is_update IS NULL")
        .select(*target.columns, *update_cols)
    )
