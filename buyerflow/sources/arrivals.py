"""Match and deduplicate incoming batches against stored data without shuffling the stored side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.operators.joins import lookup_join
from buyerflow.sources.scratch import Workspace
from buyerflow.sources.versioned_table import VersionedTable

# Broadcast threshold for a batch's keys, by stored size. Larger batches use a salted shuffle join.
BATCH_KEY_BYTES = 32 * 1024 * 1024


def filter_by_batch_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    join_keys: list[str],
    workspace: Workspace,
) -> DataFrame:
    """Return the rows of `stored_df` whose join keys appear in `batch_df`."""
    batch_keys = workspace.table(batch_df.select(*join_keys).distinct())
    return lookup_join(stored_df, batch_keys, join_keys, "semi", BATCH_KEY_BYTES)


def get_new_rows(
    table: VersionedTable, batch_df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Return the distinct rows of `batch_df` not already in `table`, using null-safe equality.

    The table must be partitioned by `report_month`. Duplicates share their month and their non-null
    `key`, so only stored rows matching on both are compared. Grouping instead of joining lets
    partial aggregation collapse heavily duplicated rows before the shuffle.
    """
    if not table.has_files():
        return batch_df.distinct()
    stored_df = table.read(table.partitions_of(batch_df))
    candidates = filter_by_batch_keys(
        stored_df, batch_df, [key, "report_month"], workspace
    )
    return (
        candidates.withColumn("seen", F.lit(True))
        .unionByName(batch_df.withColumn("seen", F.lit(False)))
        .groupBy(*batch_df.columns)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )
