"""Running totals over groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.llm.columns import input_partition_id
from buyerflow.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, value: Column, group_keys: list[str], order_by: list[Column]
) -> DataFrame:
    """Add `sum_before`: the sum of `value` over the preceding rows of the same group.

    A plain window would sort each whole group in a single task. Instead, rows are range-partitioned
    evenly and summed within each partition, and only the partition totals are combined per group.
    The partitions are materialized because Spark resamples range boundaries on every execution.
    `df` is scanned twice, so it should be narrow and cheap to compute. Tied rows are ordered
    arbitrarily and may span partitions.
    """
    range_key = F.struct(*group_keys, F.spark_partition_id().alias("number"))
    order_by = [*order_by, F.col("_tie")]
    partitioned = df.withColumn("_tie", input_partition_id()).repartitionByRange(
        *group_keys, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", range_key), "ranges")

    def sum_preceding(
        column: Column, keys: list[str], ordering: list[Column]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*ordering)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

    offset = sum_preceding(
        F.col("total"),
        [f"_range.{key}" for key in group_keys],
        [F.col("_range.number")],
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("total"))
    return (
        partitioned.join(totals.select("_range", offset.alias("_offset")), "_range")
        .withColumn(
            "sum_before", F.col("_offset") + sum_preceding(value, ["_range"], order_by)
        )
        .drop("_tie", "_range", "_offset")
    )
