"""Exact ranks and quantiles of large groups, without sorting any group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket spans about 0.1% of the magnitude of its values, regardless of the overall range.
BUCKETS_PER_LOG_UNIT = 1024


def compute_value_ranks(
    df: DataFrame, value_column: str, *group_keys: str
) -> DataFrame:
    """Return one row of rank statistics per group and distinct numeric value.

    `ties` counts rows with that value, `below` counts rows with a smaller one, and `population` is
    the group size. Equal values are aggregated before the shuffle, then sorted in parallel within
    narrow logarithmic buckets; only bucket sizes are summed sequentially. Inputs must be non-null.
    """
    bucket = F.expr(
        f"floor(signum({value_column}) * log1p(abs({value_column})) * {BUCKETS_PER_LOG_UNIT})"
    )
    value_counts = (
        df.groupBy(*group_keys, value_column)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy(*group_keys)
    bucket_offsets = (
        value_counts.groupBy(*group_keys, "band")
        .agg(F.sum("ties").alias("size"))
        .withColumns(
            {
                "before_band": F.sum("size").over(group_window.orderBy("band"))
                - F.col("size"),
                "population": F.sum("size").over(group_window),
            }
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*group_keys, "band").orderBy(value_column)
    )
    return (
        value_counts.withColumn("through_value", running_count)
        .join(bucket_offsets, [*group_keys, "band"])
        .withColumn("below", F.expr("before_band + through_value - ties"))
        .select(*group_keys, value_column, "ties", "below", "population")
    )


def nearest_rank_percentile(
    value_column: str, percentile: int, predicate: str = "true"
) -> Column:
    """Return a nearest-rank percentile (0-100) aggregate over the output of `compute_value_ranks`."""
    rank_predicate = f"(below + ties) * 100 >= population * {percentile}"
    return F.expr(
        f"min({value_column}) FILTER (WHERE {rank_predicate} AND {predicate})"
    )
