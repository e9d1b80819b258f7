"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Skew is measured against the session's shuffle partition count, with this as the lower bound.
MIN_PARTITIONS = 256
# Number of hash buckets per partition used to count keys.
BUCKETS_PER_PARTITION = 4
# Smaller buckets are not worth splitting.
MIN_ROWS_PER_PIECE = 2_000
# A stream cannot be counted in advance, so every key gets this many salt values.
STREAM_SALT_FACTOR = 16
# Up to this on-disk size, broadcasting a table is cheaper than shuffling wide rows.
SMALL_TABLE_BYTES = 8 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    broadcast_limit: int | None = None,
    row_counts: str | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    The lookup table is broadcast if its estimated size is at most `broadcast_limit` bytes (default:
    the session's auto-broadcast threshold). Otherwise the join is salted, which requires counting
    the keys of `df` unless `row_counts` names a column of `lookup` with the row count per key.
    """
    if broadcast_limit is None:
        broadcast_limit = _get_sql_conf(df).autoBroadcastJoinThreshold()
    if estimate_size_bytes(lookup) <= broadcast_limit:
        return df.join(F.broadcast(lookup), keys, how)
    if df.isStreaming:
        return _uniform_salted_join(df, lookup, keys, how)
    return salted_join(df, lookup, keys, how, row_counts, salt)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is at most `SMALL_TABLE_BYTES`.

    Intended for joins without key skew, where larger tables can fall back to a plain shuffle join.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= SMALL_TABLE_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from its source file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


class KeySkewStats:
    """Identifies hot key hash buckets: those with more rows than one shuffle partition should hold.

    All `keys`, each a list of columns, are counted in one pass with rows weighted by `weight`. The
    result always has at most one row per key and shuffle partition, so it is safe to broadcast.
    """

    def __init__(self, df: DataFrame, *keys: list[str], weight: str = "1") -> None:
        num_partitions = max(_get_sql_conf(df).numShufflePartitions(), MIN_PARTITIONS)
        buckets_per_key = num_partitions * BUCKETS_PER_PARTITION
        self._buckets = {
            tuple(key): F.pmod(F.xxhash64(*key), buckets_per_key)
            + index * buckets_per_key
            for index, key in enumerate(keys)
        }
        total_partitions = num_partitions * len(keys)
        rows_per_split = (
            f"greatest(sum(load) OVER () / {total_partitions}, {MIN_ROWS_PER_PIECE})"
        )
        self._hot_buckets = (
            df.withColumn("_bucket", F.explode(F.array(*self._buckets.values())))
            .groupBy("_bucket")
            .agg(F.expr(f"sum({weight}) AS load"))
            .selectExpr("_bucket", f"ceil(load / {rows_per_split}) AS pieces")
            .filter("pieces > 1")
        )

    def with_pieces(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Add `pieces`, the salt factor for each row's key (1 for keys without skew)."""
        bucketed = df.withColumn("_bucket", self._buckets[tuple(key)])
        joined = bucketed.join(F.broadcast(self._hot_buckets), "_bucket", "left")
        return joined.fillna(1, "pieces").drop("_bucket")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    row_counts: str | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `df` across many tasks.

    Spark's built-in skew handling does not apply when `lookup` comes directly from an aggregation.
    Instead, rows in hot buckets are salted and only those buckets of `lookup` are replicated per
    salt value, which grows it by less than 50%. `salt` defaults to a hash of the whole row; a
    custom salt must also be deterministic across task retries.
    """
    skew_stats = (
        KeySkewStats(lookup, keys, weight=row_counts)
        if row_counts
        else KeySkewStats(df, keys)
    )
    hashed = df.withColumn("_salt", _row_hash(df) if salt is None else salt)
    return _join_on_salt(
        skew_stats.with_pieces(hashed, keys),
        skew_stats.with_pieces(lookup, keys),
        keys,
        how,
    )


def _uniform_salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salt_factor = F.lit(STREAM_SALT_FACTOR)
    hashed = df.withColumns({"_salt": F.xxhash64(*df.columns), "pieces": salt_factor})
    return _join_on_salt(hashed, lookup.withColumn("pieces", salt_factor), keys, how)


def _join_on_salt(
    hashed: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salted = hashed.withColumn("_salt", F.pmod("_salt", "pieces"))
    replicated = lookup.selectExpr("*", "explode(sequence(0, pieces - 1)) AS _salt")
    return (
        salted.drop("pieces")
        .join(replicated.drop("pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random salt, is deterministic across task retries.

    Rows read directly from files include their row index, so even exact duplicates are distributed.
    """
    try:
        return F.xxhash64(df.metadataColumn("_metadata")["row_index"], *df.columns)
    except AnalysisException:
        return F.xxhash64(*df.columns)
