"""Resample corpus sources to target weights using systematic sampling.

Every document in a source has the same expected copy count: the source's target divided by its
size. Documents get consecutive intervals of that length, starting at a random offset per source,
and are emitted once per integer in their interval. This rounds each expected count up or down.
Documents are sorted by size so that adjacent rounding errors cancel: a source's sampled word count
differs from its target by less than the length of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.columns import (
    input_partition_id,
    row_key,
    sanitized_text,
    word_count,
)
from buyerflow.llm.prefix_sums import with_exclusive_prefix_sum
from buyerflow.operators.joins import lookup_join
from buyerflow.sources.scratch import Workspace, materialize

MAX_REPEATS = 3
# Decimal sums are exact, so the sample is independent of partitioning.
_COPIES_TYPE = "decimal(18, 12)"
_WEIGHT_TYPE = "decimal(30, 15)"

# Adds a `weight` column to a DataFrame with one row per distinct `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_exclusive_prefix_sum(
            sources, F.lit(1), [], [F.asc_nulls_last("source")]
        )
        weight_index = (F.col("sum_before") % len(weights)).cast("int")
        return indexed.withColumn("weight", F.lit(list(weights))[weight_index]).drop(
            "sum_before"
        )

    return assign_weights


def plan_mix(
    docs: DataFrame, weights: Weights, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per row.

    Sizes are word counts. The total corpus size is allocated to sources by weight. Each target is
    capped at `max_repeats` times its source's size, and the excess is redistributed by weight.
    `taken` is `copies` times `size`. The plan is deterministic for a given input and `seed`.

    Null text has size 0, a null source is treated as its own source, and a source with no words
    gets no copies. Duplicate rows and null ids are treated like any other row, and ties in size are
    broken by hash. Other columns are ignored, and empty input returns no rows.
    """
    plan = _sample(docs, weights, max_repeats, seed)
    return plan.selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.source",
    )


def mix_documents(
    docs: DataFrame, weights: Weights, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count, preserving all columns.

    Planned copies are split evenly among rows with the same id, source and text.
    """
    plan = _sample(docs, weights, max_repeats, seed)
    agg_exprs = (F.count("*").alias("n_rows"), F.sum("copies").alias("copies"))
    copy_counts = materialize(plan.groupBy("row_key").agg(*agg_exprs), "mix-plan")
    rows = docs.select(row_key("source", "text"), F.struct("*").alias("row"))
    rows = lookup_join(
        rows,
        copy_counts,
        ["row_key"],
        "inner",
        row_counts="n_rows",
        salt=input_partition_id(),
    )
    if not copy_counts.filter("n_rows > 1").isEmpty():
        duplicates = with_exclusive_prefix_sum(
            rows.filter("n_rows > 1"), F.lit(1), ["row_key"], []
        )
        allocated = duplicates.withColumn(
            "copies", F.expr("(copies + sum_before) div n_rows")
        )
        rows = rows.filter("n_rows = 1").unionByName(allocated.drop("sum_before"))
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return rows.filter("copies > 0").select("row", copy_index).select("row.*")


def compute_source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add `target` to a materialized DataFrame with one `source_size` and `weight` per source.

    Each iteration redistributes the remaining word budget among uncapped sources, until no more
    reach their cap. An iteration is one aggregation, so this scales to a source per crawled host.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight").cast(_WEIGHT_TYPE)
    words_per_weight = 0.0
    while True:
        allocation = weight * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum(F.col("source_size") - F.when(allocation >= cap, cap).otherwise(0)),
            F.sum(F.when(allocation < cap, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / float(remaining_weight) <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, allocation))
        words_per_weight = remaining_words / float(remaining_weight)


def _sample(
    docs: DataFrame, weights: Weights, max_repeats: int, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    size = word_count(sanitized_text()).alias("size")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    with Workspace(docs.sparkSession, "mix") as workspace:
        doc_sizes = workspace.table(
            docs.select(row_key("source", "text"), source_key, size)
        )
        sources = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = workspace.table(weights(workspace.table(sources)))
        targets = compute_source_targets(sources, max_repeats)
        targets = targets.select(
            source_key, "source_size", "target", expected.alias("expected")
        )
        intervals = with_exclusive_prefix_sum(
            lookup_join(doc_sizes, workspace.table(targets), ["origin"]),
            F.col("expected"),
            ["origin"],
            [F.col("size"), F.xxhash64("row_key", F.lit(seed))],
        )
    offset = (F.pmod(F.xxhash64("origin", F.lit(seed)), 10**9) / 10**9).cast(
        _COPIES_TYPE
    )
    start = offset + F.col("sum_before").cast("decimal(30, 12)")
    n_copies = F.floor(start + F.col("expected")) - F.floor(start)
    return intervals.withColumn("copies", n_copies.cast("long"))
