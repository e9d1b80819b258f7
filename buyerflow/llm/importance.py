"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the
log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.arrays import (
    ASCII_SPACE,
    byte_lookup_table,
    offsets_to_row_indices,
    splitmix64,
    hash_tokens,
)
from buyerflow.llm.columns import doc_id, sanitized_text
from buyerflow.llm.prefix_sums import with_exclusive_prefix_sum
from buyerflow.llm.tasks import Batches, map_texts
from buyerflow.sources.scratch import Workspace

N_BUCKETS = 1 << 14
# Average pseudocount per bucket for smoothing the target model towards the raw distribution.
PRIOR_PER_BUCKET = 1.0

# A token is a run of ASCII punctuation or a run of other non-whitespace characters.
_BYTE_CLASSES = np.select(
    [byte_lookup_table(ASCII_SPACE), byte_lookup_table(string.punctuation.encode())],
    [0, 1],
    default=2,
).astype(np.uint8)


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every lowercased unigram and bigram."""
    unigrams, offsets = hash_tokens(pc.utf8_lower(texts), _BYTE_CLASSES)
    row_indices = offsets_to_row_indices(offsets)
    is_same_row = row_indices[:-1] == row_indices[1:]
    bigrams = (splitmix64(unigrams[:-1]) + unigrams[1:])[is_same_row]
    buckets = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(n_buckets) >> 32
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), buckets.view(
        np.int64
    )


def count_ngrams(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across the full text of all documents."""

    def count_partition(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                hash_ngrams(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_texts(
        docs.select(sanitized_text()), count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Estimate the log probability ratio of `target` to `raw` for each bucket.

    The target model is smoothed towards the raw model, so an empty target gives log ratios of 0.
    """
    raw_counts = count_ngrams(raw, n_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_ngrams(target, n_buckets) + PRIOR_PER_BUCKET * n_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `doc_id`, `n_ngrams` and `log_weight` for each row, computed over its full `text`.

    A null or empty text has no n-grams and a log weight of 0. Duplicate rows and null IDs are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def score_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            row_indices, buckets = hash_ngrams(batch["text"], len(log_ratios))
            yield {
                "doc_id": batch["doc_id"],
                "n_ngrams": np.bincount(row_indices, minlength=len(batch)),
                "log_weight": np.bincount(row_indices, log_ratios[buckets], len(batch)),
            }

    texts = docs.select(doc_id(), sanitized_text())
    return map_texts(
        texts, score_partition, "doc_id long, n_ngrams long, log_weight double"
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Run Gumbel top-k sampling, adding `gumbel_key`, `rank` and `kept` to the importance weights.

    Exactly `k` rows are flagged as `kept`, or all if there are fewer; `k` may be a large fraction of
    the corpus. The noise is a hash of `doc_id` and `seed`, so results are reproducible. Ties are
    broken by ascending ID. Rows with the same ID, including null, share noise but get distinct ranks.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    gumbel_key = F.col("log_weight") - F.log(-F.log(uniform))
    with Workspace(docs.sparkSession, "importance") as workspace:
        scored = compute_importance_weights(docs, log_ratios).withColumn(
            "gumbel_key", gumbel_key
        )
        sort_order = [F.desc("gumbel_key"), F.asc_nulls_last("doc_id")]
        ranked = with_exclusive_prefix_sum(
            workspace.table(scored), F.lit(1), [], sort_order
        )
    rank = F.col("sum_before") + 1
    return ranked.select(*scored.columns, rank.alias("rank"), (rank <= k).alias("kept"))
