"""Tests for importance weights (n-gram likelihood ratios) and weighted resampling."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from buyerflow.llm import importance, jobs
from tests.llm.corpus import make_doc, make_docs_df, read_rows


def ngrams(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*tokens, *pairwise(tokens)]


def test_weight_equals_target_to_raw_likelihood_ratio(spark, monkeypatch):
    n_buckets, prior = 2**20, 2
    monkeypatch.setattr(importance, "PRIOR_PER_BUCKET", prior / n_buckets)
    texts = ["The cat, the CAFÉ.", "the cat sat", "buy now!!! buy now", ""]
    docs = make_docs_df(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    log_ratios = importance.fit_log_ratios(docs.filter("doc_id < 2"), docs, n_buckets)
    target_counts, raw_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def expected_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    assert sorted(
        importance.compute_importance_weights(docs, log_ratios).collect()
    ) == [
        (
            doc_id,
            len(ngrams(text)),
            pytest.approx(sum(map(expected_log_ratio, ngrams(text)))),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_resampling_is_proportional_to_weights_and_deterministic(spark, at_scale):
    docs = make_docs_df(
        spark, [make_doc(n, "word" if n % 2 else "") for n in range(20_000)]
    )
    log_ratios = np.full(8, math.log(3))
    ranked_rows = (
        importance.resample(docs, log_ratios, k=1000).orderBy("rank").collect()
    )
    assert [row.rank for row in ranked_rows] == list(range(1, 20_001))
    assert all(a.gumbel_key >= b.gumbel_key for a, b in pairwise(ranked_rows))
    sampled_ids = [row.doc_id for row in ranked_rows if row.kept]
    assert len(sampled_ids) == 1000 and np.mean(
        [n % 2 for n in sampled_ids]
    ) == pytest.approx(3 / 4, abs=0.04)

    def resample_ids(seed):
        sample_df = importance.resample(
            docs.repartition(5), log_ratios, 1000, seed
        ).filter("kept")
        return {row.doc_id for row in sample_df.collect()}

    assert resample_ids(seed=0) == set(sampled_ids) != resample_ids(seed=1)


@pytest.mark.parametrize(("k", "n_kept"), [(0, 0), (4, 4), (99, 11)])
def test_resamples_edge_case_rows(odd, k, n_kept):
    log_ratios = importance.fit_log_ratios(odd.filter("doc_id = 7"), odd)
    ranked_rows = importance.resample(odd, log_ratios, k).collect()
    assert sorted(row.rank for row in ranked_rows) == list(range(1, 12))
    assert sum(row.kept for row in ranked_rows) == n_kept
    assert {row.log_weight for row in ranked_rows if row.doc_id in (0, 1, 2)} == {0}


def test_empty_tables(odd, empty):
    assert importance.fit_log_ratios(empty, odd) == pytest.approx(0)
    assert (
        importance.resample(empty, importance.fit_log_ratios(empty, empty), 5).collect()
        == []
    )


def test_job_keeps_high_quality_and_drops_low_quality_held_out_docs(spark, large_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")
    }
    held_out_rows = (
        jobs.importance_sample(spark, large_dir).filter("held_out").collect()
    )
    low_quality_kept, high_quality_kept = (
        [r.kept for r in held_out_rows if quality_by_id.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.97 and np.mean(low_quality_kept) < 0.15
