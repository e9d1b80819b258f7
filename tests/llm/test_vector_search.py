"""Test that M-tree search returns exactly the same results as brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyerflow.llm import jobs
from buyerflow.llm.definitions import NEAREST_VECTORS_SQL
from buyerflow.llm.mtree import NO_SCORE, MTree
from buyerflow.llm.vector_search import build_index, quantize
from tests.comparing import assert_same_table
from tests.llm.corpus import run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    query: list[int], vectors: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    scores = {
        i: sum(a * b for a, b in zip(query, vector)) for i, vector in vectors.items()
    }
    clamped = {i: max(min(score, 2**63 - 1), 1 - 2**63) for i, score in scores.items()}
    return sorted(clamped.items(), key=lambda match: (-match[1], match[0]))[:k]


@settings(max_examples=150, deadline=None)
@given(
    size=st.integers(1, 150),
    width=st.integers(1, 4),
    spread=st.sampled_from([0, 1, 3, 1000, 10**9, 10**12]),
    page_size=st.integers(2, 9),
    seed=st.integers(0, 99),
)
def test_tree_matches_brute_force_including_ties(size, width, spread, page_size, seed):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (n, width)) for n in (size, 4)
    )
    ids = rng.permutation(size)
    tree = MTree.build(ids, vectors.astype(float), page_size)
    actual = tree.search(queries.astype(float), 5, None)
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    for query, matches, scores in zip(queries.tolist(), actual.ids, actual.scores):
        has_score = scores != NO_SCORE
        assert list(zip(matches[has_score], scores[has_score])) == brute_force_top_k(
            query, vectors_by_id, 5
        )


def test_search_prunes_most_vectors_in_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = np.floor(np.repeat(centroids, 200, axis=0) + rng.normal(0, 5, (8000, 16)))
    tree = MTree.build(np.arange(8000), vectors, page_size=16)
    n_computed = [
        tree.search(vectors[[row]], 10, None).n_computed for row in range(0, 8000, 400)
    ]
    assert np.mean(n_computed) < 8000 / 5


@pytest.mark.parametrize("k", [3, 100])
def test_edge_case_rows_across_multiple_trees_and_blocks(spark, k):
    rng = np.random.default_rng(1)
    valid_vectors = {
        **{i: rng.uniform(-1, 1, 3).tolist() for i in range(30)},
        **dict.fromkeys(range(30, 50), [0.5, 0.5, -0.25]),
        -1: [0.0, 0.0, 0.0],
        -2: [1e7, -1e30, 1.0],
        -3: [1.0],
        -4: [],
        -5: [0.1, 0.2, 0.3, 0.4],
    }
    invalid_rows = [
        (90, None),
        (91, [1.0, None]),
        (92, [math.nan]),
        (93, [-math.inf]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows],
        EMBEDDINGS_SCHEMA,
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "tree", "block", "rank", "score"], F.lit("extra")
    )
    vectors = quantize(df.withColumns(conflicting_columns), 1024)

    index = build_index(vectors, tree_size=12, page_size=3)
    actual = index.search(vectors, k, skip_own_id=True, block_size=20).collect()

    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    assert sorted(actual) == [
        (query_id, rank, *match)
        for query_id in sorted(quantized)
        for rank, match in enumerate(
            brute_force_top_k(
                quantized[query_id],
                {i: v for i, v in quantized.items() if i != query_id},
                k,
            ),
            1,
        )
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), 1024)
    assert build_index(vectors).search(vectors, 10, skip_own_id=True).collect() == []


def test_job_matches_sql_definition(spark, large_dir):
    expected = run_sql(NEAREST_VECTORS_SQL, large_dir, "embeddings")
    assert_same_table(jobs.nearest_vectors(spark, large_dir), expected)
