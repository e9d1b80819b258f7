"""Test that near-duplicate clusters match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from buyerflow.llm import jobs, minhash, near_duplicates, stragglers
from buyerflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    prose,
    split_words,
    read_rows,
)
from tests.measuring import measured_work


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows: list[dict], threshold_pct: int) -> list[tuple]:
    sets = {
        row["doc_id"]: shingles(row["text"])
        for row in rows
        if row["doc_id"] is not None
    }
    clusters = {i: {i} for i in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(sets[i]), min(clusters[i]), i == min(clusters[i])) for i in sets
    )


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", prose(rng.random(), 1)])
    return " ".join(words)


def make_near_duplicate_docs(size: int) -> list[dict]:
    """Generate chains of edited copies with shuffled IDs.

    Most documents are similar to a few others, but not to the original.
    """
    rng, texts = Random(0), [prose(0, 150)]
    while len(texts) < size:
        texts.append(
            apply_random_edits(rng.choice(texts), rng.choice([0, 1, 2, 2, 3, 4]), rng)
        )
    return [make_doc(i, text) for i, text in zip(rng.sample(range(size), size), texts)]


@pytest.mark.parametrize("n_words", [12, 60, 2000])
def test_minhash_estimates_jaccard_similarity_even_with_sparse_bins(n_words):
    errors = []
    for seed in range(40):
        texts = [
            prose(seed, n_words),
            f"{prose(seed, n_words)} {prose(-seed - 1, n_words // 3)}",
        ]
        first, second = minhash.compute_signatures(
            minhash.build_shingle_sets(pa.array(texts), 5), 192
        )
        assert first.all() and second.all()
        errors.append(
            np.mean(first == second) - len(shingles(texts[0])) / len(shingles(texts[1]))
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_similarity_threshold_is_inclusive(spark):
    words = prose(0, 104).split()
    rows = [
        make_doc(1, " ".join(words)),
        make_doc(2, " ".join(words[:89])),
        make_doc(3, " ".join(words[16:])),
    ]
    groups = near_duplicate_groups(make_docs_df(spark, rows), jobs.NEAR_DUPLICATE_RULES)
    assert sorted(groups.collect()) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 84, 3, True),
    ]


def test_finds_edges_between_non_hub_documents(spark):
    rows = make_near_duplicate_docs(300)
    groups = near_duplicate_groups(make_docs_df(spark, rows), jobs.NEAR_DUPLICATE_RULES)
    assert sorted(groups.collect()) == brute_force_clusters(rows, 85)


def test_splitting_large_buckets_preserves_clusters(spark, at_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "ARM_MEMBERS", 5)
    monkeypatch.setattr(stragglers, "SMALL_BUCKET_MEMBERS", 5)
    monkeypatch.setattr(stragglers, "BLOCK_MEMBERS", 16)
    rows = make_near_duplicate_docs(200)
    groups = near_duplicate_groups(make_docs_df(spark, rows), jobs.NEAR_DUPLICATE_RULES)
    assert sorted(groups.collect()) == brute_force_clusters(rows, 85)


def test_shuffle_scales_linearly_with_shared_passages_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stragglers, "BLOCK_MEMBERS", 4)

    def count_shuffled_rows(size):
        texts = [
            *(f"{prose('passage', 150)} {prose(n, 50)}" for n in range(size)),
            *(f"{prose('template', 150)} {n}" for n in range(size)),
            *[prose("copied")] * size,
        ]
        docs = make_docs_df(
            spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
        )
        with measured_work(spark, tmp_path / str(size)) as metrics:
            assert (
                near_duplicate_groups(docs, jobs.NEAR_DUPLICATE_RULES)
                .filter("kept")
                .count()
                == size + 2
            )
        return metrics.rows_shuffled

    assert count_shuffled_rows(2000) < 1.25 * 4 * count_shuffled_rows(500)


def test_edge_case_and_short_documents(spark, odd):
    short_texts = [
        "One two",
        "one\n TWO ",
        "two one",
        "one two one",
        "Été",
        "été",
        "a " * 9,
        "a " * 5,
    ]
    rows = [make_doc(100 + i, text) for i, text in enumerate(short_texts)]
    docs = odd.unionByName(make_docs_df(spark, rows), allowMissingColumns=True)
    assert sorted(near_duplicate_groups(docs).collect()) == brute_force_clusters(
        make_edge_case_docs() + rows, 80
    )


@pytest.mark.parametrize(
    ("condition", "dropped"), [("true", 7), ("NOT doc_id <=> -3", -3)]
)
def test_deduplication_keeps_one_unchanged_row_per_cluster(odd, condition, dropped):
    deduplicated = drop_near_duplicates(odd.filter(condition))
    expected = {row for row in odd.collect() if row.doc_id != dropped}
    assert deduplicated.columns == odd.columns
    assert sorted(deduplicated.collect(), key=str) == sorted(expected, key=str)


def test_empty_table(empty):
    assert_same_table(drop_near_duplicates(empty), empty)


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(read_rows(small_dir, "documents"), 85)
    assert sorted(jobs.near_duplicates(spark, small_dir).collect()) == expected
