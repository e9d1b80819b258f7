"""Tests that source targets are proportional to weights up to a cap, and samples meet them."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from buyerflow.llm import jobs
from buyerflow.llm.mixing import mix_documents, named_weights, plan_mix
from buyerflow.llm.prefix_sums import with_exclusive_prefix_sum
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    split_words,
    read_rows,
)
from tests.measuring import measured_work


def reference_targets(rows: list[dict]) -> dict:
    """Allocate targets by weight, then cap and redistribute until no source exceeds its cap."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_valid_plan(plan: list, rows: list[dict]) -> None:
    sizes = Counter((row["doc_id"], len(split_words(row["text"]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source, target in reference_targets(rows).items():
        source_rows = by_source[source]
        size = sum(row.size for row in source_rows)
        rate = target / size if size else 0
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def skewed_rows() -> list[dict]:
    rng = Random(0)
    names = ["big", "Z", "a", "é", "\U0001f600", None]
    sources = rng.choices(names, [60, 1, 20, 3, 9, 6], k=600)
    return [
        make_doc(n, "w " * rng.choice([1, 5, 5, 5, 40]), s)
        for n, s in enumerate(sources)
    ]


def test_prefix_sum_spans_range_partitions(spark, at_scale):
    df = spark.range(500).withColumn(
        "group", F.nullif(F.least("id", F.lit(2)), F.lit(2))
    )
    actual = (
        with_exclusive_prefix_sum(df, F.col("id"), ["group"], [F.col("id")])
        .orderBy("id")
        .collect()
    )
    assert [row.sum_before for row in actual] == [
        0,
        0,
        *accumulate(range(2, 499), initial=0),
    ]


def test_redistributes_excess_from_capped_sources(spark):
    rows = [
        make_doc(0, "w " * 88, "a"),
        make_doc(1, "w " * 10, "b"),
        make_doc(2, "w w", "c"),
    ]
    plan = sorted(plan_mix(make_docs_df(spark, rows), jobs.SOURCE_WEIGHTS).collect())
    assert [row.target for row in plan] == [64, 30, 6]
    assert [row.copies for row in plan[1:]] == [3, 3]


def test_plan_is_independent_of_row_order_and_partitioning(spark, spark_conf):
    rows = skewed_rows()
    plan = plan_mix(make_docs_df(spark, rows), jobs.SOURCE_WEIGHTS).collect()
    assert_valid_plan(plan, rows)
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    reordered_plan = plan_mix(
        make_docs_df(spark, rows[::-1], partitions=1), jobs.SOURCE_WEIGHTS
    ).collect()
    reseeded_plan = plan_mix(
        make_docs_df(spark, rows), jobs.SOURCE_WEIGHTS, seed=1
    ).collect()
    assert sorted(reordered_plan) == sorted(plan) != sorted(reseeded_plan)


def test_plan_avoids_task_skew_with_many_sources(spark, at_scale, tmp_path):
    rows = [make_doc(n, "w " * (2 ** (n % 10) - 1), f"host-{n}") for n in range(2000)]
    with measured_work(spark, tmp_path) as metrics:
        plan = plan_mix(make_docs_df(spark, rows), jobs.SOURCE_WEIGHTS).collect()
    assert_valid_plan(plan, rows)
    assert metrics.most_rows_in_a_task < 0.6 * len(rows)


def test_unhashable_columns_pass_through(odd, at_scale):
    docs = odd.withColumns({"tags": F.expr("map('a', 1)"), "pieces": F.lit("extra")})
    mixed_rows = mix_documents(docs, named_weights({"web": 1})).collect()
    assert mixed_rows and all(
        (row.tags, row.pieces) == ({"a": 1}, "extra") for row in mixed_rows
    )


def test_excludes_sources_without_weights(spark):
    mixed_df = mix_documents(
        make_docs_df(spark, skewed_rows()), named_weights({"a": 0.5, None: 0.5})
    )
    counts = Counter(row["source"] for row in skewed_rows())
    assert Counter(row.source for row in mixed_df.collect()) == {
        s: 3 * counts[s] for s in ("a", None)
    }


def test_edge_case_output_matches_plan(odd):
    plan = plan_mix(odd, jobs.SOURCE_WEIGHTS).collect()
    assert_valid_plan(plan, make_edge_case_docs())
    mixed_df = mix_documents(odd, jobs.SOURCE_WEIGHTS)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == odd.columns and set(mixed_rows) <= set(odd.collect())
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == expected_counts


def test_empty_table(empty):
    assert plan_mix(empty, jobs.SOURCE_WEIGHTS).collect() == []
    assert_same_table(mix_documents(empty, jobs.SOURCE_WEIGHTS), empty)


def test_job_produces_valid_plan(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).collect()
    assert_valid_plan(plan, read_rows(sample_dir, "documents"))
