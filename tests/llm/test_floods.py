"""Tests that a row duplicated across half a table causes neither task skew nor redundant work."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buyerflow.llm import jobs
from buyerflow.llm.encoder import ID_TYPE
from buyerflow.llm.importance import resample
from buyerflow.llm.labelled import sample_labelled_documents
from buyerflow.llm.mixing import mix_documents, plan_mix
from buyerflow.llm.near_duplicates import drop_near_duplicates
from buyerflow.llm.token_store import write_token_store
from buyerflow.llm.tree_bpe import encode_documents, split_into_leaves
from buyerflow.llm.vector_search import build_index
from tests.llm.corpus import make_doc, make_docs_df, prose
from tests.measuring import measured_work

NUM_DUPLICATES = 2000


def make_skewed_df(spark: SparkSession, repeated_id: int | None = 0) -> DataFrame:
    """Interleave `NUM_DUPLICATES` copies of one row with as many unique rows, across partitions."""
    is_duplicate = F.col("id") % 2 == 0
    return spark.range(0, 2 * NUM_DUPLICATES, numPartitions=16).select(
        F.when(is_duplicate, F.lit(repeated_id)).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_duplicate, "the same")
        .otherwise(F.concat(F.lit("text "), "id"))
        .alias("text"),
        F.when(is_duplicate, "b").otherwise("a").alias("source"),
    )


def test_mixing_avoids_task_skew(spark, at_scale, tmp_path):
    with measured_work(spark, tmp_path) as metrics:
        mixed_rows = mix_documents(make_skewed_df(spark), jobs.SOURCE_WEIGHTS).collect()
    plan = plan_mix(make_skewed_df(spark), jobs.SOURCE_WEIGHTS).collect()
    output_counts = Counter(row.doc_id for row in mixed_rows)
    assert output_counts == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert output_counts[0] == pytest.approx(NUM_DUPLICATES * 4 / 3, abs=1)
    assert metrics.most_rows_in_a_task < NUM_DUPLICATES


def test_resampling_avoids_task_skew(spark, at_scale, tmp_path):
    with measured_work(spark, tmp_path) as metrics:
        ranked_rows = resample(
            make_skewed_df(spark), np.zeros(8), k=NUM_DUPLICATES
        ).collect()
    assert sorted(row.rank for row in ranked_rows) == list(
        range(1, 2 * NUM_DUPLICATES + 1)
    )
    assert metrics.most_rows_in_a_task < NUM_DUPLICATES


def test_labelled_sample_respects_max_rows(spark, tmp_path):
    docs = make_skewed_df(spark).withColumn(
        "text", F.concat("text", F.spark_partition_id())
    )
    labels = spark.sql(
        "FROM VALUES (0L, 1), (1L, 0) AS labels (doc_id, toxic) SELECT *"
    )
    with measured_work(spark, tmp_path) as metrics:
        sample = sample_labelled_documents(docs, labels, "toxic", max_rows=2).collect()
    assert Counter(row.label for row in sample) == {0: 1, 1: 1}
    assert set(
        sample_labelled_documents(docs.repartition(3), labels, "toxic", 2).collect()
    ) == set(sample)
    assert metrics.most_rows_in_a_task < NUM_DUPLICATES


@pytest.mark.parametrize("repeated_id", [0, None])
def test_token_store_avoids_task_skew(spark, at_scale, tmp_path, repeated_id):
    docs = make_skewed_df(spark, repeated_id)
    tokenizer_path = jobs.tokenizer_path(jobs.BYTE_TOKENIZER)
    with measured_work(spark, tmp_path) as metrics:
        store = write_token_store(
            docs, str(tmp_path / "store"), tokenizer_path, end_id=0
        )
    stored_df = store.documents(spark).orderBy("start").select("doc_id")
    assert (
        stored_df.collect()
        == docs.select("doc_id").orderBy(F.asc_nulls_last("doc_id")).collect()
    )
    assert metrics.most_rows_in_a_task < NUM_DUPLICATES


def test_long_text_encoding_avoids_task_skew(spark, at_scale, tmp_path):
    text = prose(0, 100)
    n_copies = 200
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    docs = make_docs_df(spark, [make_doc(7, text)] * n_copies)
    with measured_work(spark, tmp_path) as metrics:
        encoded_rows = encode_documents(docs, path, leaf_chars=500).collect()
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoded_rows == [(7, len(ids), np.array(ids, ID_TYPE).tobytes())] * n_copies
    assert (
        metrics.most_rows_in_a_task < n_copies * len(split_into_leaves(text, 500)) / 3
    )


def test_vector_index_avoids_task_skew(spark, at_scale, tmp_path):
    vectors = make_skewed_df(spark).selectExpr(
        "doc_id AS vec_id", "array(double(doc_id), 1D) AS vector"
    )
    with measured_work(spark, tmp_path) as metrics:
        index = build_index(vectors, tree_size=100)
        neighbours = index.search(
            vectors.filter("vec_id < 2"), k=1, skip_own_id=True
        ).collect()
    assert sorted(neighbours) == [
        (0, 1, 1, 1),
        (1, 1, 2 * NUM_DUPLICATES - 1, 2 * NUM_DUPLICATES),
    ]
    assert metrics.most_rows_in_a_task < NUM_DUPLICATES


def test_near_dedup_avoids_row_explosion(spark, tmp_path):
    n_copies = 300
    first, second, third = (make_doc(n, f"{prose(0, 200)} ending{n}") for n in range(3))
    docs = make_docs_df(spark, [first, *[second] * n_copies, third])
    with measured_work(spark, tmp_path) as metrics:
        assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert metrics.rows_written < 2 * n_copies
