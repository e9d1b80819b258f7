"""Tests for language profiles (sums of bound letter vectors) and their held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from buyerflow.llm import jobs, language_id
from buyerflow.llm.language_id import identify_languages, fit_language_model
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    SCHEMA,
    make_doc,
    make_docs_df,
    prose,
    read_rows,
    write_table,
)

SENTENCES = {
    "en": "the weather was thought to be the worst that they had seen through the whole year",
    "de": "das wetter war schlechter als sie es in der ganzen zeit jemals gesehen hatten",
    "ru": "погода была хуже чем они когда либо видели за весь этот год",
}


def packed(trigram: str) -> int:
    return sum(
        ord(letter) << 21 * position
        for position, letter in enumerate(reversed(trigram))
    )


def vector(trigram: str) -> np.ndarray:
    return language_id.trigram_vectors(np.array([packed(trigram)]), 2048)[0].astype(int)


def test_binding_multiplies_letter_vectors_and_is_order_sensitive():
    assert (vector("abc") * vector("abd") == vector("xyc") * vector("xyd")).all()
    assert all(
        abs(vector("abc") @ vector(other)) < 200
        for other in ("cba", "bac", "abd", "aaa")
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [
        "Abab, abab-É 42 ab ab ab",
        "",
        "漢字",
        prose(0, 400) + " ".join(SENTENCES.values()),
    ]
    trigram_counts = language_id.count_trigrams(pa.array(texts), np.arange(len(texts)))
    for text, profile in zip(
        texts, language_id.build_profiles(trigram_counts, len(texts), 2048, np.float32)
    ):
        letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        expected_counts = Counter(letters[i : i + 3] for i in range(len(letters) - 2))
        weighted_vectors = (
            round(n**0.5) * vector(t) for t, n in expected_counts.items() if t[1] != " "
        )
        assert (profile == sum(weighted_vectors)).all()


def test_prediction_uses_full_text(spark):
    model = fit_language_model(
        make_docs_df(
            spark, [make_doc(0, t, lang=lang) for lang, t in SENTENCES.items()]
        )
    )
    texts = [
        "They thought the year was whole",
        "sie hatten es gesehen",
        "1 " * 50_000 + "Погода",
    ]
    predictions = identify_languages(
        make_docs_df(spark, [make_doc(n, t) for n, t in enumerate(texts)]), model
    )
    assert [row.lang_pred for row in sorted(predictions.collect())] == list(SENTENCES)


def test_ties_break_alphabetically(spark):
    docs = make_docs_df(
        spark, [make_doc(1, "same text", lang="b"), make_doc(2, "same text", lang="a")]
    )
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row[1:] for row in predictions] == [("a", pytest.approx(1))] * 2


def test_classifies_edge_case_rows(odd):
    predictions = identify_languages(odd, fit_language_model(odd)).collect()
    assert len(predictions) == odd.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(0, 0), (1, 0), (2, 0), (2**62, 0)}


def test_empty_table(odd, empty):
    model = fit_language_model(empty)
    assert identify_languages(empty, model).collect() == []
    assert {row[1:] for row in identify_languages(odd, model).collect()} == {("und", 0)}


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    held_out_ids = {i for i in rows_by_id if zlib.crc32(b"%d" % i) % 3 == 1}
    predictions = jobs.language_predictions(spark, sample_dir)
    held_out_rows = predictions.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean(
            [row.lang_pred == rows_by_id[row.doc_id]["lang"] for row in held_out_rows]
        )
        > 0.98
    )

    relabelled_rows = [
        {**row, "lang": "xx"} if i in held_out_ids else row
        for i, row in rows_by_id.items()
    ]
    data_dir = write_table(
        tmp_path, "documents", pa.Table.from_pylist(relabelled_rows, SCHEMA)
    )
    assert_same_table(jobs.language_predictions(spark, data_dir), predictions)
