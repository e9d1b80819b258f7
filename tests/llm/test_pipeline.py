"""End-to-end tests for the corpus pipeline stages. The password used here is fake."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from buyerflow.sources.scratch import materialize
from tests.llm.corpus import SCHEMA, make_doc, prose, write_table


def test_documents_are_cleaned_deduplicated_redacted_mixed_and_encoded(spark, tmp_path):
    rows = [
        *(make_doc(n, f"{prose(n, 100)}\nsubscribe today", "a") for n in range(8)),
        make_doc(10, "too short", "b"),
        make_doc(11, f"{prose(0, 100)} and a few more words", "b"),
        make_doc(12, f"{prose(12, 99)} password=hunter2hunter2", "b"),
    ]
    data_dir = write_table(tmp_path, "documents", pa.Table.from_pylist(rows, SCHEMA))

    encoded = corpus_pipeline.run(spark, data_dir).collect()

    # Source b's only remaining document is upsampled 3x; source a supplies the other 6/9 of the mix.
    doc_counts = Counter(row.doc_id for row in encoded)
    assert doc_counts.pop(12) == 3
    assert list(doc_counts.values()) == [1] * 6 and max(doc_counts) < 8
    assert all(len(row.ids) == 4 * row.n_tokens for row in encoded)
    decoded_text = (
        "".join(row.decoded for row in encoded).replace("</w>", "").replace(" ", "")
    )
    assert decoded_text.count("[redacted]") == 3
    assert "hunter" not in decoded_text and "subscribe" not in decoded_text
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not [
        name
        for name, _ in corpus_pipeline.STAGES[:3]
        if any(checkpoint_dir.glob(f"*/{name}-*"))
    ]


@pytest.mark.parametrize("table", ["odd", "empty"])
def test_preprocessing_stages_preserve_schema(request, spark, table):
    docs = input_df = request.getfixturevalue(table)
    *preprocessing_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, ""), "stage")
        assert docs.dtypes == input_df.dtypes, name
        assert all(row.n_chars == len(row.text) for row in docs.collect()), name
    assert encode(spark, docs, "").count() == docs.count()
    assert docs.isEmpty() == input_df.isEmpty()
