"""Tests that every job runs from the command line on edge-case and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buyerflow.llm.__main__ import JOBS, main
from tests.llm.corpus import SCHEMA, make_edge_case_docs, write_table

LABELS = pa.table(
    {"doc_id": [7, 4, 0, None], "quality": [1, 0, None, 1], "toxic": [1, 0, 1, None]}
)
EMBEDDINGS = pa.table(
    {"vec_id": [0, 1, 100], "embedding": [[1.0, 2.0], [0.5, 0.0], None]}
)
# Expected row counts on the edge-case tables, for jobs that don't emit one row per document.
ROWS = {"near_duplicates": 9, "nearest_vectors": 1}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_job_writes_expected_row_count(spark, tmp_path, job, filled):
    documents = pa.Table.from_pylist(make_edge_case_docs(), SCHEMA)
    for name, table in {
        "documents": documents,
        "labels": LABELS,
        "embeddings": EMBEDDINGS,
    }.items():
        for extra_col in {"text", "toxic", "quality", "held_out", "label"} - set(
            table.column_names
        ):
            table = table.append_column(extra_col, [["extra"] * len(table)])
        write_table(tmp_path, name, table if filled else table[:0])

    main([job, "--data", str(tmp_path), "--save", str(tmp_path / "result")])

    assert (
        len(pq.read_table(tmp_path / "result"))
        == ROWS.get(job, len(documents)) * filled
    )
