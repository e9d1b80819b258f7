"""Tests for directly addressable codes (DACs) and the token store built on them."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerflow.llm import direct_codes, jobs
from buyerflow.llm.encoder import ID_TYPE
from buyerflow.llm.token_store import Segment, write_token_store
from tests.llm.corpus import make_edge_case_docs, read_rows


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return jobs.tokenizer_path(jobs.BYTE_TOKENIZER)


def expected_documents(
    rows: list[dict], tokenizer_path: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    documents = []
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            end_id,
        ]
        documents.append(
            (row["doc_id"], offset, len(ids), np.array(ids, ID_TYPE).tobytes())
        )
        offset += len(ids)
    return documents


@settings(deadline=None)
@given(size=st.integers(0, 3000), bits=st.integers(0, 32), seed=st.integers(0, 99))
def test_codes_round_trip_and_support_random_access(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2 ** rng.integers(0, bits + 1, size)).astype(np.uint32)
    codes = direct_codes.DirectCodes(direct_codes.encode(values))
    positions = rng.permutation(size)
    assert codes.to_numpy().tolist() == values.tolist()
    assert codes.take(positions).tolist() == values[positions].tolist()


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9900 + [2**32 - 1] * 100, np.uint32)
    assert direct_codes.find_optimal_widths(values)[0] == 2
    assert len(direct_codes.encode(values)) * 8 < 3.6 * len(values)


@pytest.mark.parametrize("position", [-1, 3])
def test_out_of_range_position_raises(position):
    codes = direct_codes.DirectCodes(direct_codes.encode(np.arange(3, dtype=np.uint32)))
    with pytest.raises(IndexError):
        codes.take([position])


def test_segment_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="not a segment"):
        Segment(memoryview(bytes(64)))


def test_edge_case_rows_support_sequential_and_random_access(
    spark, odd, tmp_path, tokenizer
):
    store = write_token_store(odd, str(tmp_path / "a store"), tokenizer, end_id=50256)
    expected = expected_documents(make_edge_case_docs(), tokenizer, 50256)
    assert store.documents(spark).orderBy("start").collect() == expected

    corpus = np.frombuffer(b"".join(ids for *_, ids in expected), ID_TYPE)
    valid_positions = [*range(0, len(corpus), 997), len(corpus) - 1]
    positions = spark.createDataFrame(
        zip([*valid_positions, -1, len(corpus), None]), "position long"
    )
    assert sorted(store.tokens_at(positions).collect()) == [
        (p, corpus[p]) for p in valid_positions
    ]


def test_store_ignores_orphaned_shards_and_rejects_overwrite(
    spark, odd, tmp_path, tokenizer
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/000000-lost.dac").write_bytes(b"half a shard")
    store = write_token_store(odd, str(tmp_path), tokenizer, end_id=0)
    with pytest.raises(FileExistsError):
        write_token_store(odd.limit(1), str(tmp_path), tokenizer, end_id=0)
    assert store.documents(spark).count() == len(make_edge_case_docs())


def test_empty_table(spark, empty, tmp_path, tokenizer):
    assert (
        write_token_store(empty, str(tmp_path), tokenizer, 0).documents(spark).collect()
        == []
    )


def test_job_with_multiple_shards(spark, spark_conf, sample_dir, tmp_path, tokenizer):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    actual = jobs.token_store(spark, sample_dir, str(tmp_path)).collect()
    expected = expected_documents(
        read_rows(sample_dir, "documents"), tokenizer, jobs.END_ID
    )
    assert sorted(actual) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    ]
    shards = list(tmp_path.glob("shards/*.dac"))
    assert len(shards) > 1
    assert sum(shard.stat().st_size for shard in shards) < 2 * sum(
        row.n_tokens for row in actual
    )
