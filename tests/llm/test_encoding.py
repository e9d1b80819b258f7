"""Tests that token ids match whole-text tokenisation regardless of how the text is chunked."""

import json
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerflow.llm import encoder as encoding
from buyerflow.llm import jobs, tree_bpe
from buyerflow.llm.encoder import ID_TYPE, Encoder
from tests.llm.corpus import make_edge_case_docs, prose, read_rows

# Synthetic fragments that exercise edge cases in pre-tokenisation and normalisation.
FRAGMENTS = [
    *"a The é İ Σ ß 漢 \U0001f600 7 42 ' 's 'll , . ! ) <| |> <|endoftext|>".split(),
    *(" ", "  ", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", "\x00"),
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT BELOW}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
]
short_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
repeated_texts = st.tuples(short_texts, st.sampled_from([1, 2, 30, 90])).map(
    lambda pair: pair[0] * pair[1]
)


@pytest.fixture(scope="module", params=[jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def encoder(request) -> Encoder:
    return Encoder(Path(jobs.tokenizer_path(request.param)).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return jobs.tokenizer_path(jobs.WORD_TOKENIZER)


def assert_batch_equals_library(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encoder.encode_one(text).tolist() for text in texts]


def assert_tree_equals_library(encoder: Encoder, text: str, leaf_chars: int) -> None:
    leaves = tree_bpe.split_into_leaves(text, leaf_chars)
    encoded_leaves = [
        tree_bpe.EncodedText(leaf, encoder.encode_one(leaf)) for leaf in leaves
    ]
    merged = tree_bpe.merge_encodings(encoder, encoded_leaves)
    assert merged.text == text
    assert merged.ids.tolist() == encoder.encode_one(text).tolist()


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(short_texts, min_size=1, max_size=6))
def test_cached_encoding_matches_library(encoder, texts):
    assert_batch_equals_library(encoder, texts)


def test_encoding_matches_library_when_cache_is_full(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED", 50)
    for seed in range(5):
        assert_batch_equals_library(encoder, [prose(seed), prose(0)])


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(short_texts, max_size=4).map("0".join), min_size=1, max_size=6
    )
)
def test_encodes_text_containing_separator_digit(encoder, texts):
    assert_batch_equals_library(encoder, texts)


def test_encodes_added_token_containing_separator_digit(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    tokenizer.add_tokens(["b0"])
    assert_batch_equals_library(Encoder(tokenizer.to_str()), ["a b", "b0 10 b, c"])


def test_round_trip_batches_encoding_and_skips_library_decode(
    word_tokenizer, monkeypatch
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoder = Encoder(tokenizer.to_str())
    spy = Mock(wraps=tokenizer, decoder=None)
    monkeypatch.setattr(encoder, "_tokenizer", spy)
    text = " ".join(f"word{i}" for i in range(1000))

    ids, offsets = encoder.encode(pa.array([text]))

    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(len(call.args[0]) for call in spy.encode_batch_fast.call_args_list) < 10
    assert encoder.decode(ids, offsets).to_pylist() == [
        tokenizer.decode(ids.tolist(), False)
    ]
    spy.decode.assert_not_called()


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
@pytest.mark.parametrize(
    "unknown", [[], [2**32 - 1]], ids=["known ids", "an unknown id"]
)
def test_decoding_matches_library_for_every_id(spark, name, unknown):
    path = jobs.tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    sequences = [[], list(range(tokenizer.get_vocab_size())), [], [5, *unknown, 6]]
    rows = [(None,), *((np.array(ids, ID_TYPE).tobytes(),) for ids in sequences)]
    packed_df = spark.createDataFrame(rows, "ids binary").coalesce(1)
    texts = [
        row.decoded for row in tree_bpe.decode_documents(packed_df, path).collect()
    ]
    assert texts == [None, *(tokenizer.decode(ids, False) for ids in sequences)]


def test_unknown_pre_tokenizer_falls_back_to_whole_text():
    config = json.loads(
        Path(jobs.tokenizer_path(jobs.BYTE_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_batch_equals_library(Encoder(json.dumps(config)), ["one, two.\nthree", ""])


@settings(max_examples=100, deadline=None)
@given(
    text=st.lists(repeated_texts, max_size=5).map("".join),
    leaf_chars=st.integers(100, 600),
)
def test_merge_matches_library_for_any_leaf_boundary(encoder, text, leaf_chars):
    assert_tree_equals_library(encoder, text, leaf_chars)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        "ab" * 3000 + "a",
        "x" + " " * 4000 + "y",
        "e" + "\N{COMBINING ACUTE ACCENT}" * 3000 + "\N{COMBINING DOT BELOW}",
        "".join(Random(0).choices("acgt", k=20_000)),
        prose(0, 2000),
    ],
    ids=["one letter", "two letters", "spaces", "marks", "one long word", "prose"],
)
def test_merge_window_expands_until_encodings_match(encoder, text):
    assert_tree_equals_library(encoder, text, leaf_chars=700)


def test_merge_re_encodes_small_fraction_of_prose(encoder, monkeypatch):
    text = prose(0, 20_000)
    encode_one = encoder.encode_one
    re_encoded = []
    encoded_leaves = [
        tree_bpe.EncodedText(leaf, encode_one(leaf))
        for leaf in tree_bpe.split_into_leaves(text, 30_000)
    ]
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda chunk: re_encoded.append(chunk) or encode_one(chunk),
    )
    tree_bpe.merge_encodings(encoder, encoded_leaves)
    assert len(encoded_leaves) == 8 and sum(map(len, re_encoded)) < len(text) / 20


def encode_with_library(rows: list[dict], path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in rows
    ]
    return [
        (
            row["doc_id"],
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
            tokenizer.decode(ids, False),
        )
        for row, ids in zip(rows, encoded)
    ]


def test_edge_case_rows_match_library(odd, word_tokenizer):
    encoded_df = tree_bpe.encode_documents(odd, word_tokenizer, decoded=True)
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        encode_with_library(make_edge_case_docs(), word_tokenizer)
    )


def test_encodes_long_documents_with_duplicate_or_null_ids(odd, word_tokenizer):
    rows = [row for row in make_edge_case_docs() if row["doc_id"] in (7, None)]
    docs = odd.filter("doc_id = 7 OR doc_id IS NULL")
    encoded_df = tree_bpe.encode_documents(docs, word_tokenizer, leaf_chars=200)
    decoded_df = tree_bpe.decode_documents(encoded_df, word_tokenizer)
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        encode_with_library(rows, word_tokenizer)
    )


def test_byte_level_round_trip(odd):
    path = jobs.tokenizer_path(jobs.BYTE_TOKENIZER)
    decoded_df = tree_bpe.decode_documents(tree_bpe.encode_documents(odd, path), path)
    texts = Counter(row.decoded for row in decoded_df.collect())
    assert texts == Counter(row["text"] or "" for row in make_edge_case_docs())


def test_empty_table(empty, word_tokenizer):
    assert tree_bpe.encode_documents(empty, word_tokenizer).collect() == []


def test_job_digests_match_library(spark, sample_dir, word_tokenizer):
    expected = [
        (doc_id, n_tokens, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, n_tokens, ids, text in encode_with_library(
            read_rows(sample_dir, "documents"), word_tokenizer
        )
    ]
    assert sorted(jobs.bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
