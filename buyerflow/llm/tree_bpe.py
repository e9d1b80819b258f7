"""BPE encoding and decoding, with long texts encoded in parallel across tasks.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are
encoded in parallel. Tokens near a split can be wrong, so adjacent chunks are merged bottom-up: a
window around each boundary is re-encoded, and doubled until it shares an identical run of tokens
with each side. A BPE encoding is determined by its adjacent pairs, so sequences that share such a
run can be spliced there, and the result equals the encoding of the whole text.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.arrays import to_byte_buffers, lengths_to_offsets
from buyerflow.llm.columns import doc_id, input_partition_id, sanitized_text
from buyerflow.llm.encoder import ID_TYPE, Encoder, BroadcastTokenizer, pack_ids
from buyerflow.llm.tasks import Batches, make_batch_udf, map_texts

LEAF_CHARS = 32_768
FIRST_WINDOW_CHARS = 128
# Longer than the span of any pre-tokenization rule or special token.
MIN_MATCHING_TOKENS = 24


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode each full `text`, returning `doc_id`, `n_tokens` and `ids` packed as `ID_TYPE`.

    The ids match the tokenizer file's output without added special tokens, truncation or padding.
    If `decoded` is set, the same pass also decodes them into a `decoded` column.

    Returns one row per input row, including duplicates and null ids. A null text is treated as
    empty and has no tokens. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(doc_id(), sanitized_text())
    is_long = F.octet_length("text") > leaf_chars
    schema = "doc_id long, ids binary" + (", decoded string" if decoded else "")

    def encode_short_texts(batches: Batches) -> Iterator[dict]:
        encoder = tokenizer.encoder()
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            result = {"doc_id": batch["doc_id"], "ids": pack_ids(ids, offsets)}
            if decoded:
                result["decoded"] = encoder.decode(ids, offsets)
            yield result

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        encoder = tokenizer.encoder()
        sorted_leaves = leaves.sort_by("place").to_pylist()
        chunks = [
            EncodedText(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
            for leaf in sorted_leaves
        ]
        ids = merge_encodings(encoder, chunks).ids
        result = {"doc_id": leaves["doc_id"][:1], "ids": [ids.tobytes()]}
        if decoded:
            result["decoded"] = encoder.decode(ids, lengths_to_offsets([len(ids)]))
        return pa.table(result)

    short_docs = map_texts(texts.filter(~is_long), encode_short_texts, schema)
    leaves = _encode_leaves(texts.filter(is_long), tokenizer, leaf_chars)
    long_docs = leaves.groupBy("doc_id", "tree").applyInArrow(merge_leaves, schema)
    return short_docs.unionByName(long_docs).selectExpr(
        "doc_id",
        f"octet_length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        *short_docs.columns[1:],
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `decoded` with the text of `ids`, keeping special tokens and nulls."""
    tokenizer = BroadcastTokenizer(encoded.sparkSession, tokenizer_path)

    def decode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(packed_ids.fill_null(b""))
        if np.any(offsets % ID_TYPE.itemsize):
            raise ValueError(f"packed ids must take {ID_TYPE.itemsize} bytes each")
        texts = tokenizer.encoder().decode(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )
        return pc.if_else(packed_ids.is_valid(), texts, None)

    decode_udf = make_batch_udf(encoded.sparkSession, decode, "string")
    return encoded.withColumn("decoded", decode_udf(F.col("ids")))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Bisect a text recursively. Combining marks stay together, as normalization reorders them."""
    if len(text) <= leaf_chars:
        return [text]
    for middle in range(len(text) // 2, len(text)):
        if not unicodedata.category(text[middle]).startswith("M"):
            return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
                text[middle:], leaf_chars
            )
    return [text]


def merge_encodings(encoder: Encoder, chunks: list[EncodedText]) -> EncodedText:
    """Merge the encodings of consecutive chunks into the encoding of the whole text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_encodings(encoder, chunks[:middle])
    right = merge_encodings(encoder, chunks[middle:])
    window_chars = FIRST_WINDOW_CHARS
    while (ids := _splice(encoder, left, right, window_chars)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _splice(
    encoder: Encoder, left: EncodedText, right: EncodedText, window_chars: int
) -> np.ndarray | None:
    """Splice two encodings by re-encoding `window_chars` on each side; None if that is too few."""
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    window_ids = encoder.encode_one(tail + head)
    left_align = _find_alignment(
        left.ids, encoder.encode_one(tail), window_ids, len(tail) == len(left.text)
    )
    right_align = _find_alignment(
        right.ids[::-1],
        encoder.encode_one(head)[::-1],
        window_ids[::-1],
        len(head) == len(right.text),
    )
    if (
        left_align is None
        or right_align is None
        or left_align.skipped + right_align.skipped > len(window_ids)
    ):
        return None
    boundary_ids = window_ids[
        left_align.skipped : len(window_ids) - right_align.skipped
    ]
    return np.concatenate(
        [
            left.ids[: left_align.kept],
            boundary_ids,
            right.ids[len(right.ids) - right_align.kept :],
        ]
    )


class _Alignment(NamedTuple):
    kept: int
    skipped: int


def _find_alignment(
    chunk: np.ndarray, overlap: np.ndarray, window: np.ndarray, covers_chunk: bool
) -> _Alignment | None:
    """Return how many `chunk` tokens to keep and `window` tokens to skip, or None on a mismatch.

    All three arrays are ordered towards the boundary. `overlap` encodes only the text shared by the
    chunk and the window. It ends with the chunk and starts with the window, which aligns the two.
    """
    if covers_chunk:
        return _Alignment(0, 0)
    n_unchanged = _common_prefix_length(overlap, window)
    n_changed = len(overlap) - n_unchanged
    if (
        _common_prefix_length(chunk[::-1], overlap[::-1])
        < n_changed + MIN_MATCHING_TOKENS
    ):
        return None
    return _Alignment(len(chunk) - n_changed, n_unchanged)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _encode_leaves(
    texts: DataFrame, tokenizer: BroadcastTokenizer, leaf_chars: int
) -> DataFrame:
    """Return one row per encoded leaf, at index `place` in the input row (`doc_id`, `tree`).

    Duplicate rows are numbered within their input partition, so each gets its own tree id, and the
    ids are deterministic even if a retried task reads the rows in a different order.
    """
    schema = "doc_id long, tree string, place int, text string"

    def split(batches: Batches) -> Iterator[dict]:
        occurrences = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                key = row["doc_id"], row["origin"]
                occurrences[key] += 1
                leaves = split_into_leaves(row["text"], leaf_chars)
                yield {
                    "doc_id": [row["doc_id"]] * len(leaves),
                    "tree": [f"{row['origin']}-{occurrences[key]}"] * len(leaves),
                    "place": range(len(leaves)),
                    "text": leaves,
                }

    def encode(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            ids = pack_ids(*tokenizer.encoder().encode(batch["text"]))
            yield dict(zip(batch.column_names, batch.columns), ids=ids)

    origin = F.concat_ws("-", F.sha2("text", 256), input_partition_id())
    leaves = map_texts(texts.withColumn("origin", origin), split, schema)
    return map_texts(
        leaves.repartition("doc_id", "tree", "place"), encode, f"{schema}, ids binary"
    )
