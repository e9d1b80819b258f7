"""Executor-side tokenization using the `tokenizers` library, with a cache of encoded words."""

import json
import os
import string
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from buyerflow.llm.arrays import (
    from_byte_buffers,
    byte_lookup_table,
    to_byte_buffers,
    lengths_to_offsets,
)

# Token IDs are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Per-worker cache limits: entry count (about 140 bytes each) and the longest piece worth caching.
MAX_REMEMBERED = 600_000
MAX_PIECE_BYTES = 48
# Uncached pieces are concatenated in batches of this size to amortise the library's per-text cost.
PIECES_PER_TEXT = 128

# Pre-tokenizer split pattern for BPE vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The pattern treats each digit as its own word, so a digit can separate other words.
_SEPARATOR = "0"
_BOUNDARY_PUNCTUATION = ',.;:!?")#$%&*'

_LETTER = byte_lookup_table(string.ascii_letters.encode())
_BOUNDARY = byte_lookup_table(f"{_BOUNDARY_PUNCTUATION}\n".encode())
_VISIBLE = byte_lookup_table(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes that rule out whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_STARTS_VISIBLE = _VISIBLE | byte_lookup_table(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class Encoder:
    """A caching encoder that matches `tokenizers` without truncation, padding or adding special tokens.

    Most words in a corpus are repeats. When the tokenizer's split rules are known to keep words
    independent, texts are split into pieces and only cache misses are sent to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._piecewise = _supports_piecewise_encoding(config)
        self._divider_id = self._find_divider_id(config) if self._piecewise else None
        self._remembered: dict[bytes, bytes] = {}

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        if not self._piecewise:
            return self._encode_afresh(texts.to_pylist())
        data, offsets = to_byte_buffers(texts)
        bounds = _find_piece_boundaries(data, offsets)
        pieces = from_byte_buffers(data, bounds).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed, packed_offsets = to_byte_buffers(
            self._packed_ids(unique_pieces).take(pieces.indices)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs to text, including special tokens."""
        if self._tokens is not None and ids.max(initial=0) < len(self._tokens):
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
        texts = [
            self._tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokens(self) -> pa.Array | None:
        """Tokens by ID for space-joined decoding, or None if there is a decoder or an unused ID."""
        if self._tokenizer.decoder is not None:
            return None
        tokens = list(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return None if None in tokens else pa.array(tokens, pa.string())

    def _find_divider_id(self, config: dict) -> int | None:
        """Return the token ID of `_SEPARATOR` if it is unique and context-independent, else None."""
        model = config["model"]
        is_standalone = (
            len(self._tokenizer.pre_tokenizer.pre_tokenize_str(_SEPARATOR * 2)) == 2
        )
        is_in_added_token = any(
            _SEPARATOR in token["content"] for token in config["added_tokens"]
        )
        if model.get("type") != "BPE" or not is_standalone or is_in_added_token:
            return None
        separator_id = model["vocab"].get(
            _SEPARATOR + (model.get("end_of_word_suffix") or "")
        )
        return (
            separator_id
            if self.encode_one(_SEPARATOR).tolist() == [separator_id]
            else None
        )

    def _encode_afresh(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._divider_id is None or not pieces:
            return self._encode_afresh(pieces)
        starts = range(0, len(pieces), PIECES_PER_TEXT)
        joined_texts = [
            _SEPARATOR.join([*pieces[start : start + PIECES_PER_TEXT], ""])
            for start in starts
        ]
        ids, _ = self._encode_afresh(joined_texts)
        # Remove only the inserted separators; keep occurrences of the digit within a piece.
        cumulative_counts = np.cumsum([piece.count(_SEPARATOR) + 1 for piece in pieces])
        separator_indices = np.flatnonzero(ids == self._divider_id)[
            cumulative_counts - 1
        ]
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(pieces))
        )

    def _packed_ids(self, pieces: list[bytes]) -> pa.Array:
        packed = list(map(self._remembered.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = pack_ids(
            *self._encode_pieces([pieces[index].decode() for index in cache_misses])
        )
        if len(self._remembered) + len(cache_misses) > MAX_REMEMBERED:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(len(self._remembered) // 4):
                self._remembered.popitem()
        for index, ids in zip(cache_misses, encoded.to_numpy(zero_copy_only=False)):
            packed[index] = ids
            if len(pieces[index]) <= MAX_PIECE_BYTES:
                self._remembered[pieces[index]] = ids
        return pa.array(packed, pa.large_binary())


class BroadcastTokenizer:
    """A tokenizer file read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return the current worker's encoder, which is cached across tasks."""
        return _get_worker_encoder(self._definition.value)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's token IDs into one binary value of `ID_TYPE` integers."""
    return from_byte_buffers(ids.view(np.uint8), offsets * ID_TYPE.itemsize)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find safe split points: byte offsets that no token spans and no split rule looks across."""
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split before a word's leading space, unless the word belongs to the next text.
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & _STARTS_VISIBLE[data[1:]]
    is_boundary[offsets - 1] = False
    # Split between a letter and boundary punctuation or a newline.
    is_boundary[1:-1] |= _LETTER[data[:-1]] & _BOUNDARY[data[1:]]
    # Split after a newline that has no adjacent whitespace.
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_boundary[
        newlines[_VISIBLE[data[newlines - 1]] & _STARTS_VISIBLE[data[newlines + 1]]] + 1
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether splitting at `_find_piece_boundaries` is known to preserve the encoding."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition[component]
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            safe_normalizers = []
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            safe_normalizers = [
                {"type": "NFC"},
                {"type": "Lowercase"},
                collapse_whitespace,
            ]
        case _:
            return False
    may_span_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(f"{_BOUNDARY_PUNCTUATION} \n")
        for token in definition["added_tokens"]
    )
    return all(step in safe_normalizers for step in normalizers) and not (
        may_span_boundary or definition["model"].get("dropout")
    )
