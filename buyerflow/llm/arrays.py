"""NumPy views of Arrow string arrays, for vectorised batch processing without per-word loops.

Ragged data is a flat array with `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

ASCII_SPACE = b" \t\n\v\f\r"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with `data`. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit token hashes and per-text offsets. A token is a run of one nonzero byte class."""
    data, offsets = to_byte_buffers(texts)
    classes = byte_classes[data]
    is_boundary = np.append(run_starts(classes), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_token = classes[bounds[:-1]] != 0
    tokens = (
        from_byte_buffers(data, bounds).filter(pa.array(is_token)).dictionary_encode()
    )
    unique_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    return hashes[tokens.indices.to_numpy()], np.searchsorted(
        bounds[:-1][is_token], offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
