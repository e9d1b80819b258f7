"""Compute shingle sets and one-permutation MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerflow.llm.arrays import (
    ASCII_SPACE,
    byte_lookup_table,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    splitmix64,
    hash_tokens,
)

_IN_WORD = ~byte_lookup_table(ASCII_SPACE)
# Odd, pseudorandom multiplier for polynomial hashing of word-hash sequences.
_SEQUENCE_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class NearDuplicateRules:
    """Settings for linking documents whose shingle Jaccard similarity is at least `min_percent`.

    A pair with similarity s shares no LSH bucket with probability `(1 - s ** band_bins) ** bands`.
    With the defaults, this false-negative rate is 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_bins: int = 6

    def are_linked(
        self, size_sums: np.ndarray, sym_diff_sizes: np.ndarray
    ) -> np.ndarray:
        """Test the Jaccard threshold given each pair's total size and symmetric difference size."""
        return (100 + self.min_percent) * sym_diff_sizes <= (
            100 - self.min_percent
        ) * size_sums


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles, as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Identical sets have identical checksums."""
        terms = (self.hashes, splitmix64(self.hashes))
        sums = [
            np.cumsum(np.append(np.uint64(0), values))[self.offsets] for values in terms
        ]
        return np.diff(np.stack(sums, axis=1), axis=0)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, offsets = hash_tokens(pc.ascii_lower(texts), _IN_WORD)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    rows = offsets_to_row_indices(lengths_to_offsets(lengths + padding))

    n_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for pos in range(width):
        window_hashes = (
            window_hashes * _SEQUENCE_BASE + word_hashes[pos : pos + n_windows]
        )
    in_same_text = rows[:n_windows] == rows[width - 1 :]
    hashes = splitmix64(window_hashes[in_same_text])
    rows = rows[:n_windows][in_same_text]

    all_rows = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, all_rows).tolist()):
        hashes[start:end].sort()
    distinct_mask = run_starts(hashes) | run_starts(rows)
    return ShingleSets(
        hashes[distinct_mask], np.searchsorted(rows[distinct_mask], all_rows)
    )


def compute_signatures(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures: the minimum in each of `n_bins` equal ranges.

    Empty bins are filled by optimal densification (Shrivastava, 2017). Each follows its own random
    probe sequence, shared across sets, and copies the first bin that contains a shingle. Two sets
    then match in a bin with probability equal to their Jaccard similarity. Empty sets get zeros.
    """
    bins = ((sets.hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    flat_indices = offsets_to_row_indices(sets.offsets) * n_bins + bins
    is_bin_min = run_starts(flat_indices)
    signatures = np.zeros((len(sets.sizes), n_bins), np.uint64)
    occupied = np.zeros(signatures.shape, bool)
    np.put(signatures, flat_indices[is_bin_min], sets.hashes[is_bin_min])
    np.put(occupied, flat_indices[is_bin_min], True)

    rows, empty_bins = np.nonzero(~occupied & (sets.sizes > 0)[:, None])
    for attempt in count():
        if not len(rows):
            return signatures
        probes = splitmix64(
            np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
        )
        source_bins = (probes % np.uint64(n_bins)).astype(np.int64)[empty_bins]
        found = occupied[rows, source_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def compute_lsh_buckets(sets: ShingleSets, bands: int, band_bins: int) -> np.ndarray:
    """Return an LSH bucket per set and band by hashing the band index and its signature bins."""
    bins = compute_signatures(sets, bands * band_bins).reshape(-1, bands, band_bins)
    buckets = np.arange(bands, dtype=np.uint64)
    for bin_index in range(band_bins):
        buckets = splitmix64(buckets) + bins[:, :, bin_index]
    return buckets.view(np.int64)
