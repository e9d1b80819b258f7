"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every
value, level 1 the second chunk of those that need one, and so on. A bitmap per level flags the values
that continue. The number of set bits before a value, its rank, is its index in the next level. A
rank directory makes this a constant-time lookup, allowing random access to any value.

Layout, in little-endian 64-bit words:

    header: number of levels, then each level's chunk width and value count
    per level: the chunks, `64 // width` per word, least significant bits first
        for all but the last level: the continuation bitmap, in blocks of 256 bits,
        then each block's starting rank as a 32-bit integer, padded to a word boundary at the end
"""

from dataclasses import dataclass

import numpy as np

_WORD = np.dtype("<u8")
_RANK = np.dtype("<u4")
_WORDS_PER_BLOCK = 4
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK
# Storage cost of one continuation flag, including its share of the rank directory.
_BITS_PER_FLAG = 1 + 8 * _RANK.itemsize / _BITS_PER_BLOCK


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit values, using the chunk widths that minimise size."""
    widths = find_optimal_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            high_bits = values >> width
            continues = high_bits != 0
            bitmap = np.packbits(
                _pad_to_multiple(continues, _BITS_PER_BLOCK), bitorder="little"
            ).view(_WORD)
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_BLOCK).sum(axis=1)
            )
            body += [
                bitmap,
                _pad_to_multiple((np.cumsum(popcounts) - popcounts).astype(_RANK), 2),
            ]
            values = np.compress(continues, high_bits)
    return b"".join(part.tobytes() for part in [np.array(header, _WORD), *body])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise encoded size, by dynamic programming from the top bit."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        candidates = []
        for high in range(low + 1, n_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + _BITS_PER_FLAG * (
                high < n_bits
            )
            upper_size, upper_widths = best[high]
            candidates.append(
                (
                    counts_by_bit[low] * bits_per_value + upper_size,
                    [high - low, *upper_widths],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, slot = np.divmod(indices, 64 // self.width)
        return (self.chunks[word] >> (slot * self.width).astype(_WORD)) & (
            1 << self.width
        ) - 1

    def all_chunks(self) -> np.ndarray:
        shifted = (self.chunks[:, None] >> _shifts(self.width)).astype(np.uint32)
        return shifted.ravel()[: self.count] & np.uint32((1 << self.width) - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(_WORD)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index: a rank directory entry plus an in-block popcount."""
        block, bit = np.divmod(indices, _BITS_PER_BLOCK)
        bits_to_drop = np.clip(
            64 * np.arange(1, _WORDS_PER_BLOCK + 1) - bit[:, None], 0, 64
        ).astype(_WORD)
        prefix_bits = self.bitmap.reshape(-1, _WORDS_PER_BLOCK)[block] << bits_to_drop
        return self.ranks[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )


class DirectCodes:
    """A zero-copy view of encoded values. The buffer may be a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        words = np.frombuffer(buffer, _WORD)
        n_levels = int(words[0])
        header, words = np.split(words[1:], [2 * n_levels])
        self._levels = []
        for level, (width, count) in enumerate(header.reshape(-1, 2).tolist(), 1):
            n_blocks = _ceil_div(count, _BITS_PER_BLOCK) if level < n_levels else 0
            sizes = [
                _ceil_div(count, 64 // width),
                n_blocks * _WORDS_PER_BLOCK,
                _ceil_div(n_blocks, 2),
            ]
            chunks, bitmap, ranks, words = np.split(words, np.cumsum(sizes))
            self._levels.append(_Level(width, count, chunks, bitmap, ranks.view(_RANK)))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at `positions`, each with one chunk and rank lookup per level it uses."""
        indices = np.asarray(positions, np.int64)
        if np.any((indices < 0) | (indices >= len(self))):
            raise IndexError(f"positions must lie in [0, {len(self)})")
        values = np.zeros(len(indices), np.uint32)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= (level.chunks_at(indices) << shift).astype(np.uint32)
            if level is not self._levels[-1]:
                continues = level.continues_at(indices)
                pending = pending[continues]
                indices = level.rank(indices[continues])
                shift += level.width
        return values

    def to_numpy(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            flags = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            )
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(flags.view(bool))] |= high_bits << level.width
        return values


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    slots = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width)
    return slots.astype(_WORD) @ (np.uint64(1) << _shifts(width))


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=_WORD) * np.uint64(width)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
