"""Text columns as flat byte arrays: words, rolling hashes and minimisers.

The Arrow batches that Spark hands to a Python task hold all texts of a column in
one buffer. The helpers here work on that buffer with numpy, a few documents at a
time, so that no Python loop runs over words or bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
NO_ID = -(2**63)

# The six ASCII white-space bytes separate words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# A-Z to a-z, all other bytes unchanged.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_seeds = np.random.default_rng(20250101)
_BYTE_CODES = _seeds.integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least `n` of each.

    Those for up to a few blocks are kept; a longer text gets its own, freed with its hashes.
    """
    if seed in _powers and n <= len(_powers[seed][0]):
        return _powers[seed]
    size = max(n, BLOCK_BYTES + 1)
    tables = []
    for base in (_BASES[seed], pow(_BASES[seed], -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors))
    if size <= 4 * BLOCK_BYTES:
        _powers[seed] = (tables[0], tables[1])
    return tables[0], tables[1]


class RollingHash:
    """64-bit hashes of any ranges of a sequence, from one prefix sum over it."""

    def __init__(self, codes: np.ndarray, seed: int = 0):
        self.power, self.inverse = _power_tables(len(codes) + 1, seed)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.power[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of `size` consecutive items."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size : size + n] - self.sums[:n]) * self.inverse[:n])


def byte_hash(buf: np.ndarray, seed: int = 0) -> RollingHash:
    return RollingHash(_BYTE_CODES[seed][buf], seed)


def ids(column: pa.Array) -> np.ndarray:
    """An id column as int64; null ids sort before all others."""
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about `block_bytes`: first row, end row, their bytes, text offsets.

    A longer text is a block of its own. Null texts are empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        j = min(j, n)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
    # Python workers are reused; what a large batch took goes back at once.
    pa.default_memory_pool().release_unused()


def words(
    buf: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each text's first word (with a final end)."""
    inside = ~separators[buf]
    n = len(buf)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Which items start a window of `size` items within one text; `first` as from words()."""
    steps = np.zeros(first[-1] + 1, np.int32)
    counts = np.maximum(0, np.diff(first) - size + 1)
    np.add.at(steps, first[:-1][counts > 0], 1)
    np.add.at(steps, (first[:-1] + counts)[counts > 0], -1)
    return np.cumsum(steps[:-1]) > 0


def sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the leftmost smallest of each `size` consecutive values."""
    best = np.arange(len(values))
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def super_windows(
    grams: np.ndarray, valid: np.ndarray, size: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share a minimiser.

    `grams` are the hashes of all `gram` consecutive items, `valid` marks the items
    that start a window of `size`. Returns each run's first window, its number of
    windows and the position of its minimiser.
    """
    starts = np.flatnonzero(valid)
    if not len(starts):
        return starts, starts, starts
    least = sliding_argmin(grams, size - gram + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(least) != 0)
    heads = np.flatnonzero(new)
    return starts[heads], np.diff(np.append(heads, len(starts))), least[heads]


def pieces(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of `buf` as an Arrow binary column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    taken = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    data = pa.py_buffer(np.ascontiguousarray(buf[taken]))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), data]
    )
    return column.cast(pa.binary())


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `n` items lie in any of the ranges."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def as_long(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)
