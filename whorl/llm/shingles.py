"""Word-shingle sets of a batch of texts, computed on whole byte arrays with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
BLOCK_BYTES = 2_000_000

_random = np.random.Generator(np.random.PCG64(20260301))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.integers(1, 2**63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and the offsets of its texts; null texts are empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of consecutive texts as hashes, A-Z folded, and the offsets of each text's words."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_WHITE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(starts[at]) - 1
    place = mixed((at - begin[word]).astype(np.uint64) * _STEP) | np.uint64(1)
    sums = np.add.reduceat(_BYTE[data[at]] * place, np.searchsorted(at, begin))
    return mixed(sums), np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every text.

    A shingle is ``SIZE`` consecutive words; a text of fewer words is one shingle,
    and a text without words has none. Texts are taken in blocks of about
    ``BLOCK_BYTES``, so memory follows the longest text, not the batch.
    """
    data, bounds = string_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        block = data[bounds[row]:bounds[end]]
        words, edges = word_hashes(block, bounds[row:end + 1] - bounds[row])
        n = max(0, len(words) - SIZE + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(SIZE):
            shingles += words[k:k + n] * _PLACE[k]
        shingles = mixed(shingles)
        for r in range(end - row):
            a, b = edges[r], edges[r + 1]
            if b - a >= SIZE:
                yield row + r, np.unique(shingles[a:b - SIZE + 1])
            elif b > a:
                yield row + r, mixed(np.array([(words[a:b] * _PLACE[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield row + r, np.empty(0, np.uint64)
        row = end
