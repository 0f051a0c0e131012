"""The lower-case words of a batch of texts as one Arrow array, found on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whorl.llm.shingles import string_bytes

BLOCK_BYTES = 8_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
# Digits, letters and every byte of a character outside ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[ord("0"):ord("9") + 1] = _LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``BLOCK_BYTES`` of text, so that memory follows the longest text."""
    for batch in batches:
        column = batch.column(text)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < len(batch):
            done = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
            yield batch.slice(row, end - row)
            row = end


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, with A-Z lower-cased, and the bounds of each text's words; null texts have none.

    Everything but digits, letters and characters outside ASCII separates words.
    """
    data, bounds = string_bytes(texts)
    data = _FOLD[data]
    inside = _LETTER[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    letters = data[inside]
    offsets = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(np.flatnonzero(starts), bounds)
