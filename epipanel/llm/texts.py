"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)

# Target amount of text a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2 * 1024**2
MAX_CHUNK_ROWS = 2**15

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + CHUNK_BYTES // MAX_CHUNK_ROWS)[:-1]
        for start, end in pairwise(find_run_offsets(offsets // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def fold_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce the sliding window of ``width`` values starting at each position, in O(log width) passes.

    ``combine`` receives the results for two equal-width, possibly overlapping windows and the offset
    between their starts. The input is zero-padded at the end.
    """
    result = np.concatenate([values, np.zeros(width - 1, values.dtype)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        result = combine(result[:-step], result[step:], step)
        current_width += step
    return result


class Words:
    """A text column tokenised on ASCII whitespace, with words indexed consecutively across rows.

    ``starts`` and ``ends`` are byte offsets into ``data``. The words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``. ``rows`` holds each word's row index and ``places`` its position
    within that row.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = unpack_binary_array(texts)
        space_mask = is_space(self.data)
        is_boundary = np.ones(len(space_mask) + 1, bool)
        is_boundary[1:-1] = space_mask[1:] | space_mask[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
        self.ends = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.places = concat_ranges(0, self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return build_binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = np.repeat(self.ends, block_counts) - block_offsets
        blocks = (
            uint64_view[block_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(mix64(mix64(blocks) + remaining_bytes.view(np.uint64)))
        return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        indices = np.arange(len(self)) + self.rows * (width - 1)
        padded = np.zeros(len(self) + len(self.counts) * (width - 1), np.uint64)
        padded[indices] = hashes
        return fold_windows(
            padded, width, lambda a, b, _: mix64(a * _HASH_MULTIPLIER + b)
        )[indices]
