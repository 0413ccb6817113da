"""Cached tokenization that encodes each distinct word once.

Words repeat often, so the tokenizing operators split a chunk into pieces with vectorized
operations, encode only the pieces missing from the worker's cache, and gather the results by index.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from epipanel.llm import arrays
from epipanel.llm.texts import is_space

Tool = TypeVar("Tool")

_MAX_CACHED_PIECE_BYTES = 32


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_broadcast_loader(
    spark: SparkSession, path: str, load: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Broadcast a vocabulary file, and return a function that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_tokenizer() -> Tool:
        state = broadcast.value
        if "tool" not in state:
            # A reused worker may still hold an earlier job's tokenizer, kept alive by a
            # reference cycle with its cache.
            gc.collect()
            state["tool"] = load(state["content"])
        return state["tool"]

    return get_tokenizer


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which pre-tokenization always splits.

    Splits occur before ASCII whitespace that follows a non-whitespace character, and before a full
    stop or comma that follows a Latin-1 letter. An extra entry marks the end of the data.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    space_mask = is_space(padded)
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    after_space = (
        space_mask[2:-1] | (padded[1:-2] == 0xC2) | (padded[:-3] - np.uint8(0xE1) <= 2)
    )
    # Accented Latin-1 letters start with C3. The only other characters that do are the
    # multiplication sign (C3 97) and the division sign (C3 B7).
    prev_lower = padded[2:-1] | 0x20
    after_letter = (prev_lower - np.uint8(ord("a")) < 26) | (
        (padded[1:-2] == 0xC3) & (prev_lower != 0xB7)
    )
    punctuation_mask = (data == ord(".")) | (data == ord(","))
    return np.append(
        (space_mask[3:] & ~after_space) | (punctuation_mask & after_letter), True
    )


class PieceCache:
    """Cache of the packed numeric values that ``encode_pieces`` returns for each piece of text.

    It holds up to ``capacity`` short pieces, at about 150 bytes each.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        dtype: type = np.int32,
        capacity: int = 340_000,
    ) -> None:
        self._capacity = capacity
        self._work_out = encode_pieces
        self._number_type = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}

    def numbers(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all pieces, and the offsets of each piece's values."""
        encoded = pieces.dictionary_encode()
        data, offsets = arrays.unpack_binary_array(self._looked_up(encoded.dictionary))
        offsets = offsets // self._number_type.itemsize
        codes = encoded.indices.to_numpy()
        lengths = np.diff(offsets).take(codes)
        indices = arrays.concat_ranges(offsets.take(codes), lengths)
        return data.view(self._number_type).take(indices), arrays.lengths_to_offsets(
            lengths
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts with ``find_safe_split_points`` and return each text's encoded values."""
        data, text_offsets = arrays.unpack_binary_array(texts)
        split_mask = find_safe_split_points(data)
        split_mask[text_offsets] = True
        split_points = np.flatnonzero(split_mask)
        values, offsets = self.numbers(arrays.build_binary_array(data, split_points))
        return arrays.build_list_array(
            values, offsets[np.searchsorted(split_points, text_offsets)]
        )

    def _looked_up(self, distinct_pieces: pa.BinaryArray) -> pa.BinaryArray:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, pieces))
        misses = [index for index, result in enumerate(results) if result is None]
        misses.sort(key=pieces.__getitem__)
        if len(self._known) + len(misses) > self._capacity:
            # Evict the newest entries, since the earliest pieces tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._capacity * 2 // 3))
        computed = self._work_out([pieces[index] for index in misses])
        for index, result in zip(misses, computed, strict=True):
            results[index] = result
            if len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                self._known[pieces[index]] = result
        return pa.array(results, pa.large_binary())
