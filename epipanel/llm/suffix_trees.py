"""A word-level suffix tree of a corpus, partitioned into subtrees by variable-length prefixes.

This follows the vertical partitioning of ERa (Mansour et al., VLDB 2011). Each prefix is extended
until its suffix count is small enough, and adjacent prefixes are packed into groups that fit in
memory. Each group's subtree is built independently and stored as its sorted leaves plus the longest
common prefix (LCP) length of each leaf with its predecessor.

The tree is truncated at the minimum repeat length. To keep leaves small, a path encodes each word
as one letter of an eight-letter alphabet. It is followed by a 64-bit fingerprint of the original
words, which distinguishes suffixes whose encodings collide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct, when

from epipanel.llm.arrays import build_structured_array, find_run_offsets
from epipanel.llm.texts import Words, iter_chunks, fold_windows
from epipanel.session import get_shuffle_partitions

# Documents are keyed by id plus a text hash (``variant``), which disambiguates duplicate ids.
POSITION_FIELDS = [("id", "<i8"), ("variant", "<i4"), ("start", "<i4")]
LEAF_DTYPE = np.dtype([("path", "<i8"), ("fingerprint", "<u8"), *POSITION_FIELDS])
REPEAT_DTYPE = np.dtype(
    [*POSITION_FIELDS, ("source_id", "<i8"), ("source_start", "<i4")]
)

_LETTER_BITS = 3
_ALPHABET_SIZE = 2**_LETTER_BITS
_PATH_LETTERS = 20
_LETTERS_PER_SCAN = 4


def encode_suffix_paths(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Encode the first ``depth`` words (at most 20) of each suffix, with earlier letters in higher bits."""
    letters = (hashes % _ALPHABET_SIZE).astype(np.int64) << _bits_below(1)
    return fold_windows(
        letters,
        min(depth, _PATH_LETTERS),
        lambda a, b, step: a | (b >> (_LETTER_BITS * step)),
    )


@dataclass(frozen=True)
class PrefixGroups:
    """A range partitioner for paths. ``bounds`` holds the lower bound of every group but the first."""

    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def of(self, paths: np.ndarray) -> np.ndarray:
        """Return the group index of each path."""
        return np.searchsorted(self.bounds, paths, side="right")


def plan_prefix_groups(texts: DataFrame, depth: int, capacity: int) -> PrefixGroups:
    """Count suffixes of at least ``depth`` words and pack them by prefix into groups of up to ``capacity``.

    Only oversized prefixes are collected, so the plan needs just a few numbers per group. A full
    path that still exceeds the capacity represents duplicates of one passage and gets its own group.
    """
    sizes, oversized_prefixes = {}, [0]
    for prefix_length in range(0, _PATH_LETTERS, _LETTERS_PER_SCAN):
        scan_depth = prefix_length + _LETTERS_PER_SCAN
        nodes = _count_oversized_prefixes(
            texts, depth, np.array(oversized_prefixes), prefix_length, capacity
        )
        for node in sorted(nodes):
            sizes.pop((node.length, node.prefix), None)
            for letter, size in enumerate(node.children):
                sizes[node.length + 1, node.prefix * _ALPHABET_SIZE + letter] = (
                    size or 0
                )
        oversized_prefixes = [
            key[1]
            for key, size in sizes.items()
            if key[0] == scan_depth and size > capacity
        ]
        if not oversized_prefixes or scan_depth >= depth:
            break

    total_suffixes = sum(sizes.values())
    target_size = min(
        capacity, total_suffixes // get_shuffle_partitions(texts.sparkSession) + 1
    )
    sorted_prefixes = sorted(
        (prefix << _bits_below(n), size) for (n, prefix), size in sizes.items()
    )
    bounds, group_size = [], 0
    for lower_bound, size in sorted_prefixes:
        if group_size and size and group_size + size > target_size:
            bounds.append(lower_bound)
            group_size = 0
        group_size += size
    return PrefixGroups(np.array(bounds, np.int64))


def _count_oversized_prefixes(
    texts: DataFrame,
    depth: int,
    oversized_prefixes: np.ndarray,
    prefix_length: int,
    capacity: int,
) -> list[Row]:
    """Count suffixes per child of ``oversized_prefixes`` and of their oversized descendants in this scan."""
    scan_depth = prefix_length + _LETTERS_PER_SCAN

    def count_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            paths = encode_suffix_paths(words.hashes(), min(depth, scan_depth))[
                words.window_starts(depth)
            ]
            paths = paths[
                np.isin(paths >> _bits_below(prefix_length), oversized_prefixes)
            ]
            prefix_counts = np.unique(
                paths >> _bits_below(scan_depth), return_counts=True
            )
            yield pa.record_batch(list(prefix_counts), ["path", "size"])

    partial_counts = texts.select("text").mapInArrow(
        count_prefixes, "path long, size long"
    )
    ancestors = [
        struct(
            lit(n).alias("length"),
            shiftright("path", _LETTER_BITS * (scan_depth - n)).alias("prefix"),
            (
                shiftright("path", _LETTER_BITS * (scan_depth - n - 1)) % _ALPHABET_SIZE
            ).alias("letter"),
        )
        for n in range(prefix_length, scan_depth)
    ]
    child_counts = [
        F.sum(when(col("letter") == n, col("size"))) for n in range(_ALPHABET_SIZE)
    ]
    return (
        partial_counts.groupBy("path")
        .agg(F.sum("size").alias("size"))
        .select(inline(array(*ancestors)), "size")
        .groupBy("length", "prefix")
        .agg(array(*child_counts).alias("children"), F.sum("size").alias("total"))
        # Always split the top levels of the tree so that even a small corpus uses every core.
        .filter((col("total") > capacity) | (col("length") < _LETTERS_PER_SCAN))
        .collect()
    )


def _bits_below(prefix_length: int) -> int:
    return _LETTER_BITS * (_PATH_LETTERS - prefix_length)


class Subtree:
    """A suffix subtree stored as sorted leaves. Leaves under the same node are adjacent, earliest first."""

    def __init__(self, leaves: np.ndarray) -> None:
        leaves = leaves.take(
            np.lexsort([leaves[name] for name in reversed(LEAF_DTYPE.names)])
        )
        self.leaves = leaves.take(
            find_run_offsets(*(leaves[name] for name in LEAF_DTYPE.names))[:-1]
        )
        paths = self.leaves["path"]
        fingerprints = self.leaves["fingerprint"]
        place_values = _ALPHABET_SIZE ** np.arange(_PATH_LETTERS)
        letters_after_lcp = np.searchsorted(
            place_values, paths[1:] ^ paths[:-1], side="right"
        )
        is_exact_match = (letters_after_lcp == 0) & (
            fingerprints[1:] == fingerprints[:-1]
        )
        self.branch_depths = np.zeros(len(paths), np.int64)
        self.branch_depths[1:] = _PATH_LETTERS - letters_after_lcp + is_exact_match

    def split_at_deep_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the earliest leaf per distinct window, and repeat records for the remaining leaves.

        A deep node is an internal node at the maximum depth, so its leaves start with the same words.
        """
        is_repeat = self.branch_depths > _PATH_LETTERS
        earliest = self.leaves.compress(~is_repeat)
        repeats = self.leaves.compress(is_repeat)
        source_indices = (np.cumsum(~is_repeat) - 1)[is_repeat]
        return earliest, build_structured_array(
            REPEAT_DTYPE,
            **{name: repeats[name] for name, _ in POSITION_FIELDS},
            source_id=earliest["id"][source_indices],
            source_start=earliest["start"][source_indices],
        )
