"""Exact substring deduplication of a corpus using prefix-partitioned suffix trees.

1. Count suffixes by prefix and pack the prefixes into groups that fit in memory (``suffix_trees``).
2. Filter suffixes before the shuffle, since most are shallow leaves. Each window of ``min_words``
   has an anchor (minimizer): its word n-gram with the lowest hash. Equal windows have equal
   anchors, so a suffix whose anchor is unique in the corpus cannot be under a deep node.
3. Shuffle the remaining suffixes to their group's subtree, whose deep nodes give duplicate windows.
4. Merge windows that are consecutive in both the document and the source into maximal repeats.

Every chunk and every intermediate relay deduplicates locally and emits one record per distinct
anchor or window, so a passage shared by a third of the corpus doesn't skew a group. The texts are
shuffled once for both joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct
from pyspark.sql.types import StructType

from epipanel.llm import arrays
from epipanel.llm.columns import named
from epipanel.llm.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    Buckets,
    Combiner,
    ShuffleInput,
)
from epipanel.llm.suffix_trees import (
    LEAF_DTYPE,
    POSITION_FIELDS,
    REPEAT_DTYPE,
    PrefixGroups,
    Subtree,
    plan_prefix_groups,
    encode_suffix_paths,
)
from epipanel.llm.texts import Words, iter_chunks, fold_windows

_ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("repeated", "u1"), *POSITION_FIELDS])
_MARK_DTYPE = np.dtype(POSITION_FIELDS)
_KEY_COLUMNS = ["id", "variant"]
_ADDED_COLUMNS = ("n_words", "n_removed", "repeats")
_REPEATS_SCHEMA = (
    "repeats array<struct<start: int, length: int, source_id: long, source_start: int>>"
)
_MAX_ID = 2**63 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    max_suffixes_per_group: int = 1_500_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document.
    Words are split on ASCII whitespace and compared without normalisation, and windows are matched
    against the original input. Removing a word also removes its trailing whitespace; all other
    bytes are preserved.

    Each row is returned with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed``
    and ``repeats``: the maximal repeats as word positions, each with an earlier occurrence. Existing
    columns with those three names are overwritten and all others are preserved. A null text stays
    null and has no words. Duplicate rows count as one document and get the same result. Different
    texts with the same id are ordered by hash, and null ids sort last. Empty input gives empty output.

    ``max_suffixes_per_group`` limits the leaves per subtree, and therefore task memory. ``fan_out``
    limits the groups a task writes to in one shuffle. Neither affects which words are removed.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    retained_columns = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        F.hash("text").alias("variant"),
        col("text").cast("string"),
        struct(*(named(name) for name in retained_columns if name != "text")).alias(
            "other"
        ),
    )
    groups = plan_prefix_groups(keyed_docs, min_words, max_suffixes_per_group)
    finder = _RepeatFinder(min_words, groups, Buckets(len(groups), fan_out))

    # Local deduplication depends on a chunk's rows, so the order must be deterministic across task retries.
    anchors = (
        keyed_docs.drop("other")
        .sortWithinPartitions(_KEY_COLUMNS)
        .mapInArrow(finder.anchors, SHUFFLE_BLOCK_SCHEMA)
    )
    shuffle = finder.buckets.deliver
    marks = shuffle(anchors, finder.repeated_anchors, combiner=finder.equal_anchors)
    marks_by_doc = shuffle(
        marks, _collect_marks_by_document, "id long, variant int, marks array<int>"
    )
    candidates = keyed_docs.join(
        marks_by_doc.hint("merge"), _KEY_COLUMNS
    ).sortWithinPartitions(_KEY_COLUMNS)
    leaves = candidates.mapInArrow(finder.leaves, SHUFFLE_BLOCK_SCHEMA)
    duplicate_windows = shuffle(leaves, finder.repeats, combiner=finder.equal_leaves)
    merge_windows = partial(_find_maximal_repeats, min_words=min_words)
    repeats = shuffle(
        duplicate_windows, merge_windows, f"id long, variant int, {_REPEATS_SCHEMA}"
    )

    result_schema = StructType.fromDDL(
        f"text binary, n_words long, n_removed long, {_REPEATS_SCHEMA}"
    )
    joined = keyed_docs.join(repeats.hint("merge"), _KEY_COLUMNS, "left")
    with_repeats = joined.withColumn("repeats", coalesce("repeats", array()))
    deduplicated = with_repeats.mapInArrow(
        _remove_repeated_spans, result_schema.add(keyed_docs.schema["other"])
    )
    columns = {name: col("other")[name] for name in retained_columns} | {
        "text": col("text").cast("string")
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items()), *_ADDED_COLUMNS
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side stages of repeat detection and their shared configuration."""

    min_words: int
    groups: PrefixGroups
    buckets: Buckets

    @property
    def anchor_words(self) -> int:
        """Anchor length: long enough to be unique in new text, short enough for many windows to share."""
        return max(1, self.min_words * 2 // 5)

    @property
    def anchor_choices(self) -> int:
        return self.min_words - self.anchor_words + 1

    @property
    def equal_anchors(self) -> Combiner:
        return Combiner(
            _ANCHOR_DTYPE,
            merge=lambda delivery: _deduplicate_anchors(
                delivery.records(_ANCHOR_DTYPE)
            ),
            buckets_of=lambda anchors: self.buckets.of(anchors["hash"]),
        )

    @property
    def equal_leaves(self) -> Combiner:
        return Combiner(
            LEAF_DTYPE,
            merge=lambda delivery: _deduplicate_leaves(delivery.records(LEAF_DTYPE)),
            buckets_of=lambda leaves: self.groups.of(leaves["path"]),
        )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            hashes = words.window_hashes(words.hashes(), self.anchor_words)
            sort_keys = (hashes << 32) | np.arange(len(words), dtype=np.uint64)
            min_keys = fold_windows(
                sort_keys, self.anchor_choices, lambda a, b, _: np.minimum(a, b)
            )
            anchor_starts = min_keys[words.window_starts(self.min_words)].astype(
                np.uint32
            )
            anchor_starts = anchor_starts[arrays.find_run_offsets(anchor_starts)[:-1]]
            positions = _places(chunk, words, anchor_starts)
            all_anchors = arrays.build_structured_array(
                _ANCHOR_DTYPE, hash=hashes[anchor_starts], **positions
            )
            anchors, marks = _deduplicate_anchors(all_anchors)
            yield self.buckets.pack(anchors, self.buckets.of(anchors["hash"]))
            yield self._to_texts(marks)

    def repeated_anchors(self, delivery: ShuffleInput) -> Iterator[pa.RecordBatch]:
        _, marks = _deduplicate_anchors(delivery.records(_ANCHOR_DTYPE))
        yield self._to_texts(
            np.concatenate([marks, delivery.records(_MARK_DTYPE, aside=True)])
        )
        yield from delivery.unopened(_MARK_DTYPE)

    def leaves(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            marks, counts = arrays.unpack_list_array(chunk["marks"])
            ends = np.repeat(words.bounds[:-1], counts) + marks.to_numpy() + 1
            is_candidate = arrays.interval_mask(
                np.maximum(ends - self.anchor_choices, 0), ends, len(words)
            )
            starts = words.window_starts(self.min_words)
            starts = starts[is_candidate[starts]]
            hashes = words.hashes()
            leaves = arrays.build_structured_array(
                LEAF_DTYPE,
                path=encode_suffix_paths(hashes, self.min_words)[starts],
                fingerprint=words.window_hashes(hashes, self.min_words)[starts],
                **_places(chunk, words, starts),
            )
            distinct, repeats = _deduplicate_leaves(leaves)
            yield self.buckets.pack(distinct, self.groups.of(distinct["path"]))
            yield self._to_texts(repeats)

    def repeats(self, delivery: ShuffleInput) -> Iterator[pa.RecordBatch]:
        _, repeats = Subtree(delivery.records(LEAF_DTYPE)).split_at_deep_nodes()
        yield self._to_texts(
            np.concatenate([repeats, delivery.records(REPEAT_DTYPE, aside=True)])
        )
        yield from delivery.unopened(REPEAT_DTYPE)

    def _to_texts(self, records: np.ndarray) -> pa.RecordBatch:
        records = _sort_by_position(records)
        doc_hashes = arrays.mix64(records["id"] ^ records["variant"])
        return self.buckets.pack(records, self.buckets.of(doc_hashes))


def _deduplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one anchor per hash, and the positions (marks) of newly detected duplicate anchors."""
    hashes = pd.Series(anchors["hash"].copy())
    is_duplicate = hashes.duplicated(keep=False).to_numpy()
    is_first = ~hashes.duplicated().to_numpy()
    new_duplicates = anchors.compress(is_duplicate & (anchors["repeated"] == 0))
    distinct = anchors.compress(is_first)
    distinct["repeated"] |= is_duplicate[is_first]
    return distinct, new_duplicates[list(_MARK_DTYPE.names)].astype(_MARK_DTYPE)


def _deduplicate_leaves(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest leaf per distinct window, and repeat records for the remaining leaves."""
    is_duplicate = pd.Series(leaves["fingerprint"]).duplicated(keep=False).to_numpy()
    earliest, repeats = Subtree(leaves.compress(is_duplicate)).split_at_deep_nodes()
    return np.concatenate([leaves.compress(~is_duplicate), earliest]), repeats


def _places(
    chunk: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    rows = words.rows[word_indices]
    return {name: chunk[name].to_numpy()[rows] for name in _KEY_COLUMNS} | {
        "start": words.places[word_indices]
    }


def _sort_by_position(records: np.ndarray) -> np.ndarray:
    return records.take(
        np.lexsort([records["start"], records["variant"], records["id"]])
    )


def _collect_by_document(
    records: np.ndarray, column_name: str, values: pa.Array
) -> list[pa.RecordBatch]:
    """Collect ``values`` (one per record) into a list per document. Records must be sorted by document."""
    offsets = arrays.find_run_offsets(records["id"], records["variant"])
    keys = {key: records[key][offsets[:-1]] for key in _KEY_COLUMNS}
    return [
        pa.record_batch(keys | {column_name: arrays.build_list_array(values, offsets)})
    ]


def _collect_marks_by_document(delivery: ShuffleInput) -> list[pa.RecordBatch]:
    marks = _sort_by_position(delivery.records(_MARK_DTYPE))
    return _collect_by_document(marks, "marks", pa.array(marks["start"]))


def _find_maximal_repeats(
    delivery: ShuffleInput, min_words: int
) -> list[pa.RecordBatch]:
    windows = _sort_by_position(delivery.records(REPEAT_DTYPE))
    indices = np.arange(len(windows))
    run_offsets = arrays.find_run_offsets(
        *(windows[name] for name in (*_KEY_COLUMNS, "source_id")),
        windows["start"] - indices,
        windows["source_start"] - indices,
    )
    first_windows = windows.take(run_offsets[:-1])
    fields = {
        "start": first_windows["start"],
        "length": (np.diff(run_offsets) + min_words - 1).astype(np.int32),
        "source_id": first_windows["source_id"].copy(),
        "source_start": first_windows["source_start"],
    }
    return _collect_by_document(
        first_windows, "repeats", pa.record_batch(fields).to_struct_array()
    )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        repeats, counts = arrays.unpack_list_array(chunk["repeats"])
        starts = (
            np.repeat(words.bounds[:-1], counts) + repeats.field("start").to_numpy()
        )
        ends = starts + repeats.field("length").to_numpy()
        removed_indices = np.flatnonzero(arrays.interval_mask(starts, ends, len(words)))
        rows = words.rows[removed_indices]
        next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
        byte_lengths = (
            np.minimum(next_starts, words.text_bounds[rows + 1])
            - words.starts[removed_indices]
        )
        data = np.delete(
            words.data,
            arrays.concat_ranges(words.starts[removed_indices], byte_lengths),
        )
        removed_offsets = np.searchsorted(removed_indices, words.bounds)
        text_offsets = (
            words.text_bounds - arrays.lengths_to_offsets(byte_lengths)[removed_offsets]
        )
        texts = pc.if_else(
            chunk["text"].is_valid(),
            arrays.build_binary_array(data, text_offsets),
            None,
        )
        yield pa.record_batch(
            [
                texts,
                words.counts,
                np.diff(removed_offsets),
                chunk["repeats"],
                chunk["other"],
            ],
            ["text", *_ADDED_COLUMNS, "other"],
        )
