"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes (Berglund and van der Merwe, 2023). Of all tokens that end a prefix, exactly
one can therefore follow the last token of the preceding bytes. Backtracking through a table of
these last tokens recovers the encoding of any prefix. The table stays valid when bytes are
appended, and an edit only invalidates entries from the edit position onwards.

Vocabularies are rank files: a base64 token and its rank on each line. There are no special tokens.
Every operator returns one row per input row, even with null or duplicate ids, ignores other
columns, and returns an empty result for empty input. No shuffle is required.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from epipanel.llm import arrays
from epipanel.llm.columns import select_id_and_text
from epipanel.llm.pieces import (
    PieceCache,
    make_broadcast_loader,
    find_safe_split_points,
)
from epipanel.llm.texts import iter_chunks

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_START = -1
_PAIR_CACHE_SIZE = 2**17
_DECODE_BATCH_ROWS = 256


def encode_texts(
    docs_df: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, treating null text as empty.

    ``with_decoded`` also decodes the ids to bytes in the same pass, for round-trip validation.
    """

    def encode_batch(codec: Codec, batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in iter_chunks([batch]):
            ids = codec.encode(chunk["text"])
            extra_cols = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield {"doc_id": chunk["doc_id"], "ids": ids, **extra_cols}

    columns_ddl = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return _map_with_codec(
        select_id_and_text(docs_df), ranks_path, encode_batch, columns_ddl
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """

    def decode_batch(codec: Codec, batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            chunk = batch.slice(start, _DECODE_BATCH_ROWS)
            yield {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["ids"])}

    input_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return _map_with_codec(input_df, ranks_path, decode_batch, "decoded binary")


def apply_edits(edits_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` of edited texts, re-encoding only words around the edit.

    Each row has the original ``ids`` and a ``replacement`` for the byte range ``[start, end)``.
    A null ``start`` appends, a null ``end`` inserts, and a null replacement deletes. Offsets are
    clamped to the text bounds, and null ``ids`` are treated as empty text.
    """

    def edit_batch(codec: Codec, batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            chunk = batch.slice(start, _DECODE_BATCH_ROWS)
            ids = [
                codec.edit(**row) for row in chunk.drop_columns("doc_id").to_pylist()
            ]
            yield {
                "doc_id": chunk["doc_id"],
                "ids": pa.array(ids, pa.list_(pa.int32())),
            }

    input_df = edits_df.select(
        col("doc_id").cast("long"),
        coalesce(array_compact("ids"), F.array()).alias("ids"),
        "start",
        "end",
        coalesce(col("replacement").cast("binary"), lit(b"")).alias("replacement"),
    )
    return _map_with_codec(input_df, ranks_path, edit_batch, "ids array<int>")


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    batch_fn: Callable[[Codec, pa.RecordBatch], Iterable[dict]],
    columns_ddl: str,
) -> DataFrame:
    load_codec = make_broadcast_loader(df.sparkSession, ranks_path, Codec)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, batch_fn(load_codec(), batch))

    return df.mapInArrow(process_partition, f"doc_id long, {columns_ddl}")


class PrefixTable:
    """Dynamic programming table storing the last BPE token of each prefix of a byte string."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()} | {_START: b""}
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_can_follow, ranks, self._tokens)
        )
        self._data = b""
        self._last = [_START]

    def append(self, suffix: bytes) -> None:
        """Extend the table by one entry for each new byte."""
        data = self._data = self._data + suffix
        last = self._last
        rank_of = self._ranks.get
        can_follow = self._can_follow
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while (token := rank_of(data[start:end])) is None or not can_follow(
                last[start], token
            ):
                start -= 1
            last.append(token)

    def change_to(self, data: bytes) -> None:
        """Replace the byte string, reusing the entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_len += 1
        self._data = data[:prefix_len]
        del self._last[prefix_len + 1 :]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        """Return the token ids for the full byte string."""
        ids, end = [], len(self._data)
        while end:
            ids.append(self._last[end])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]


def _can_follow(
    ranks: dict[bytes, int], tokens: dict[int, bytes], left: int, right: int
) -> bool:
    """Check whether merging two tokens' bytes, lowest rank first, reproduces the same pair."""
    data = tokens[left] + tokens[right]
    boundary = len(tokens[left])
    offsets = list(range(len(data) + 1))
    while merges := [
        (rank, middle)
        for start, middle, end in zip(offsets, offsets[1:], offsets[2:])
        if (rank := ranks.get(data[start:end])) is not None
    ]:
        _, middle = min(merges)
        if middle == boundary:
            return False
        offsets.remove(middle)
    return set(offsets) == {0, boundary, len(data)}


class Codec:
    """BPE encoder and decoder for Arrow columns, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._split_usual = regex.compile(SPLIT_PATTERN).findall
        self._split_rare = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._table = PrefixTable(self._ranks)
        self._memo = PieceCache(partial(map, self._encode_piece))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids."""
        return self._memo.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids, lengths = arrays.unpack_list_array(ids)
        data, offsets = arrays.unpack_binary_array(self._tokens.take(flat_ids))
        return arrays.build_binary_array(
            data, offsets[arrays.lengths_to_offsets(lengths)]
        )

    def edit(
        self, ids: list[int], start: int | None, end: int | None, replacement: bytes
    ) -> list[int]:
        """Replace a byte range and re-encode between the nearest unaffected split points."""
        data, offsets = arrays.unpack_binary_array(
            self._tokens.take(pa.array(ids, pa.int32()))
        )
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = start if end is None else min(max(end, start), len(data))
        split_points = np.flatnonzero(find_safe_split_points(data))
        # A split point depends on the next byte and the three preceding bytes.
        low = split_points[split_points < start].max(initial=0)
        high = split_points[split_points >= end + 3].min(initial=len(data))
        edited_span = data[low:start].tobytes() + replacement + data[end:high].tobytes()
        first, last = np.searchsorted(offsets, [low, high])
        return (
            ids[:first] + self.encode(pa.array([edited_span]))[0].as_py() + ids[last:]
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text with the split pattern, matching tiktoken's letter and number classes.

        ``regex`` is faster, but its Unicode tables are newer than those used by tiktoken and
        ``tokenizers``. They differ only for characters missing from Python's Unicode database,
        which Python reports as unprintable.
        """
        if text.isascii() or text.lstrip().isprintable():
            return self._split_usual(text)
        without_surrogates = text.encode(errors="replace").decode()
        return [
            text[start:end] for _, (start, end) in self._split_rare(without_surrogates)
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        """Encode a piece. Pieces arrive sorted, so each reuses the previous one's prefix table."""
        ids = []
        for match in self._split(piece.decode(errors="surrogateescape")):
            data = match.encode(errors="surrogateescape")
            if data in self._ranks:
                ids.append(self._ranks[data])
            else:
                self._table.change_to(data)
                ids += self._table.ids()
        return array("i", ids).tobytes()
