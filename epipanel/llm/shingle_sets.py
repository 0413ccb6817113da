"""Build per-document word shingle sets in a compact form for a set similarity join.

Document frequencies are computed over the whole corpus. Shingles that occur in only one document
count towards its set size and are then dropped. Shingles that occur in exactly the same documents
are merged into one token weighted by their count, so two long near-duplicates need only one or two
tokens each.

Two sets can be similar only if they share one of the rarest few shingles of both (the prefix filter
of Chaudhuri, Ganti and Kaushik, ICDE 2006). A shingle's blocking key is the first row containing
it, and a document is assigned to the blocks of its rarest shingles. Similar documents therefore
share a block, and each is in only a few, because its rare shingles mostly occur in the same related
documents.

Each chunk emits one posting per distinct shingle and applies the reply (the corpus-wide aggregates)
to all of its rows containing that shingle. Relays pre-aggregate hot shingles in the same way, so a
shingle in a third of the corpus doesn't skew a bucket. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from epipanel.llm import arrays
from epipanel.llm.columns import select_id_and_text
from epipanel.llm.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    Buckets,
    Combiner,
    ShuffleInput,
)
from epipanel.llm.texts import MAX_CHUNK_ROWS, Words, iter_chunks
from epipanel.session import get_shuffle_partitions

TOKEN_DTYPE = np.dtype([("token", "<u8"), ("weight", "<i4")])

# ``relay`` is a 1-based bucket index, or 0 for a posting emitted directly by a chunk.
_POSTING_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("row", "<i8"),
        ("others", "<i8"),
        ("other_rows", "<u8"),
        ("relay", "<i4"),
    ]
)
_RETAINED_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("row", "<i8")])
_DOCUMENT_DTYPE = np.dtype(
    [("row", "<i8"), ("doc_id", "<i8"), ("size", "<i8"), ("has_id", "?")]
)
_REPLY_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("row", "<i8"),
        ("token", "<u8"),
        ("holders", "<i8"),
        ("block", "<i8"),
    ]
)
_SETS_SCHEMA = (
    "doc_id long, size long, unshared long, tokens binary, blocks array<long>"
)
_CHUNKS_PER_TASK = 2**24
_BYTES_PER_WORD = 6
# Aggregation applied to a shingle's postings for each reply field.
_REPLY_AGGREGATIONS = {"token": "sum", "holders": "sum", "block": "min"}
# Minimum postings per shingle for a relay to combine them; fewer don't justify routing a reply back.
_HOT_SHINGLE_THRESHOLD = 8


def build_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    similarity: Fraction,
    shingles_per_bucket: int = 1_000_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and ``unshared`` shingle count.

    Rows that could meet the similarity threshold with another row also have ``tokens`` (packed
    ``TOKEN_DTYPE`` records, rarest first) and ``blocks``. Both are empty for all other rows.
    """
    texts = select_id_and_text(docs)
    estimated_shingles = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    num_buckets = max(
        estimated_shingles // shingles_per_bucket + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    buckets = Buckets(num_buckets, fan_out)
    counter = _ShingleCounter(shingle_words, similarity, buckets)
    # Row ids are positional, so the order must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_texts.withColumn("task", spark_partition_id())
    postings = with_partition_id.mapInArrow(counter.postings, SHUFFLE_BLOCK_SCHEMA)
    combiner = Combiner(
        _POSTING_DTYPE,
        _combine_postings,
        lambda records: buckets.of(records["shingle"]),
    )
    replies = buckets.deliver(postings, counter.replies, combiner=combiner)
    return buckets.deliver(
        buckets.retrace(replies, counter.passed_back), counter.sets, _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Executor-side stages of shingle counting and their shared configuration."""

    shingle_words: int
    similarity: Fraction
    buckets: Buckets

    def postings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(iter_chunks(batches)):
            row_offset = (
                chunk["task"][0].as_py() * _CHUNKS_PER_TASK + chunk_index
            ) * MAX_CHUNK_ROWS
            words = Words(pc.ascii_lower(chunk["text"]))
            counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
            starts = arrays.concat_ranges(words.bounds[:-1], counts)
            hashes = words.window_hashes(words.hashes(), self.shingle_words)
            (codes, shingles), rows = pd.factorize(hashes[starts]), words.rows[starts]

            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            first_rows = rows[is_first]
            pairs = pd.unique(
                (codes * MAX_CHUNK_ROWS + rows)[rows != first_rows[codes]]
            )
            other_codes, other_rows = np.divmod(pairs, MAX_CHUNK_ROWS)
            postings = arrays.build_structured_array(
                _POSTING_DTYPE, shingle=shingles, row=row_offset + first_rows
            )
            postings["others"] = np.bincount(other_codes, minlength=len(shingles))
            np.add.at(
                postings["other_rows"], other_codes, _hash_rows(row_offset + other_rows)
            )
            yield self.buckets.pack(postings, self.buckets.of(shingles))

            retained = {
                "shingle": shingles[other_codes],
                "row": row_offset + other_rows,
            }
            documents = {
                "row": row_offset + np.arange(len(chunk)),
                "doc_id": chunk["doc_id"].fill_null(0).to_numpy(),
                "size": np.bincount(
                    np.append(first_rows, other_rows), minlength=len(chunk)
                ),
                "has_id": chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False),
            }
            yield self._to_chunks(
                arrays.build_structured_array(_RETAINED_POSTING_DTYPE, **retained)
            )
            yield self._to_chunks(
                arrays.build_structured_array(_DOCUMENT_DTYPE, **documents)
            )

    def replies(self, delivery: ShuffleInput) -> Iterator[pa.RecordBatch]:
        postings = delivery.records(_POSTING_DTYPE)
        in_other_chunks = (
            pd.Series(postings["shingle"].copy()).duplicated(keep=False).to_numpy()
        )
        postings = postings.compress(in_other_chunks | (postings["others"] > 0))
        by_shingle = _group_by_shingle(postings)
        aggregates = {
            name: by_shingle[name].transform(func).to_numpy()
            for name, func in _REPLY_AGGREGATIONS.items()
        }
        yield from self._answers(postings, aggregates)
        yield from delivery.unopened(_POSTING_DTYPE, aside=True)
        for dtype in (_RETAINED_POSTING_DTYPE, _DOCUMENT_DTYPE):
            yield from delivery.unopened(dtype)

    def passed_back(self, delivery: ShuffleInput) -> Iterator[pa.RecordBatch]:
        """Fan out a relay's replies to the original postings that it combined."""
        pending, replies = (
            delivery.records(dtype, aside=True)
            for dtype in (_POSTING_DTYPE, _REPLY_DTYPE)
        )
        replies = replies.take(np.argsort(replies["shingle"]))
        has_reply = np.isin(pending["shingle"], replies["shingle"])
        matched_postings = pending.compress(has_reply)
        matched_replies = replies.take(
            np.searchsorted(replies["shingle"], matched_postings["shingle"])
        )
        yield from self._answers(
            matched_postings,
            {name: matched_replies[name] for name in _REPLY_AGGREGATIONS},
        )
        yield self.buckets.set_aside(pending.compress(~has_reply), delivery.bucket)
        for dtype in (_REPLY_DTYPE, _RETAINED_POSTING_DTYPE, _DOCUMENT_DTYPE):
            yield from delivery.unopened(dtype)

    def sets(self, delivery: ShuffleInput) -> Iterator[pa.RecordBatch]:
        documents = delivery.records(_DOCUMENT_DTYPE)
        documents = documents.take(np.argsort(documents["row"]))
        sizes = documents["size"].copy()
        tokens, weights = _compute_token_weights(delivery)
        doc_indices = np.searchsorted(documents["row"], tokens["row"])
        doc_range = np.arange(len(documents) + 1)
        weight_offsets = arrays.lengths_to_offsets(weights)
        doc_weight_offsets = weight_offsets[np.searchsorted(doc_indices, doc_range)]

        # Prefix filter: a token can be the rarest one shared with a similar set only if enough weight remains.
        suffix_weights = doc_weight_offsets[doc_indices + 1] - weight_offsets[:-1]
        in_prefix = (
            suffix_weights * self.similarity.denominator
            >= sizes[doc_indices] * self.similarity.numerator
        )
        is_blocking_token = in_prefix & documents["has_id"][doc_indices]
        blocks = pd.DataFrame(
            {
                "owner": doc_indices[is_blocking_token],
                "block": tokens["block"][is_blocking_token],
            }
        )
        blocks = blocks.drop_duplicates()
        has_block = np.isin(doc_indices, blocks["owner"])
        packed = arrays.build_structured_array(
            TOKEN_DTYPE, token=tokens["token"][has_block], weight=weights[has_block]
        )
        token_offsets = (
            np.searchsorted(doc_indices[has_block], doc_range) * TOKEN_DTYPE.itemsize
        )
        block_offsets = np.searchsorted(blocks["owner"], doc_range)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "size": sizes,
                "unshared": sizes - np.diff(doc_weight_offsets),
                "tokens": arrays.build_binary_array(
                    packed.view(np.uint8), token_offsets
                ),
                "blocks": arrays.build_list_array(
                    blocks["block"].to_numpy(), block_offsets
                ),
            }
        )

    def _answers(
        self, postings: np.ndarray, aggregates: dict
    ) -> Iterator[pa.RecordBatch]:
        """Route each posting's reply to its source chunk or relay."""
        # The shingle hash dominates a reply's size and is only needed to look up the posting's other rows.
        shingles = np.where(postings["others"] > 0, postings["shingle"], 0)
        replies = arrays.build_structured_array(
            _REPLY_DTYPE, row=postings["row"], shingle=shingles, **aggregates
        )
        is_relayed = postings["relay"] > 0
        yield self.buckets.set_aside(
            replies.compress(is_relayed), postings["relay"][is_relayed] - 1
        )
        replies = replies.compress(~is_relayed)
        yield self._to_chunks(
            replies.take(np.lexsort([replies["token"], replies["row"]]))
        )

    def _to_chunks(self, records: np.ndarray) -> pa.RecordBatch:
        chunk_hashes = arrays.mix64(records["row"] // MAX_CHUNK_ROWS)
        return self.buckets.pack(records, self.buckets.of(chunk_hashes))


def _group_by_shingle(postings: np.ndarray) -> pd.api.typing.DataFrameGroupBy:
    """Group the postings' partial aggregates for the reply fields by shingle."""
    rows = postings["row"].copy()
    partial_aggregates = {
        "token": _hash_rows(rows) + postings["other_rows"],
        "holders": postings["others"] + 1,
        "block": rows,
    }
    return pd.DataFrame(partial_aggregates).groupby(
        postings["shingle"].copy(), sort=False
    )


def _combine_postings(delivery: ShuffleInput) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate hot shingles, returning the postings to forward and the originals awaiting a reply."""
    postings = delivery.records(_POSTING_DTYPE)
    codes, _ = pd.factorize(postings["shingle"].copy())
    is_hot = np.bincount(codes)[codes] >= _HOT_SHINGLE_THRESHOLD
    pending = postings.compress(is_hot)
    aggregates = _group_by_shingle(pending).agg(_REPLY_AGGREGATIONS)
    token, doc_freq, first_row = (
        aggregates[name].to_numpy() for name in _REPLY_AGGREGATIONS
    )
    combined = arrays.build_structured_array(
        _POSTING_DTYPE,
        shingle=aggregates.index.to_numpy(),
        row=first_row,
        others=doc_freq - 1,
        other_rows=token - _hash_rows(first_row),
        relay=delivery.bucket + 1,
    )
    return np.concatenate([postings.compress(~is_hot), combined]), pending


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return nonzero row hashes that can be summed to fingerprint a set of rows."""
    return arrays.mix64(rows + 1)


def _compute_token_weights(delivery: ShuffleInput) -> tuple[np.ndarray, np.ndarray]:
    """Return one reply per (row, token), rarest first within each row, and the token weights."""
    replies = delivery.records(_REPLY_DTYPE)
    retained = delivery.records(_RETAINED_POSTING_DTYPE)
    shared_replies = replies.compress(replies["shingle"] != 0)
    shared_replies = shared_replies.take(np.argsort(shared_replies["shingle"]))
    expanded_replies = shared_replies.take(
        np.searchsorted(shared_replies["shingle"], retained["shingle"])
    )
    expanded_replies["row"] = retained["row"]
    all_replies = np.concatenate([replies, expanded_replies])
    order = np.lexsort(
        [all_replies["token"], all_replies["holders"], all_replies["row"]]
    )
    offsets = arrays.find_run_offsets(
        all_replies["row"][order], all_replies["token"][order]
    )
    return all_replies.take(order[offsets[:-1]]), np.diff(offsets)
