"""Count tokens under a unigram model without materialising them, using Viterbi search over a trie.

A pre-token is a word prefixed with the word-start marker. Its best segmentation is computed left to
right, and the forward score of a prefix doesn't depend on what follows. Distinct pre-tokens are
therefore inserted into a trie, each new node is scored once from its ancestors, and a pre-token's
terminal node holds its token count.

The vocabulary comes from a SentencePiece model file. A unigram model provides log-probabilities. A
BPE model provides only ranks, which are converted to probabilities using Zipf's law; the resulting
unigram counts only approximate those of the BPE tokenizer. Text isn't normalised.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct
from sentencepiece import SentencePieceProcessor

from epipanel.llm import arrays
from epipanel.llm.columns import named
from epipanel.llm.pieces import PieceCache, make_broadcast_loader
from epipanel.llm.texts import Words, iter_chunks

_WORD_START = "▁"
_COUNTS_SCHEMA = "n_words long, n_tokens long, log_prob double"

# Costs are negative log-probabilities scaled to integers, so that sums and ties are exact.
_COST_SCALE = 1_000_000
# An out-of-vocabulary byte is one token, with the cost of the rarest piece plus this penalty.
_FALLBACK_PENALTY = 10 * _COST_SCALE
# Later BPE merges consume most tokens from early merges, so offset ranks to flatten the Zipf head.
_FIRST_RANK = 100
_MAX_NODES = 340_000
_WORD_CACHE_SIZE = 690_000


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and the best segmentation's ``log_prob``.

    Words are split on ASCII whitespace, which has no cost. Ties between segmentations are broken by
    fewest tokens. Null or blank text yields zeros. Returns one row per input row, even for null or
    duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    counts_df = docs.select(
        col("doc_id").cast("long"), _counts(docs, model_path).alias("counts")
    )
    return counts_df.select("doc_id", "counts.*")


def aggregate_token_counts(
    docs: DataFrame, model_path: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n_documents``, ``n_words`` and ``n_tokens`` per group, including null keys."""
    counts_df = docs.select(
        struct(*map(named, by)).alias("group"),
        _counts(docs, model_path).alias("counts"),
    )
    sum_exprs = [
        F.sum(f"counts.{name}").alias(name) for name in ("n_words", "n_tokens")
    ]
    totals_df = counts_df.groupBy("group").agg(
        count("*").alias("n_documents"), *sum_exprs
    )
    return totals_df.select("group.*", "n_documents", "n_words", "n_tokens")


def compute_piece_costs(model: bytes) -> dict[bytes, int]:
    """Return the cost of each piece and of each single byte; a space marks the start of a word."""
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(index)
        .replace(_WORD_START, " ")
        .encode(): processor.get_score(index)
        for index in range(len(processor))
        if not any(is_special(index) for is_special in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        pieces_by_rank = dict(
            enumerate(sorted(scores, key=scores.get, reverse=True), _FIRST_RANK)
        )
        total_weight = sum(1 / rank for rank in pieces_by_rank)
        scores = {
            piece: -math.log(rank * total_weight)
            for rank, piece in pieces_by_rank.items()
        }
    costs = {piece: round(-score * _COST_SCALE) for piece, score in scores.items()}
    fallback_cost = max(costs.values()) + _FALLBACK_PENALTY
    return {bytes([byte]): fallback_cost for byte in range(256)} | costs


class ScoredTrie:
    """A pre-token trie storing the cost and token count of each prefix's best segmentation."""

    def __init__(self, costs: dict[bytes, int]) -> None:
        # Index every piece suffix so that the backward search from a node can stop early.
        suffixes = {
            piece[start:]: math.inf for piece in costs for start in range(len(piece))
        }
        self._endings = suffixes | costs
        self._clear()

    def __len__(self) -> int:
        return len(self._costs)

    def insert(self, pretoken: bytes) -> tuple[int, int]:
        """Insert a pre-token, scoring only its new nodes, and return its cost and token count."""
        if len(self._costs) > _MAX_NODES:
            self._clear()
        children = self._children
        costs = self._costs
        counts = self._counts
        get_cost = self._endings.get
        node, path = 0, []
        for end, byte in enumerate(pretoken, 1):
            path.append(node)
            node = children.setdefault(node * 256 + byte, len(costs))
            if node < len(costs):
                continue
            best_cost, best_count = math.inf, 0
            for start in range(end - 1, -1, -1):
                if (cost := get_cost(pretoken[start:end])) is None:
                    break
                ancestor = path[start]
                cost += costs[ancestor]
                if cost < best_cost or (
                    cost == best_cost and counts[ancestor] < best_count
                ):
                    best_cost, best_count = cost, counts[ancestor]
            costs.append(best_cost)
            counts.append(best_count + 1)
        return costs[node], counts[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._costs, self._counts = [0], [0]


def _counts(docs: DataFrame, model_path: str) -> Column:
    get_cache = make_broadcast_loader(
        docs.sparkSession, model_path, _build_segmentation_cache
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            words = Words(chunk["text"])
            word_stats, _ = get_cache().numbers(words.to_arrow())
            costs, n_tokens = (
                np.diff(arrays.lengths_to_offsets(word_stats[i::2])[words.bounds])
                for i in (0, 1)
            )
            columns = [words.counts, n_tokens, -costs / _COST_SCALE]
            results.append(
                pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "log_prob"])
            )
        return pa.concat_arrays(results)

    return arrow_udf(count_batch, _COUNTS_SCHEMA)(col("text").cast("string"))


def _build_segmentation_cache(model: bytes) -> PieceCache:
    trie = ScoredTrie(compute_piece_costs(model))

    def score_words(words: Iterable[bytes]) -> Iterator[bytes]:
        return (array("q", trie.insert(b" " + word)).tobytes() for word in words)

    return PieceCache(score_words, np.int64, _WORD_CACHE_SIZE)
