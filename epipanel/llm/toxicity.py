"""Score toxicity by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text. Every window of a
document is compressed with both, and is flagged as toxic if the toxic dictionary saves a calibrated
number of bytes. Logistic regression maps the count and fraction of these windows to a probability.

Toxic and non-toxic text differ in only a few words, so two dictionaries of frequent substrings
would differ mostly by noise. Two steps strengthen the signal. First, words are replaced by
eight-byte hashes, so that a match is a whole word or phrase. Second, each dictionary combines the
words frequent in both classes, stored at the same offsets, with those specific to its own class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from epipanel.llm import arrays
from epipanel.llm.columns import select_id_and_text
from epipanel.llm.texts import Words, iter_chunks
from epipanel.operators.grouping import union_by_name

TOXICITY_THRESHOLD = 0.7

_WINDOW_WORDS = 24
_CODE_BYTES = 8
_COMMON_WORDS, _TYPICAL_WORDS = 64, 8192
# A class-specific word must be at least this many times as frequent in its class as in the other.
_TYPICAL_RATIO = 8
# Grid search thresholds: a word's log-likelihood ratio (nats) and a window's savings (bytes).
_EVIDENCE_LEVELS = (4, 8, 16)
_SAVING_LEVELS = (2, 4, 7, 12)
_NUM_FOLDS = 4
# Zstandard stores a block uncompressed unless it shrinks enough, which would hide a single match.
_LEADING_PADDING = bytes(32)
_ALNUM_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content dictionaries, a byte savings threshold and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    least_saving: int
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return a text's toxicity probability based on all its windows, or 0 if it has no words."""
        return arrow_udf(self.score_texts, "double")(text.cast("string"))

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow column of texts."""
        scores = [np.empty(0)]
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            savings = _CompressionSavings(
                _encode_words(chunk["text"]), self.ordinary, self.toxic
            )
            probability = _sigmoid(savings.features(self.least_saving) @ self.weights)
            scores.append(np.where(savings.windows > 0, probability, 0))
        return pa.array(np.concatenate(scores))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 16_384,
) -> ToxicityModel:
    """Train and calibrate a model on ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Samples at most ``sample_rows`` documents per class by id hash, then drops those larger than
    ``sample_bytes`` bytes. Calibration uses cross-validation, so each document is scored with
    dictionaries trained without it. Null labels and ids are ignored, and a document with
    conflicting labels is treated as toxic. If either class is missing, every score is 0.
    """
    texts, is_toxic, folds = _sample_training_data(
        docs, labels, sample_rows, sample_bytes
    )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(b"", b"", 1, np.array([-np.inf, 0, 0]))
    trials = []
    train_freqs = [
        _DocumentFrequencies(texts[folds != k], is_toxic[folds != k])
        for k in range(_NUM_FOLDS)
    ]
    targets = np.concatenate([is_toxic[folds == k] for k in range(_NUM_FOLDS)])
    for min_evidence in _EVIDENCE_LEVELS:
        held_out_savings = [
            _CompressionSavings(
                texts[folds == k], *train_freqs[k].dictionaries(min_evidence)
            )
            for k in range(_NUM_FOLDS)
        ]
        for min_saving in _SAVING_LEVELS:
            features = np.vstack(
                [fold.features(min_saving) for fold in held_out_savings]
            )
            trials.append((*_fit_logistic(features, targets), min_evidence, min_saving))
    _, weights, min_evidence, min_saving = min(trials, key=lambda trial: trial[0])
    return ToxicityModel(
        *_DocumentFrequencies(texts, is_toxic).dictionaries(min_evidence),
        min_saving,
        weights,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column without a shuffle.

    The score depends only on the text, so identical texts get the same score. Text that is null or
    has no words scores 0. Empty input produces an empty result.
    """
    return docs.withColumn("score", model.score(col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold`` unchanged, preserving duplicates."""
    return docs.filter(model.score(col("text")) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return encoded texts, labels and fold ids, approximately deduplicated with MinHash."""
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = union_by_name(
        doc_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (False, True)
    )
    sample = (
        select_id_and_text(docs)
        .filter(octet_length("text") <= max_bytes)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("text"))
        .limit(2 * rows_per_class)
        .toArrow()
    )
    by_min_hash = {}
    for chunk in iter_chunks(sample.to_batches()):
        for hashes, is_toxic in zip(
            _encode_words(chunk["text"]), chunk["toxic"].to_pylist(), strict=True
        ):
            if len(hashes):
                trigrams = (
                    arrays.mix64(arrays.mix64(np.roll(hashes, 2)) + np.roll(hashes, 1))
                    + hashes
                )
                by_min_hash.setdefault(
                    int(arrays.mix64(trigrams).min()), (hashes, is_toxic)
                )
    return (
        np.fromiter((hashes for hashes, _ in by_min_hash.values()), object),
        np.array([is_toxic for _, is_toxic in by_min_hash.values()], bool),
        np.array([min_hash % _NUM_FOLDS for min_hash in by_min_hash]),
    )


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text, ignoring case and punctuation."""
    data, offsets = arrays.unpack_binary_array(pc.utf8_lower(texts))
    words = Words(arrays.build_binary_array(_ALNUM_BYTE_TABLE.take(data), offsets))
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


class _DocumentFrequencies:
    """Document frequency of each word in the non-toxic and toxic classes."""

    def __init__(self, texts: Sequence[np.ndarray], is_toxic: np.ndarray) -> None:
        unique_per_doc = [np.unique(hashes) for hashes in texts]
        all_hashes = np.concatenate([np.empty(0, np.uint64), *unique_per_doc])
        word_labels = np.repeat(is_toxic, [len(hashes) for hashes in unique_per_doc])
        self._words, word_ids = np.unique(all_hashes, return_inverse=True)
        self._counts = np.array(
            [
                np.bincount(word_ids[word_labels == label], minlength=len(self._words))
                for label in (0, 1)
            ]
        )

    def dictionaries(self, min_evidence: float) -> tuple[bytes, bytes]:
        """Return the non-toxic and toxic dictionaries, with the frequent words at the end."""
        counts = self._counts
        totals = self._counts.sum(axis=1, keepdims=True) + 1
        rates = counts / totals
        expected = counts.sum(axis=0) * totals / totals.sum()
        evidence = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
        is_specific = (evidence >= min_evidence) & (
            rates >= _TYPICAL_RATIO * rates[::-1]
        )
        common = self._most_frequent(
            rates.min(axis=0) * ~is_specific.any(axis=0), _COMMON_WORDS
        )
        return tuple(
            self._most_frequent(class_rates, _TYPICAL_WORDS) + common
            for class_rates in rates * is_specific
        )

    def _most_frequent(self, rates: np.ndarray, top_k: int) -> bytes:
        nonzero = np.flatnonzero(rates)
        return self._words[
            nonzero[np.argsort(rates[nonzero], kind="stable")[-top_k:]]
        ].tobytes()


class _CompressionSavings:
    """Bytes saved per window by the toxic dictionary relative to the non-toxic one."""

    def __init__(
        self, texts: Sequence[np.ndarray], non_toxic_dict: bytes, toxic_dict: bytes
    ) -> None:
        window_bytes = _WINDOW_WORDS * _CODE_BYTES
        windows = [
            _LEADING_PADDING + data[start : start + window_bytes]
            for data in map(np.ndarray.tobytes, texts)
            for start in range(0, len(data), window_bytes)
        ]
        self.windows = np.array(
            [-(-len(hashes) // _WINDOW_WORDS) for hashes in texts], np.int64
        )
        self._saved = _compressed_sizes(windows, non_toxic_dict) - _compressed_sizes(
            windows, toxic_dict
        )

    def features(self, min_saving: int) -> np.ndarray:
        """Return an intercept, log1p(count) and sqrt(fraction) of toxic windows for each text."""
        cumulative_hits = arrays.lengths_to_offsets(self._saved >= min_saving)
        hits = np.diff(cumulative_hits[arrays.lengths_to_offsets(self.windows)])
        hit_rate = hits / np.maximum(self.windows, 1)
        return np.column_stack([np.ones(len(hits)), np.log1p(hits), np.sqrt(hit_rate)])


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    content = _LEADING_PADDING + dictionary + b"\xff" * _CODE_BYTES
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            window_log=17,
            hash_log=17,
        ),
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.01
) -> tuple[float, np.ndarray]:
    """Fit L2-regularised logistic regression with damped Newton steps; return loss and weights."""

    def loss(weights: np.ndarray) -> float:
        negative_margins = np.where(targets, -1, 1) * (features @ weights)
        return (
            np.logaddexp(0, negative_margins).sum()
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (targets - probabilities) - l2_penalty * weights
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            return loss(weights), weights
