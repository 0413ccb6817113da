"""Test token counts against an independent search of each word's segmentations."""

import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when
from sentencepiece import SentencePieceProcessor

from epipanel.llm.pieces import get_tokenizer_path
from epipanel.llm.token_counts import (
    ScoredTrie,
    count_tokens,
    compute_piece_costs,
    aggregate_token_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, split_words
from tests.support import assert_same_rows

MODEL = get_tokenizer_path("piece_bpe_32k.model")
COSTS = compute_piece_costs(Path(MODEL).read_bytes())


@cache
def best_segmentation(word):
    """Return the minimum (cost, token count) using right-to-left dynamic programming."""
    data = f" {word}".encode()
    best = {len(data): (0, 0)}
    for start in reversed(range(len(data))):
        ends = [end for end in range(start + 1, start + 60) if end in best]
        best[start] = min(
            (COSTS[data[start:end]] + best[end][0], best[end][1] + 1)
            for end in ends
            if data[start:end] in COSTS
        )
    return best[0]


def counts(text):
    results = [best_segmentation(word) for word in split_words(text)]
    return (
        len(results),
        sum(count for _, count in results),
        -sum(cost for cost, _ in results) / 1e6,
    )


def test_counts_match_per_word_segmentation(spark):
    rng = random.Random(7)
    random_texts = ["".join(rng.choices("the inaoré漢.", k=200)) for _ in range(100)]
    rows = (
        assign_ids([*EDGE_CASE_TEXTS, *random_texts, "a long text " * 300_000])
        + [(None, "x"), (1, "y")] * 2
    )
    assert_same_rows(
        count_tokens(make_corpus(spark, rows), MODEL),
        [(n, *counts(t)) for n, t in rows],
    )


def test_trie_reuses_prefixes_and_breaks_ties_by_fewest_tokens():
    trie = ScoredTrie({b"a": 2, b"b": 2, b"c": 9, b"ab": 4, b"bc": 3})
    assert [trie.insert(word) for word in (b"ab", b"abc", b"abb", b"ab")] == [
        (4, 1),
        (5, 2),
        (6, 2),
        (4, 1),
    ]
    assert len(trie) == len({"", "a", "ab", "abc", "abb"})


def test_counts_approximate_sentencepiece():
    text = "Counting the tokens of a corpus beforehand tells how long its training run would take."
    assert counts(text)[1] == pytest.approx(
        len(SentencePieceProcessor(MODEL).encode(text)), abs=1
    )


def test_aggregates_by_group_and_handles_empty_table(spark):
    docs = make_corpus(spark, [(1, "the cat"), (2, "the"), (3, None)])
    grouped = docs.withColumn("source", when(col("doc_id") < 3, "web"))
    assert_same_rows(
        aggregate_token_counts(grouped, MODEL, ["source"]),
        [("web", 2, 3, 3), (None, 1, 0, 0)],
    )
    assert count_tokens(make_corpus(spark, []), MODEL).collect() == []
