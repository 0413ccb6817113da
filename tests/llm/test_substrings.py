"""Test substring deduplication against a brute-force scan of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epipanel.llm.substrings import remove_duplicate_substrings
from epipanel.llm.suffix_trees import plan_prefix_groups, encode_suffix_paths
from epipanel.llm.texts import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    assign_ids,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, final_plan, lose_every_other_map_output


def expected_deduplicated_words(rows, width):
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        words_by_doc[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return words_by_doc


def make_repetitive_rows():
    rng = random.Random(1)
    passage = random_words(rng, 60)
    original = random_words(rng, 300)
    word_lists = [original] * 5 + [
        apply_random_edits(rng, original, n) for n in range(1, 25)
    ]
    word_lists += [
        random_words(rng, n) + passage[: 15 + n] + random_words(rng, n % 3)
        for n in range(40)
    ]
    word_lists += [
        ["echo"] * 500,
        ["to", "and", "fro"] * 40,
        passage * 3,
        random_words(rng, 3000, 2),
    ]
    word_lists += [
        random_words(rng, 60_000) + passage,
        [word.upper() for word in passage],
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    return assign_ids(texts + EDGE_CASE_TEXTS * 2)


def test_removes_duplicates_resolved_in_intermediate_stages(spark):
    rows = make_repetitive_rows()
    result = remove_duplicate_substrings(
        make_corpus(spark, rows * 2, partitions=24), 20, 4000, fan_out=3
    ).collect()
    expected = expected_deduplicated_words(rows, 20)
    assert len(result) == 2 * len(rows)
    assert all(split_words(row.text) == expected[row.doc_id] for row in result)


@pytest.mark.parametrize(
    "width, capacity", [(20, 1_000_000), (20, 250), (1, 9000), (33, 9000)]
)
def test_deduplication_matches_brute_force(spark, width, capacity):
    rows = make_repetitive_rows()
    words = {doc_id: split_words(text) for doc_id, text in rows}
    result = remove_duplicate_substrings(
        make_corpus(spark, rows), width, capacity
    ).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == expected_deduplicated_words(rows, width)
    for row in result:
        assert (
            row.n_words
            == len(words[row.doc_id])
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed or row.text == dict(rows)[row.doc_id]
        for start, length, source, source_start in row.repeats:
            assert (source, source_start) < (row.doc_id, start) and length >= width
            assert (
                words[row.doc_id][start:][:length]
                == words[source][source_start:][:length]
            )


def test_reports_one_maximal_repeat_and_preserves_other_columns(spark):
    docs = make_corpus(spark, [(1, "x a b c d e y"), (2, " p  q\na b\tc d e\nr \n")])
    result = remove_duplicate_substrings(docs, 3)
    row = result.filter("doc_id = 2").first()
    assert (row.text, row.repeats, row.n_removed) == (" p  q\nr \n", [(2, 5, 1, 1)], 5)
    assert sorted(result.columns) == sorted(docs.columns)
    assert row["a.b"] == row["id"] == row["other"] == "extra"


def test_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    rows = [(2, "a b c")] * 3 + [
        (2, "d e f"),
        (1, "e f g"),
        (None, "b c d"),
        (None, None),
    ]
    assert_same_rows(
        remove_duplicate_substrings(make_corpus(spark, rows), 2).select(
            "doc_id", "text"
        ),
        [(2, "a b c")] * 3 + [(2, "d "), (1, "e f g"), (None, "d"), (None, None)],
    )


def test_result_is_deterministic_across_task_retries(spark):
    result = remove_duplicate_substrings(
        make_corpus(spark, make_repetitive_rows()), fan_out=4
    )
    before = sorted(result.collect())
    assert lose_every_other_map_output(spark)
    assert sorted(result.collect()) == before


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []


def test_extends_prefixes_until_groups_fit_capacity(spark):
    rng = random.Random(2)
    texts = [" ".join(["the"] * 6 + random_words(rng, 14)) for _ in range(3000)]
    groups = plan_prefix_groups(
        make_corpus(spark, assign_ids(texts)), depth=20, capacity=100
    )
    words = Words(pa.array(texts))
    sizes = np.bincount(
        groups.of(encode_suffix_paths(words.hashes(), 20)[words.window_starts(20)])
    )
    assert sizes.sum() == 3000 and sizes.max() <= 100 and len(sizes) < 60


def test_texts_are_shuffled_once(spark, small):
    plan = final_plan(
        remove_duplicate_substrings(spark.read.parquet(f"{small}/documents.parquet"))
    )
    assert "ReusedExchange" in plan
