"""Tests for decontamination, using a brute-force search for benchmark n-grams as the reference."""

import random
import re

import pytest

from epipanel.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from epipanel.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    apply_random_edits,
    assign_ids,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(text, items, ngram_size=10):
    words = normalise_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalise_words(item_text) if item_id is not None else []
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


def make_benchmark(spark, items):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_contamination_matches_brute_force_search(spark, max_broadcast):
    rng = random.Random(8)
    questions = [random_words(rng, size) for size in (1, 3, 9, 10, 11, 40, 40)]
    items = [(n * 4, " ".join(words)) for n, words in enumerate(questions)]
    items += [
        items[5],
        (100, items[5][1]),
        (101, None),
        (102, "?!"),
        (None, "one"),
        (103, "É x"),
    ]
    word_lists = [
        random_words(rng, n % 4) + apply_random_edits(rng, questions[3 + n % 4], n % 3)
        for n in range(60)
    ]
    word_lists += [
        *questions,
        *(words[:-1] for words in questions),
        random_words(rng, 30_000) + questions[6],
    ]
    texts = [rng.choice([" ", ",\n", "_"]).join(words).upper() for words in word_lists]
    rows = assign_ids([*texts, *EDGE_CASE_TEXTS, "é x", "É X"])
    result_df = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), 10, max_broadcast
    )
    assert sorted(result_df.drop("text_hash").collect()) == [
        (doc_id, *expected_contamination(text, items)) for doc_id, text in sorted(rows)
    ]
    assert not re.search("Python|Arrow|Pandas|NestedLoop", final_plan(result_df))


def test_removes_only_contaminated_documents_or_spans(spark):
    benchmark = make_benchmark(spark, [(1, "What is two plus two?")])
    contaminated = [(1, "- Quiz: WHAT is two, plus two? Four."), (None, "two plus two")]
    clean = [(1, "Another text"), (2, "two plus three"), (None, None), (3, "")]
    docs = make_corpus(spark, (contaminated + clean) * 2)
    filtered_df = drop_contaminated(docs, benchmark, 3)
    redacted_df = remove_contaminated_spans(docs, benchmark, 3)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean * 2)
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "- Quiz: Four."), (None, ""), *clean] * 2,
    )


def test_duplicate_rows_and_empty_tables(spark):
    docs = make_corpus(spark, [(1, "a b")] * 2)
    benchmark = make_benchmark(spark, [(1, "a b")])
    assert find_contamination(docs, benchmark.limit(0)).drop("text_hash").collect() == [
        (1, 2, [], [])
    ]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
