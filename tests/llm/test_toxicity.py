"""Test the toxicity classifier on held-out data and edge cases. The insults are made-up words."""

import random

import pytest

from epipanel.llm.queries import read_table, toxicity_scores
from epipanel.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from epipanel.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_words
from tests.support import assert_same_rows

INSULTS = ["grumbleworm", "snorkface", "dréckpuffel"]


def text(rng, word_count, insult_count=0):
    words = random_words(rng, word_count) + rng.choices(INSULTS, k=insult_count)
    return " ".join(rng.sample(words, len(words)))


def make_labelled_rows(rng, count=300):
    doc_labels = enumerate(n % 5 == 0 for n in range(count))
    return [
        (n, text(rng, rng.randrange(40, 200), 4 * toxic), toxic)
        for n, toxic in doc_labels
    ]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(random.Random(11))
    docs = make_corpus(
        spark, [row[:2] for row in rows * 2] + [(None, "x"), (900, None), (901, "?")]
    )
    label_rows = [(n, int(toxic)) for n, _, toxic in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
    ]
    return fit_toxicity(docs, labels(spark, label_rows))


def test_held_out_precision_and_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    scores = toxicity_scores(spark, source_dir)
    predictions = scores.join(
        read_table(spark, source_dir, "labels"), "doc_id"
    ).toPandas()
    held_out = predictions[predictions.held_out]
    assert (
        predictions.score.between(0, 1).all()
        and 0.3 < predictions.held_out.mean() < 0.37
    )
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85


def test_scores_full_text_ignoring_case_and_keeps_clean_rows(spark, model):
    rng = random.Random(12)
    clean = (
        assign_ids([*EDGE_CASE_TEXTS, text(rng, 100), text(rng, 600_000)])
        + [(None, "w1 w2")] * 2
    )
    toxic = [
        (1, text(rng, 100, 4).upper().replace(" ", ", ")),
        (None, text(rng, 100, 5)),
    ]
    toxic.append((2, f"{text(rng, 20_000)} {text(rng, 2000, 80)}"))
    docs = make_corpus(spark, clean + toxic * 2)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)


def test_scores_zero_without_words_and_handles_empty_table(spark, model):
    scores = score_toxicity(make_corpus(spark, assign_ids([None, "", " ?! "])), model)
    assert [row.score for row in scores.collect()] == [0.0] * 3
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_drops_no_rows_with_insufficient_labels(spark, marks):
    docs = make_corpus(spark, [(1, "you snorkface"), (2, "good morning")])
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 2
