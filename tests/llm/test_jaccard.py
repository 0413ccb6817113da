"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from epipanel.llm.jaccard import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from epipanel.llm.shingle_sets import TOKEN_DTYPE, build_shingle_sets
from epipanel.llm.signature_trees import SignatureTree
from epipanel.llm.stars import find_connected_components
from epipanel.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    apply_random_edits,
    assign_ids,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, lose_every_other_map_output, settings


def shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        pair for pair in candidates if pair[2] * 100 >= pair[3] * round(100 * threshold)
    ]


def components(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, *_ in brute_force_similar_pairs(sets, threshold):
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    return [(doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets]


def make_near_duplicate_rows():
    rng = random.Random(3)
    base_doc = random_words(rng, 90)
    boilerplate = random_words(rng, 70)
    long_doc = random_words(rng, 30_000)
    texts = [apply_random_edits(rng, base_doc, rng.randrange(5)) for _ in range(150)]
    texts += [boilerplate + random_words(rng, rng.randrange(3, 25)) for _ in range(40)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        [word.upper() for word in base_doc],
        random_words(rng, 150),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [random_words(rng, rng.randrange(1, 30), 2) for _ in range(60)]
    return assign_ids([" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize(
    "width, similarity, tile", [(4, 0.85, 10**6), (4, 0.85, 400), (5, 0.5, 900)]
)
def test_components_match_brute_force(spark, width, similarity, tile):
    rows = make_near_duplicate_rows()
    result_df = find_similar_components(
        make_corpus(spark, rows), width, similarity, tile
    )
    assert_same_rows(result_df, components(rows, width, similarity))


@pytest.mark.parametrize("bucket_shingles, fan_out", [(10_000, 2), (400, 10)])
def test_multistage_shuffle_with_combiner_preserves_shingle_sets(
    spark, bucket_shingles, fan_out
):
    rng = random.Random(5)
    boilerplate = random_words(rng, 30)
    rows = assign_ids(
        " ".join(apply_random_edits(rng, boilerplate * 2, 2)) for _ in range(1500)
    )
    docs = make_corpus(spark, rows)
    # Put each document in its own Arrow batch.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        direct = build_shingle_sets(docs, 4, Fraction(4, 5)).collect()
        multistage = build_shingle_sets(
            docs, 4, Fraction(4, 5), bucket_shingles, fan_out
        ).collect()
    assert (
        sorted(multistage) == sorted(direct)
        and sum(bool(row.blocks) for row in direct) > 1000
    )


def test_shingle_sets_are_deterministic_across_task_retries(spark):
    sets_df = build_shingle_sets(
        make_corpus(spark, make_near_duplicate_rows()), 4, Fraction(4, 5), fan_out=3
    )
    before = sorted(sets_df.collect())
    assert lose_every_other_map_output(spark)
    assert sorted(sets_df.collect()) == before


def test_pairs_of_distinct_sets_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    sets = {doc_id: shingles(text, 5) for doc_id, text in sorted(rows, reverse=True)}
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in sets.items() if shingle_set
    }
    pairs_df, members_df = find_similar_pairs(
        make_corpus(spark, rows), tile_shingles=2000
    )
    assert_same_rows(members_df, [(n, min_id_by_set.get(sets[n], n)) for n in sets])
    assert_same_rows(
        pairs_df,
        brute_force_similar_pairs({n: sets[n] for n in min_id_by_set.values()}, 0.8),
    )


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_allowed(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "p q r"), (4, "p q r s")]
    rows += [(5, "x y")] * 2 + [
        (6, "x y"),
        (6, "m n"),
        (7, "m n"),
        (None, "x y"),
        (None, None),
    ]
    docs = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in (1, 3, 4, 5, 5, None, None)]
    )


def test_empty_table(spark):
    assert find_similar_components(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("max_task_links", [0, 1000])
def test_finds_connected_components_of_long_chains(spark, max_task_links):
    rng = random.Random(4)
    chains = [rng.sample(range(start, 300, 3), 100) for start in range(3)]
    edges = [sorted(pair, reverse=True) for chain in chains for pair in pairwise(chain)]
    components_df = find_connected_components(
        create_small_dataframe(spark, edges, "leaf long, hub long"), max_task_links
    )
    assert_same_rows(components_df, [(n, n % 3) for n in range(300)])


@pytest.mark.parametrize("families", [1, 100])
def test_signature_tree_prunes_most_pairs(monkeypatch, families):
    def make_tokens(family):
        return np.array([(family, 90 + family)], TOKEN_DTYPE).tobytes()

    sets = [(n, 95 + n % families, make_tokens(n % families)) for n in range(1000)]
    tree = SignatureTree(sets, Fraction(4, 5))
    comparisons = []
    may_link = SignatureTree._may_link
    monkeypatch.setattr(
        tree, "_may_link", lambda *args: comparisons.append(1) or may_link(tree, *args)
    )
    assert sorted(tree.components()) == [
        (n, n % families) for n in range(families, 1000)
    ]
    assert len(comparisons) < 10 * len(sets)
