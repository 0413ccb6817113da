"""Test pivot search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from epipanel.llm.pivot_search import Block, PivotIndex, quantise
from epipanel.session import create_small_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("spread, width", [(3, 3), (1000, 24), (10**9, 2)])
def test_results_are_exact_across_blocks(spark, spread, width):
    points = np.random.default_rng(9).integers(-spread, spread, (700, width)).tolist()
    rows = list(
        enumerate(
            [*points, *[points[0]] * 300, [0] * width, [], [5], [1] * (width + 2)]
        )
    )
    queries = rows[:-4:25] + rows[-4:]
    actual = PivotIndex.build(vectors(spark, rows)).top_k(
        vectors(spark, queries), 10, 400, 16
    )
    assert_same_rows(actual, brute_force_top_k(rows, queries, 10))


def test_bounds_prune_most_rows_of_clustered_data(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(0, 1000, (20, 32))[np.arange(4000) % 20] + rng.normal(
        0, 50, (4000, 32)
    )
    index = PivotIndex.build(vectors(spark, enumerate(points.astype(int).tolist())))
    block = Block(index.table.toArrow())
    *_, scored_count = block.search(
        block.ids[0], block.vectors[0], block.distances[:, 0], 10
    )
    assert scored_count < 600


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [2.0, 0.0]),
        (None, [1.0]),
    ]
    rows += enumerate(
        [None, [None, 1.0], [math.nan], [-math.inf], [1e30], [1e9]], start=3
    )
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    df = embeddings_df.withColumn("vector", quantise(col("embedding")))
    score = 512 * 1024 - 1024
    assert_same_rows(
        PivotIndex.build(df).top_k(df, 10), [(1, 1, 2, score), (2, 1, 1, score)]
    )


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert PivotIndex.build(empty_df).top_k(single_row_df, 3).collect() == []
    assert PivotIndex.build(single_row_df).top_k(empty_df, 3).collect() == []
