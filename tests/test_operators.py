"""Compare the generic operators with brute-force results across multiple partitions."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import ceil, col, floor

from epipanel.models.curves import SEARCH_RADIUS
from epipanel.operators.components import connected_components
from epipanel.operators.joins import prefilter
from epipanel.operators.neighbours import nearest_neighbours
from epipanel.session import create_small_dataframe
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def grouped_rows():
    """Return rows with sequential IDs, a skewed group, a null group, many ties and null values."""
    rng = random.Random(3)
    groups = ["crowded"] * 6 + ["other", None]
    rows = [
        (n, rng.choice(groups), rng.choice([None, 0, 0, *range(-9, 30)]))
        for n in range(500)
    ]
    return [*rows, (500, "single", 4), (501, "pair", 1), (502, "pair", 2)]


GROUPED_SCHEMA = "id int, grp string, value int"


def test_prefilter_broadcasts_only_within_max_keys(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert_same_rows(prefilter(df, keys_df, max_keys=3), keys_df)
    assert prefilter(df, keys_df, max_keys=2) is df


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = [f"n{number}" for number in random.Random(5).sample(range(1000), 261)]
    chain, star, (isolated,) = nodes[:200], nodes[200:260], nodes[260:]
    edges = [
        (node, f"link{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in star * 2] + [(isolated, chain[0])]
    edges_df = create_small_dataframe(spark, edges, "node string, via string")
    labels_df = connected_components(edges_df, "node", "via")
    members = {}
    for node, component in collect_rows(labels_df):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, [isolated]])
    )
    assert all(component in group for component, group in members.items())


def test_connected_components_scales_to_many_contraction_steps(spark):
    half = col("id") / 2
    chain_df = spark.range(100_000).select(
        floor(half).alias("node"), ceil(half).alias("via")
    )
    sizes_df = (
        connected_components(chain_df, "node", "via").groupBy("component").count()
    )
    assert [size for _, size in sizes_df.collect()] == [50_000]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def collect_neighbours(spark, vectors, k, **options):
    rows = [(f"{i:04d}", list(vector)) for i, vector in enumerate(vectors)]
    points_df = create_small_dataframe(spark, rows, "id string, vector array<double>")
    result_pdf = (
        nearest_neighbours(points_df, k, **options)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    return result_pdf.astype({"id": int, "neighbour": int})


def test_nearest_neighbours_are_exact_across_multiple_cell_levels(spark):
    rng = np.random.default_rng(2)
    duplicates = np.ones((400, 3))
    near_duplicates = 2 + rng.normal(size=(60, 3)) * 1e-12
    vectors = np.vstack(
        [rng.normal(size=(700, 3)), duplicates, near_duplicates, [[90, 90, 90]]]
    )
    result_pdf = collect_neighbours(spark, vectors, k=3, cell_size=16)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert not result_pdf.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(
        result_pdf.distance, distances[result_pdf.id, result_pdf.neighbour]
    )
    np.testing.assert_allclose(
        result_pdf.distance, np.sort(distances)[:, :3].ravel(), atol=1e-9
    )


def test_small_search_radius_has_high_recall_on_many_curves(spark):
    rng = np.random.default_rng(5)
    peaks, widths, heights = rng.uniform([0, 2, 0], [70, 8, 1], (12_000, 3, 1, 3)).T
    curves = (
        (heights * np.exp(-(((np.arange(70)[:, None, None] - peaks) / widths) ** 2)))
        .sum(1)
        .T
    )
    curves /= np.linalg.norm(curves, axis=1, keepdims=True)
    result_pdf = collect_neighbours(spark, curves, k=3, reach=SEARCH_RADIUS).query(
        "id < 500"
    )
    kth_distances = np.sqrt(2 - 2 * np.sort(curves[:500] @ curves.T)[:, -4])
    assert (result_pdf.distance <= kth_distances[result_pdf.id] + 1e-9).mean() > 0.98


@pytest.mark.parametrize(("points", "pairs"), [(0, 0), (1, 0), (3, 6)])
def test_nearest_neighbours_returns_all_pairs_when_k_exceeds_point_count(
    spark, points, pairs
):
    assert len(collect_neighbours(spark, np.eye(3)[:points], k=5)) == pairs
