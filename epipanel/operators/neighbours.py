"""Distributed k-nearest-neighbour search without an all-pairs comparison.

The method follows the pivot-based join of Lu, Shen, Chen and Ooi (VLDB 2012), applied recursively:

1. Split each oversized cell by fitting pivots with k-means and assigning every point to the nearest
   one, until all cells are small. Cells thus adapt to the data density and have short boundaries.
2. Search each point's own cell to get a radius that contains its k nearest neighbours.
3. Probe the few other cells that lie within this radius.

Spark shuffles the points between cells. A task only compares a bounded chunk of points with the
pivots or members of one cell. Every window here has a top-N filter that Spark applies before the
shuffle, so no large cell or group of duplicate vectors ends up in a single task either.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.operators.grouping import repartition_across_cores
from epipanel.storage.workspace import checkpointed, materialise

CELL_SIZE = 4096

_MAX_PIVOTS = 256
# Pivots are fitted to a few samples of a cell, each sized to the largest window group limit that
# Spark applies before a shuffle. All points are then assigned to those pivots.
_SAMPLES = 4
_SAMPLE_SIZE = 1000
_K_MEANS_STEPS = 5
_CHUNK_KEYS = ("cell", "chunk")
_CHUNK_ROWS, _MATRIX_ROWS = 16_384, 1024
_ROUNDING_ERROR = 1e-12
_ASSIGNMENT_SCHEMA = (
    "id string, vector array<double>, home bigint, radius double, cell bigint"
)
_PIVOT_SCHEMA = "cell bigint, child bigint, vector array<double>, offset double"
_NEIGHBOUR_SCHEMA = "id string, neighbour string, distance double"

_Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``id``, ``neighbour``, Euclidean ``distance`` and ``rank`` for each point's k nearest.

    ``points`` has a unique string ``id`` and a ``vector``. With a ``reach`` of 1 the search is
    exact. A smaller value makes it approximate by limiting the total distance to all crossed cell
    boundaries to that fraction of the radius. In high dimensions this skips most probes with little
    loss of recall. Up to ``cell_size`` points fit in a single cell, so no neighbours are missed.
    Reported distances are always exact.
    """
    # Identical vectors can't be split across cells, so search only k + 1 representatives of each.
    points = checkpointed(points)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    search_points = checkpointed(
        points.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1)
    )
    duplicate_neighbours = search_points.where(col("copy") <= k).withColumnRenamed(
        "id", "neighbour"
    )
    duplicate_pairs = (
        points.join(search_points, "id", "left_anti")
        .join(duplicate_neighbours, "vector")
        .select("id", "neighbour", lit(0.0).alias("distance"))
    )
    candidates = _find_candidates(
        search_points.drop("copy"), k, reach, max(cell_size, (k + 1) ** 2)
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return (
        candidates.unionByName(duplicate_pairs)
        .withColumn("rank", rank)
        .where(col("rank") <= k)
    )


def _find_candidates(
    points: DataFrame, k: int, reach: float, cell_size: int
) -> DataFrame:
    """Return each point's k nearest neighbours within every cell that it probes."""
    root = lit(0).cast("bigint")
    assignments = points.withColumns(
        {"home": root, "radius": lit(np.inf), "cell": root}
    )
    levels = []
    while not (
        pivots := _fit_pivots(assignments, k, cell_size, seed=len(levels))
    ).isEmpty():
        levels.append(pivots)
        assignments = materialise(
            _apply_per_cell(
                assignments,
                pivots,
                partial(_assign_child_cells, k, 0.0),
                _ASSIGNMENT_SCHEMA,
            )
        )

    local_candidates = _apply_per_cell(
        assignments, assignments, partial(_nearest_in_cell, k), _NEIGHBOUR_SCHEMA
    )
    if not levels:
        return local_candidates
    local_candidates = materialise(local_candidates)
    bounds = local_candidates.groupBy("id").agg(
        when(count("*") == k, F.max("distance")).alias("bound")
    )
    initial_state = {
        "home": col("cell"),
        "radius": least("radius", "bound"),
        "cell": root,
    }
    probes = (
        assignments.join(bounds, "id", "left").withColumns(initial_state).drop("bound")
    )
    for pivots in levels:
        probes = _apply_per_cell(
            materialise(probes),
            pivots,
            partial(_assign_child_cells, k, reach),
            _ASSIGNMENT_SCHEMA,
        )
    cross_cell_probes = probes.where(col("cell") != col("home"))
    return local_candidates.unionByName(
        _apply_per_cell(
            cross_cell_probes,
            assignments,
            partial(_nearest_in_cell, k),
            _NEIGHBOUR_SCHEMA,
        )
    )


def _fit_pivots(assignments: DataFrame, k: int, cell_size: int, seed: int) -> DataFrame:
    """Fit pivots to distinct vectors sampled from each oversized cell, one per new ``child`` cell."""
    oversized_cells = (
        assignments.groupBy("cell").count().where(col("count") > cell_size)
    )
    sample_rank = dense_rank().over(
        Window.partitionBy("cell", "sample").orderBy("child")
    )
    sampled = (
        assignments.join(oversized_cells, "cell")
        .withColumn("child", xxhash64("vector", lit(seed)))
        .withColumn("sample", pmod("child", lit(_SAMPLES)))
        .withColumn("draw", sample_rank)
        .where(col("draw") <= max(_SAMPLE_SIZE, k + 1))
    )

    def fit_cell(sample: pa.Table) -> pa.Table:
        sample = sample.take(np.unique(sample["child"], return_index=True)[1])
        # Cell sizes vary, so target a third of the limit to leave few that need another split.
        num_pivots = max(
            min(sample["count"][0].as_py() * 3 // cell_size, _MAX_PIVOTS), k + 1
        )
        centroids, offsets = _k_means(
            _to_vector_matrix(sample), num_pivots, fewest=k + 1
        )
        pivot_ids = sample.select(["cell", "child"]).slice(0, len(centroids))
        return pivot_ids.append_column("vector", [centroids.tolist()]).append_column(
            "offset", [offsets]
        )

    return checkpointed(sampled.groupBy("cell").applyInArrow(fit_cell, _PIVOT_SCHEMA))


def _k_means(
    points: np.ndarray, num_clusters: int, fewest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of non-empty clusters and each one's distance to its nearest member."""
    centroids = trial = points[:num_clusters]
    offsets = np.zeros(len(centroids))
    for _ in range(_K_MEANS_STEPS + 1):
        nearest = _squared_distances(points, trial).argmin(axis=1)
        non_empty, labels = np.unique(nearest, return_inverse=True)
        if len(non_empty) < fewest:
            break
        centroids = trial[non_empty]
        offsets = np.full(len(non_empty), np.inf)
        np.minimum.at(
            offsets, labels, np.linalg.norm(points - centroids[labels], axis=1)
        )
        trial = np.array(
            [points[labels == label].mean(axis=0) for label in range(len(non_empty))]
        )
    return centroids, offsets


def _apply_per_cell(
    rows: DataFrame, members: DataFrame, kernel: _Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to bounded chunks of each cell's rows, cogrouped with the cell's members."""
    chunk_counts = rows.groupBy("cell").agg(
        ceil(count("*") / _CHUNK_ROWS).alias("chunks")
    )
    chunked = rows.join(chunk_counts, "cell").select(
        *rows.columns, pmod(xxhash64("id"), "chunks").alias("chunk")
    )
    replicated = members.join(chunk_counts, "cell").select(
        *(col(name).alias(name) for name in members.columns),
        explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
    )
    left, right = (
        repartition_across_cores(df, *_CHUNK_KEYS).groupBy(*_CHUNK_KEYS)
        for df in (chunked, replicated)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(chunk: pa.Table, cell_members: pa.Table) -> pa.Table:
        batches = (
            chunk.slice(offset, _MATRIX_ROWS)
            for offset in range(0, len(chunk) + 1, _MATRIX_ROWS)
        )
        results = (
            kernel(batch.drop_columns("chunk"), cell_members) for batch in batches
        )
        return pa.concat_tables(result.cast(arrow_schema) for result in results)

    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def _assign_child_cells(
    k: int, reach: float, rows: pa.Table, pivots: pa.Table
) -> pa.Table:
    """Assign each row to its nearest pivot's cell and to cells within ``reach`` times its radius."""
    if not len(rows) or not len(pivots):
        return rows
    centroids = _to_vector_matrix(pivots)
    sq_distances = _squared_distances(_to_vector_matrix(rows), centroids)
    nearest = sq_distances.argmin(axis=1)
    # Each pivot has a point within its offset, and at most one of these is the row itself.
    upper_bounds = np.sqrt(sq_distances) + pivots["offset"].to_numpy()
    radius = np.minimum(
        rows["radius"].to_numpy(), np.partition(upper_bounds, k, axis=1)[:, k]
    )
    # A cell lies entirely beyond the bisecting hyperplane between its pivot and the nearest pivot.
    pivot_distances = np.sqrt(_squared_distances(centroids, centroids))[nearest]
    excess = sq_distances - sq_distances.min(axis=1, keepdims=True)
    tolerance = _ROUNDING_ERROR * sq_distances.max(axis=1, keepdims=True)
    probe_mask = excess < reach * (2 * radius[:, None] * pivot_distances + tolerance)
    probe_mask[np.arange(len(rows)), nearest] = True
    row_idx, pivot_idx = np.nonzero(probe_mask)
    remaining_radius = radius[row_idx]
    if 0 < reach < 1:
        boundary_distance = excess[row_idx, pivot_idx] / np.maximum(
            2 * pivot_distances[row_idx, pivot_idx], np.finfo(float).tiny
        )
        remaining_radius = np.maximum(remaining_radius - boundary_distance / reach, 0)
    assignments = (
        rows.select(["id", "vector", "home"])
        .take(row_idx)
        .append_column("radius", pa.array(remaining_radius))
    )
    return assignments.append_column("cell", pivots["child"].take(pivot_idx))


def _nearest_in_cell(k: int, rows: pa.Table, members: pa.Table) -> pa.Table:
    """Return each row's k nearest neighbours among ``members``, excluding self-matches."""
    row_idx = member_idx = np.zeros(0, dtype=int)
    distance = np.zeros(0)
    if len(rows) and len(members):
        members = members.sort_by("id")
        query_vectors = _to_vector_matrix(rows)
        member_vectors = _to_vector_matrix(members)
        sq_distances = _squared_distances(query_vectors, member_vectors)
        self_idx = pc.index_in(rows["id"], members["id"]).fill_null(-1).to_numpy()
        sq_distances[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
        effective_k = min(k, len(members))
        row_idx = np.repeat(np.arange(len(rows)), effective_k)
        member_idx = np.argpartition(sq_distances, effective_k - 1, axis=1)[
            :, :effective_k
        ].ravel()
        row_idx, member_idx = np.compress(
            member_idx != self_idx[row_idx], [row_idx, member_idx], axis=1
        )
        distance = np.linalg.norm(
            query_vectors[row_idx] - member_vectors[member_idx], axis=1
        )
    return pa.table(
        {
            "id": rows["id"].take(row_idx),
            "neighbour": members["id"].take(member_idx),
            "distance": distance,
        }
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, shifting to a local origin for numerical stability."""
    points = points - others[0]
    others = others - others[0]
    sq_distances = points @ (-2 * others.T)
    sq_distances += (points**2).sum(axis=1)[:, None]
    sq_distances += (others**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)
