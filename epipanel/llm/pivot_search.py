"""Exact top-k inner product search using a pivot distance table.

This is LAESA (Micó, Oncina and Vidal, 1994). By the triangle inequality, the distance between a
query and a row is at least the difference of their distances to any pivot. The largest difference
gives an upper bound on their score, since ``2 q·x = |q|² + |x|² - |q - x|²``. Rows are scored in
descending order of that bound, until it falls below the k-th best score.

Queries and rows are both partitioned into blocks, and a task searches one row block for one query
block. Neither side is collected or broadcast. Pruning is effective when the data is clustered or
has low intrinsic dimensionality, and saves almost nothing when it is uniformly distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from epipanel.llm import arrays
from epipanel.operators.grouping import repartition_across_cores
from epipanel.storage.workspace import materialise

# Inner products of vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 9e18
# Distances are stored as float32, so bounds are relaxed by more than its rounding error.
_TOLERANCE = 1e-6
_INITIAL_STEP_SIZE = 64
_MIN_BLOCK_SIZE = 1024


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if non-finite or out of range."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(embedding, quantise_component)


@dataclass(frozen=True)
class PivotIndex:
    """Index of integer vectors with precomputed pivot distances.

    Input DataFrames have ``vec_id`` and ``vector``; other columns are ignored. A row is skipped if
    its id, its vector or a component is null, or if its scores could overflow 64 bits. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. With
    no rows or no queries the result is empty.
    """

    pivots: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, num_pivots: int = 32, sample_rows: int = 2048
    ) -> PivotIndex:
        """Index every row. Pivots are picked from a sample, which affects speed but not results."""
        valid_df = _filter_valid_vectors(vectors)
        sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
        pivots = _select_farthest_pivots(
            _to_matrix(sample["vector"].combine_chunks()), num_pivots
        )
        return cls(pivots, materialise(_with_pivot_distances(valid_df, pivots)))

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int = 32_768,
        block_queries: int = 8_192,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` rows.

        The row with the query's own id is excluded, and ties are broken by ascending ``vec_id``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        indexed_queries = materialise(
            _with_pivot_distances(_filter_valid_vectors(queries), self.pivots)
        )
        row_count = self.table.count()
        cores = queries.sparkSession.sparkContext.defaultParallelism
        row_blocks = max(
            row_count // block_rows + 1, min(cores, row_count // _MIN_BLOCK_SIZE)
        )
        query_blocks = indexed_queries.count() // block_queries + 1

        def group_by_cell(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_col: str,
            num_other_blocks: int,
        ):
            bucketed = df.withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks)))
            replicated = bucketed.withColumn(
                other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            return repartition_across_cores(
                replicated, "row_block", "query_block"
            ).groupBy("row_block", "query_block")

        grouped_rows = group_by_cell(
            self.table, "row_block", row_blocks, "query_block", query_blocks
        )
        cells = group_by_cell(
            indexed_queries, "query_block", query_blocks, "row_block", row_blocks
        ).cogroup(grouped_rows)
        candidates = cells.applyInArrow(
            lambda cell_queries, cell_rows: _search_cell(cell_queries, cell_rows, k),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


class Block:
    """A block of index rows as matrices, with vectors padded to at least ``width`` components."""

    def __init__(self, rows: pa.Table, width: int = 0) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"].combine_chunks(), width)
        self.distances = np.ascontiguousarray(
            _to_matrix(rows["distances"].combine_chunks()).T
        )
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        self._farthest = float(self.distances.max(initial=0))

    def search(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of a query's top ``k`` rows, and the number of rows scored."""
        min_distances = (
            np.abs(self.distances - distances[:, None]).max(axis=0).astype(float)
        )
        min_distances = np.maximum(
            min_distances - _TOLERANCE * (self._farthest + distances.max()), 0
        )
        squared_norm_sums = self.squares + np.square(vector, dtype=float).sum()
        upper_bounds = (squared_norm_sums * (1 + _TOLERANCE) - min_distances**2) / 2
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]

        ids, scores = np.empty((2, 0), np.int64)
        num_scored, threshold = 0, np.iinfo(np.int64).min
        while num_scored < len(order) and upper_bounds[order[num_scored]] >= threshold:
            batch = order[num_scored : max(_INITIAL_STEP_SIZE, 2 * num_scored)]
            new_scores = self.vectors.take(batch, axis=0) @ vector
            is_candidate = new_scores >= threshold
            ids = np.append(ids, self.ids[batch[is_candidate]])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort([ids, -scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(batch)
            if len(top_indices) == k:
                threshold = scores[-1]
        return ids, scores, num_scored


def _search_cell(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        width = max(
            _max_list_length(table["vector"].combine_chunks())
            for table in (queries, rows)
        )
        query_block = Block(queries, width)
        row_block = Block(rows, width)
        for query_id, vector, distances in zip(
            query_block.ids, query_block.vectors, query_block.distances.T
        ):
            ids, scores, _ = row_block.search(query_id, vector, distances, k)
            results.append([np.full(len(ids), query_id), ids, scores])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed.where(col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))


def _with_pivot_distances(valid_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            padded = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
            distances = np.column_stack(
                [_euclidean_distances(vectors, pivot) for pivot in padded]
            )
            offsets = np.arange(len(batch) + 1) * len(pivots)
            column = arrays.build_list_array(
                distances.astype(np.float32).ravel(), offsets
            )
            yield batch.append_column("distances", column)

    deduplicated = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated.mapInArrow(
        append_distances, "vec_id long, vector array<long>, distances array<float>"
    )


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = _euclidean_distances(sample, pivots[0])
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, _euclidean_distances(sample, pivots[-1])
        )
    return np.array(pivots)


def _euclidean_distances(vectors: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    deltas = vectors - pivot
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _max_list_length(lists: pa.ListArray) -> int:
    return int(arrays.unpack_list_array(lists)[1].max(initial=0))


def _to_matrix(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    values, lengths = arrays.unpack_list_array(lists)
    has_value = np.arange(max(width, _max_list_length(lists))) < lengths[:, None]
    matrix = np.zeros(has_value.shape, values.type.to_pandas_dtype())
    matrix[has_value] = values.to_numpy()
    return matrix
