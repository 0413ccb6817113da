"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hashed node among itself and its neighbours, then
merges nodes that share a label. This removes a constant fraction of the nodes regardless of graph
topology, so even a long chain needs only O(log n) iterations, each on a smaller graph. Neighbours
are aggregated rather than collected, so a high-degree node doesn't overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from epipanel.operators.joins import left_join_skewed
from epipanel.storage.workspace import materialise


def connected_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Label each distinct ``node`` with a ``component`` ID, which is the ID of one of its members.

    Nodes that share a value of ``via`` are connected, and connectivity is transitive.
    Neither column may be null.
    """
    representatives = links.groupBy(via).agg(F.min(node).alias("b"))
    star_edges = materialise(
        left_join_skewed(links, representatives, [via])
        .select(col(node).alias("a"), "b")
        .distinct()
    )
    edges = star_edges.filter(col("a") != col("b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialise(_min_neighbour_labels(edges, seed=len(mappings))))
        contracted = _remap_values(
            _remap_values(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = materialise(contracted.filter(col("a") != col("b")).distinct())

    labels = star_edges.select(col("a").alias("old"), col("a").alias("new")).distinct()
    # Compose in reverse order so that the smallest mappings are joined first.
    *earlier_mappings, composed = [labels, *mappings]
    for mapping in reversed(earlier_mappings):
        composed = _remap_values(mapping, "new", composed)
    return composed.toDF(node, "component")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("hash"), col(column).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("old"),
        least(sort_key("a"), sort_key("b")).alias("lower_end"),
    )
    return endpoints.groupBy("old").agg(F.min("lower_end")["node"].alias("new"))


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply an ``old`` to ``new`` mapping to ``column``, leaving unmapped values unchanged."""
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)
