"""Merge task-local components into global connected components.

Each task emits its components as star graphs, with an edge from each member to the component's
minimum id (the hub). A single aggregation assigns each id to its minimum hub. Only the edges between
hubs that share a member remain, and there are far fewer of those than documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from epipanel.operators.components import connected_components
from epipanel.operators.joins import left_join_skewed
from epipanel.operators.salting import salted_left_join
from epipanel.storage.workspace import materialise

# A single task processes this many edges in a second, whereas graph contraction takes dozens of shuffles.
MAX_TASK_LINKS = 100_000


class DisjointSets:
    """Union-find over integers, using each set's smallest member as its root."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, member: int) -> int:
        """Return the root (smallest member) of the set containing ``member``."""
        parents = self._parents
        while member in parents:
            parents[member] = parents.get(parents[member], parents[member])
            member = parents[member]
        return member

    def unite(self, a: int, b: int) -> None:
        """Merge the sets containing ``a`` and ``b``."""
        min_root, max_root = sorted([self.find(a), self.find(b)])
        if min_root != max_root:
            self._parents[max_root] = min_root

    def stars(self) -> list[tuple[int, int]]:
        """Return a (member, root) pair for every non-root member."""
        return [(member, self.find(member)) for member in self._parents]


def find_connected_components(
    star_edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Map each ``leaf`` and ``hub`` id (``label``) to the minimum id in its component (``lowest``)."""
    endpoints = materialise(star_edges).select(
        explode(array("leaf", "hub")).alias("label"), "hub"
    )
    edges = endpoints.distinct()
    parents = materialise(endpoints.groupBy("label").agg(F.min("hub").alias("parent")))
    cross_edges = left_join_skewed(edges, parents, ["label"]).filter(
        col("hub") != col("parent")
    )
    hub_edges = materialise(cross_edges.select("hub", "parent").distinct())
    fits_single_task = hub_edges.count() <= max_task_links
    roots = (
        _run_local_union_find(hub_edges)
        if fits_single_task
        else _contract_graph(hub_edges)
    )
    with_roots = left_join_skewed(parents, roots.toDF("parent", "root"), ["parent"])
    return materialise(
        with_roots.select("label", coalesce("root", "parent").alias("lowest"))
    )


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disjoint_sets = DisjointSets()
        for batch in batches:
            for edge in zip(*batch.to_pydict().values()):
                disjoint_sets.unite(*edge)
        if star_edges := disjoint_sets.stars():
            yield pa.record_batch(list(zip(*star_edges)), ["id", "root"])

    return edges.coalesce(1).mapInArrow(find_roots, "id long, root long")


def _contract_graph(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("hub", "parent")).alias("id"), "parent")
    components = materialise(connected_components(endpoints, "id", via="parent"))
    roots = components.groupBy("component").agg(F.min("id").alias("root"))
    return salted_left_join(components, roots, ["component"]).select("id", "root")
