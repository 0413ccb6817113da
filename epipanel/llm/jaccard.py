"""Exact document self-join on the Jaccard similarity of word shingles.

Documents are blocked so that every similar pair shares a block (``shingle_sets``). Each block is
self-joined using a signature tree (``signature_trees``). A block that is too large for one task is
split into tiles, and a tree is built for each tile pair that could still change the result. No
candidate is ever dropped.

A document's shingle set holds its distinct sequences of ``shingle_words`` consecutive words, after
lowercasing A-Z and splitting on ASCII whitespace. A shorter document has a single shingle of all
its words. A null or blank text has an empty set and matches nothing. Columns other than ``doc_id``
and ``text`` are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from epipanel.llm.shingle_sets import build_shingle_sets
from epipanel.llm.signature_trees import SignatureTree
from epipanel.llm.stars import find_connected_components
from epipanel.llm.texts import iter_chunks
from epipanel.operators.grouping import repartition_across_cores
from epipanel.operators.joins import Join, left_join_skewed, left_join
from epipanel.operators.salting import salted_left_join
from epipanel.storage.workspace import materialise

TILE_SHINGLES = 300_000

# Each document counts as at least 1/N of a tile, which bounds the number of leaves per tree.
_MAX_TILE_DOCUMENTS = 300


class SimilarPairs(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into one class."""

    links: DataFrame
    members: DataFrame


def find_similar_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents share an edge if their similarity is at least ``similarity``. ``component_id`` is
    the minimum id in the connected component. Rows with a duplicate id are each compared by their
    own text and share a component. A row with a null id has no edges and a null component.
    """
    threshold = _parse_threshold(shingle_words, similarity)
    sets = materialise(build_shingle_sets(docs, shingle_words, threshold))
    members = _explode_blocks(sets, tile_shingles)
    tile_counts = materialise(members.groupBy("block").agg(_tile_count()))
    members = salted_left_join(members, tile_counts, ["block"])

    # Hash each document to two tiles of its block, which connects even a huge near-duplicate group
    # in linear time. Only pairs that remain unconnected need the all-pairs tile comparison.
    tile_ids = array(
        *(pmod(xxhash64("doc_id", lit(seed)), "tiles") for seed in range(2))
    )
    replicated = members.withColumn("cell", explode(array_distinct(tile_ids)))
    labels = _find_connected_components(
        replicated.withColumn("label", col("doc_id")), threshold
    )
    result = _relabel(
        sets.select("doc_id", "size", col("doc_id").alias("label")), labels
    )
    if not tile_counts.filter(col("tiles") > 1).isEmpty():
        oversized = members.filter(col("tiles") > 1).withColumn("label", col("doc_id"))
        oversized = _assign_parts(_relabel(oversized.drop("tiles"), labels))
        merged = _find_connected_components(
            _replicate_to_tile_pairs(oversized, threshold), threshold
        )
        result = _relabel(materialise(result), merged, salted_left_join)
    return result.select("doc_id", "size", "label").toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only rows with their component's minimum id or a null id, leaving them unchanged."""
    components = find_similar_components(docs, shingle_words, similarity)
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct sets; near-duplicates make the output quadratic.

    ``members`` maps each row's ``doc_id`` to a ``class_id``, the minimum id with the same set.
    ``links`` has ``left_id`` < ``right_id``, ``intersection`` and ``union`` for pairs of classes.
    """
    threshold = _parse_threshold(shingle_words, similarity)
    sets = materialise(build_shingle_sets(docs, shingle_words, threshold))
    may_have_duplicates = (col("unshared") == 0) & (size("blocks") > 0)
    sets = sets.withColumn("digest", when(may_have_duplicates, sha2("tokens", 256)))
    classes = sets.groupBy("digest").agg(F.min("doc_id").alias("label"))
    candidates = left_join_skewed(sets.filter(may_have_duplicates), classes, ["digest"])
    labelled = candidates.unionByName(
        sets.filter(~may_have_duplicates).withColumn("label", col("doc_id"))
    )
    members = _explode_blocks(
        labelled.filter(col("label") == col("doc_id")), tile_shingles
    )
    cells = _replicate_to_tile_pairs(_assign_parts(members), threshold)
    columns = ["left_id", "right_id", "intersection", "union"]
    edges = _traverse_cells(cells, threshold, SignatureTree.links, columns)
    return SimilarPairs(
        edges.filter(col("left_id") < col("right_id")).distinct(),
        labelled.select("doc_id", col("label").alias("class_id")),
    )


def _parse_threshold(shingle_words: int, similarity: float) -> Fraction:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must lie in (0, 1]"
        )
    return Fraction(similarity).limit_denominator()


def _explode_blocks(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per set and block, with ``load`` as the fraction of a tile the set uses."""
    load = greatest(col("size") / tile_shingles, lit(1 / _MAX_TILE_DOCUMENTS))
    # Decimal sums are order-independent, so a retried task computes the same tile count.
    decimal_load = least(load, lit(0.5)).cast("decimal(7, 6)")
    return sets.select(
        "*", explode("blocks").alias("block"), decimal_load.alias("load")
    ).drop("blocks")


def _tile_count() -> Column:
    return ceil(F.sum("load")).cast("long").alias("tiles")


def _assign_parts(members: DataFrame) -> DataFrame:
    """Give each label that fills a tile its own ``part`` of the block; other labels share one."""
    loads = members.groupBy("block", "label").agg(F.sum("load").alias("filled"))
    large_labels = loads.filter(col("filled") >= 1).select(
        "block", "label", array("label").alias("part")
    )
    with_parts = left_join_skewed(members, large_labels, ["block", "label"])
    return materialise(with_parts.withColumn("part", coalesce("part", array())))


def _replicate_to_tile_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each set to one ``cell`` per tile that its own tile must be compared with.

    This is the top level of a block's tree. A pair of parts is pruned if their size ranges rule out
    a match, and a part that is already connected is not compared with itself.
    """
    parts = members.groupBy("block", "part").agg(
        _tile_count(),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    other_parts = parts.select("block", struct(*parts.columns[1:]).alias("other"))
    passes_size_filter = least("largest", "other.largest") * threshold.denominator >= (
        greatest("smallest", "other.smallest") * threshold.numerator
    )
    needs_comparison = (col("part") != col("other.part")) | (size("part") == 0)
    part_pairs = parts.join(other_parts, "block").filter(
        passes_size_filter & needs_comparison
    )
    replicated = members.join(
        part_pairs.hint("rebalance"), ["block", "part"]
    ).withColumn("tile", explode(sequence(lit(0), col("other.tiles") - 1)))
    own_tile = struct("part", pmod(xxhash64("doc_id"), "tiles").alias("tile"))
    other_tile = struct("other.part", "tile")
    return replicated.withColumn(
        "cell", xxhash64(least(own_tile, other_tile), greatest(own_tile, other_tile))
    )


def _traverse_cells(
    cells: DataFrame,
    threshold: Fraction,
    traverse: Callable[[SignatureTree], Iterable[tuple[int, ...]]],
    columns: list[str],
) -> DataFrame:
    """Build a tree per block and cell, one at a time, and return the rows ``traverse`` yields."""

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        tables = (
            chunk.to_pydict().values() for chunk in iter_chunks(batches, "tokens")
        )
        rows = (row for table in tables for row in zip(*table))
        for _, cell in groupby(rows, lambda row: row[:2]):
            if len(sets := [row[2:] for row in cell]) > 1:
                yield from traverse(SignatureTree(sets, threshold))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_results(batches), 50_000):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)], columns
            )

    partitioned = repartition_across_cores(
        cells.select("block", "cell", "label", "size", "tokens"), "block", "cell"
    )
    schema = ", ".join(f"`{name}` long" for name in columns)
    return partitioned.sortWithinPartitions("block", "cell").mapInArrow(
        search_partition, schema
    )


def _find_connected_components(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each ``label`` that has an edge to the ``lowest`` label in its connected component."""
    return find_connected_components(
        _traverse_cells(cells, threshold, SignatureTree.components, ["leaf", "hub"])
    )


def _relabel(df: DataFrame, labels: DataFrame, join: Join = left_join) -> DataFrame:
    joined = join(df, labels, ["label"])
    return joined.withColumn("label", coalesce("lowest", "label")).drop("lowest")
