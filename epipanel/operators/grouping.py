"""Aggregation helpers for tables with duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from epipanel.session import get_shuffle_partitions


def sum_deduplicated(
    df: DataFrame, by: Sequence[str], grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per ``by`` group after deduplicating on ``grain`` and the measures.

    This undoes the fan-out from one-to-many joins. Both steps use map-side partial aggregation,
    so no task receives a large group.
    """
    deduplicated = df.select(*by, *grain, *measures).distinct()
    return deduplicated.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def max_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``by`` group with the maximum non-null value of each of ``columns``."""
    return df.groupBy(*by).agg(*(F.max(name).alias(name) for name in columns))


def max_row_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per ``by`` group, comparing ``columns`` lexicographically."""
    return (
        df.groupBy(*by).agg(F.max(struct(*columns)).alias("_row")).select(*by, "_row.*")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_scalar_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row without a join."""
    unioned = union_by_name(aggregates)
    return max_per_group(unioned, [], unioned.columns)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before work that is CPU-heavy for its input size.

    Adaptive query execution sizes partitions by bytes alone and would coalesce them into too few.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
