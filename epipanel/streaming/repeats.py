"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicate rows, no matter how late they arrive.

    If a subset of columns uniquely identifies a row, pass it as ``key_columns`` to reduce state size.
    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so all duplicates
    of a row would be shuffled to one task. Each Arrow batch is deduplicated first to limit this skew.
    """
    return stream.mapInArrow(_distinct_per_batch, stream.schema).dropDuplicates(
        key_columns
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
