"""Entry point for source ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources import dumps


def load_dumps(
    spark: SparkSession, dump_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Load CSV dumps into typed tables and return per-column counts for reconciliation."""
    sources = dumps.load_dumps(spark, dump_dir, output_dir, "\r\n" if crlf else "\n")
    return dumps.column_counts(sources)
