"""Validate the key constraints that the panel's joins assume but the sources do not enforce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import union_by_name
from epipanel.operators.joins import join_null_safe, prefilter
from epipanel.operators.sizing import sized_shuffles
from epipanel.session import run_concurrently
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import PANEL_SOURCES, Table
from epipanel.storage.folders import create_table

NULL_KEY = "null_key"
REPEATED_ROW = "repeated_row"
CONFLICTING_KEY = "conflicting_key"

# A null province marks a national row, so it is not a violation.
_OPTIONAL_KEY_COLUMNS = {"province"}


def suspect_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return all rows with a duplicate or null key, possibly with a few false positives.

    Only key hashes are shuffled, which avoids shuffling wide rows whose keys are valid.
    """
    hashed = rows.filter(~_has_null_key(table)).withColumn(
        "_key_hash", xxhash64(*table.key)
    )
    duplicate_hashes = hashed.groupBy("_key_hash").count().filter(col("count") > 1)
    candidates = prefilter(hashed, duplicate_hashes.select("_key_hash")).drop(
        "_key_hash"
    )
    return union_by_name([candidates, rows.filter(_has_null_key(table))])


def offending_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return each distinct row that violates a rule, as JSON, with its ``copies`` and ``rules``.

    Exact duplicates are combined map-side before the shuffle. Nulls compare as equal.
    """
    has_null_key = _has_null_key(table)
    distinct_rows = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    invalid_keys = (
        distinct_rows.groupBy(*table.key)
        .agg(F.sum("copies").alias("key_rows"))
        .filter((col("key_rows") > 1) | has_null_key)
    )
    violated_rules = array(
        when(has_null_key, NULL_KEY),
        when(col("copies") > 1, REPEATED_ROW),
        when(col("copies") < col("key_rows"), CONFLICTING_KEY),
    )
    return join_null_safe(distinct_rows, invalid_keys, table.key).select(
        lit(table.name).alias("table_name"),
        to_json(struct(*table.key)).alias("key"),
        to_json(struct(*rows.columns)).alias("row"),
        "copies",
        "key_rows",
        array_compact(violated_rules).alias("rules"),
    )


def validate_keys(sources: Sources, offenders_path: str) -> DataFrame:
    """Write the key violations of all panel sources, and return one row of counts per source."""
    sources.check()
    spark = sources.spark
    tables = [(sources.read(table), table) for table in PANEL_SOURCES]
    with sized_shuffles(spark, sources.daily_rows() + sources.weather.count()):
        candidates = run_concurrently(
            spark, [partial(suspect_rows, *pair) for pair in tables]
        )
        violations = create_table(
            union_by_name(map(offending_rows, candidates, PANEL_SOURCES)),
            offenders_path,
        )
    table_counts = [
        sources.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("size")
        )
        for table in PANEL_SOURCES
    ]
    row_count = F.max("size")
    null_key_count = when(array_contains("rules", NULL_KEY), col("copies")).otherwise(0)
    conflicting_key = when(array_contains("rules", CONFLICTING_KEY), col("key"))
    return (
        union_by_name([violations, *table_counts])
        .groupBy("table_name")
        .agg(
            row_count.alias("row_count"),
            F.sum(null_key_count).alias("null_key_rows"),
            coalesce(F.sum(col("copies") - 1), lit(0)).alias("repeated_rows"),
            count_distinct(conflicting_key).alias("conflicting_keys"),
            coalesce(F.max("key_rows"), least(row_count, lit(1))).alias(
                "largest_key_rows"
            ),
        )
    )


def _has_null_key(table: Table) -> Column:
    return ~all_not_null(
        *(name for name in table.key if name not in _OPTIONAL_KEY_COLUMNS)
    )
