"""Shuffle partition sizing based on row counts.

A session's shuffle partition count is fixed, so as the data grows, each task's sorts and hash
tables grow until they spill. These helpers scale the number of tasks instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import borrowed_settings, get_shuffle_partitions
from epipanel.storage.workspace import materialise

# One task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
TASK_ROWS = 1_000_000

# Approximate input size of such a task, so adaptive query execution doesn't coalesce them again.
_TASK_BYTES = 16 * 1024**2


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for the given row count."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))


def is_large(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count could exceed ``TASK_ROWS`` per task under the session config."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows > TASK_ROWS * min(num_partitions, spark.sparkContext.defaultParallelism)


def sized_shuffles(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Return a context manager that sizes shuffles for the row count, coalescing small partitions.

    Spark then also removes each action's shuffle files when it finishes, rather than at the next
    garbage collection. RDD operations need those files for longer, so run them outside the block.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": estimate_task_count(
            spark, rows
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return borrowed_settings(spark, settings if is_large(spark, rows) else {})


def compute_summary(
    stored: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise a stored table. If it is large, materialise the result under ``sized_shuffles``."""
    spark = stored.sparkSession
    row_count = stored.count()
    if not is_large(spark, row_count):
        return summarise(stored)
    with sized_shuffles(spark, row_count):
        return materialise(summarise(stored))
