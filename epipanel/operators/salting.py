"""Skew detection and key salting.

Adaptive query execution splits skewed joins based on shuffle bytes. It misses duplicate rows, which
compress to almost nothing, and keys that only become large through join fan-out. This module
detects skewed keys by row count instead. Their rows are distributed across salt buckets, and the
matching rows on the other side are replicated for each bucket. All other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from epipanel.operators.joins import Join, inner_join, left_join
from epipanel.operators.sizing import is_large, compute_summary, estimate_task_count
from epipanel.session import get_shuffle_partitions, create_small_dataframe
from epipanel.storage.workspace import materialise

# A salt bucket with fewer rows than this isn't worth the task overhead.
MIN_ROWS_PER_SALT = 1000

# Buckets smaller than a task limit the imbalance when several hash to the same partition.
_SALTS_PER_TASK = 4

# Maps (source, key, shuffle partitions) to whether the key is skewed and the row count.
_SKEW_STATS_CACHE: dict[tuple, tuple[bool, int]] = {}
# Row counts by source, and hashes of skewed key values by (source, key, task count).
_ROW_COUNT_CACHE: dict[tuple, int] = {}
_SKEWED_KEYS_CACHE: dict[tuple, list[int]] = {}


@dataclass(frozen=True)
class Salting:
    """The skewed values of a join key, each with its number of salt buckets.

    If no values are skewed, ``parts`` is None and DataFrames are returned unchanged.
    """

    columns: Sequence[str]
    salt: str
    parts: DataFrame | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        salt_col: str = "_salt",
        partners: DataFrame | None = None,
    ) -> Salting:
        """Find keys whose row count, times their matches in ``partners``, exceeds the mean task load.

        There are fewer such keys than tasks, which bounds the data collected and broadcast.
        """
        key_hash = xxhash64(*columns)
        cost = col("count")
        key_counts = df.groupBy(key_hash.alias("_hash")).count()
        if partners is not None:
            fan_out = partners.groupBy(key_hash.alias("_hash")).agg(
                count("*").alias("factor")
            )
            key_counts = key_counts.join(fan_out, "_hash", "left")
            cost *= coalesce("factor", lit(1))
        (salt_counts,) = compute_salt_counts(key_counts, [(col("count"), cost)])
        return cls(columns, salt_col, salt_counts)

    def refined(self, df: DataFrame, columns: Sequence[str]) -> Salting:
        """Return the salting for a finer-grained key, which can be skewed only if this key is."""
        if self.parts is None or columns == self.columns:
            return replace(self, columns=columns)
        return self.measure(df, columns, self.salt)

    def carried_to(self, columns: Sequence[str], key_mapping: DataFrame) -> Salting:
        """Propagate the salt counts to ``columns`` that salted rows get from ``key_mapping``."""
        if self.parts is None:
            return replace(self, columns=columns)
        joined = key_mapping.join(self.parts, xxhash64(*self.columns) == col("_hash"))
        by_key = joined.groupBy(xxhash64(*columns).alias("_hash"))
        return replace(
            self, columns=columns, parts=by_key.agg(F.max("_parts").alias("_parts"))
        )

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if salting is needed."""
        return [*self.columns] if self.parts is None else [*self.columns, self.salt]

    @property
    def in_first_part(self) -> Column:
        """A predicate that selects exactly one copy of each replicated row."""
        return lit(True) if self.parts is None else col(self.salt) == 0

    def scatter(self, df: DataFrame, *row_id_cols: str) -> DataFrame:
        """Assign each row of a skewed key to one of its salt buckets."""
        return self._salted(df, pmod(F.hash(*row_id_cols), col("_parts")))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a skewed key across all of its salt buckets."""
        return self._salted(df, explode(sequence(lit(0), col("_parts") - 1)))

    def _salted(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        if self.parts is None:
            return df
        return (
            df.join(self.parts, xxhash64(*self.columns) == col("_hash"), "left")
            .fillna({"_parts": 1})
            .withColumn(self.salt, salt_expr)
            .drop("_hash", "_parts")
        )


def compute_salt_counts(
    key_counts: DataFrame, workloads: Sequence[tuple[Column, Column]]
) -> list[DataFrame | None]:
    """Return the ``Salting.parts`` for each workload from one table of counts per key ``_hash``.

    Each workload pairs the number of rows to distribute for a key with their processing cost.
    """
    spark = key_counts.sparkSession
    total_costs = key_counts.agg(
        array(*(F.sum(cost) for _, cost in workloads))
    ).scalar()

    def estimate_salt_count(index: int, row_count: Column, cost: Column) -> Column:
        num_tasks = try_divide(
            cost * get_shuffle_partitions(spark), col("totals")[index]
        )
        num_salts = least(
            num_tasks * _SALTS_PER_TASK, cost / MIN_ROWS_PER_SALT, row_count
        )
        return when(num_tasks > 1, num_salts.cast("int")).otherwise(1)

    salt_count_exprs = [
        estimate_salt_count(i, *workload) for i, workload in enumerate(workloads)
    ]
    skewed_keys = (
        key_counts.withColumn("totals", total_costs)
        .select("_hash", array(*salt_count_exprs).alias("parts"))
        .filter(array_max("parts") > 1)
        .collect()
    )
    salt_counts = [
        [(key, counts[i]) for key, counts in skewed_keys if counts[i] > 1]
        for i in range(len(workloads))
    ]
    schema = "_hash bigint, _parts int"
    return [
        broadcast(create_small_dataframe(spark, rows, schema)) if rows else None
        for rows in salt_counts
    ]


def repartition_unless_skewed(
    df: DataFrame, key: str, row_weight: int = 1
) -> DataFrame:
    """Repartition by ``key`` once for all downstream aggregates, windows and joins that include it.

    If the key is skewed enough to overload a task, ``df`` is returned unchanged. Each downstream
    step then runs its own shuffle, preceded by partial aggregation. Skew statistics are cached by
    query plan and input files, so jobs with the same source compute them only once. The partition
    count scales with the row count, with each row counted as ``row_weight`` narrow rows.
    """
    spark = df.sparkSession
    source_key = _source_cache_key(df)
    cache_key = source_key, key, get_shuffle_partitions(spark)
    if cache_key not in _SKEW_STATS_CACHE:
        _SKEW_STATS_CACHE[cache_key] = (
            Salting.measure(df, [key]).parts is not None,
            df.count(),
        )
    is_skewed, row_count = _SKEW_STATS_CACHE[cache_key]
    return df if is_skewed else _repartition_by_key(df, key, row_count * row_weight)


def reduce_skew_and_repartition(
    df: DataFrame, key: str, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate skewed keys, then repartition by ``key``, scaling partitions to the row count.

    A key is skewed if it has more than one task's share of the rows, so there are fewer skewed keys
    than tasks. ``pre_aggregate`` reduces each one to a few rows with the same columns.
    """
    source_key = _source_cache_key(df)
    key_hash = xxhash64(key)
    if source_key not in _ROW_COUNT_CACHE:
        _ROW_COUNT_CACHE[source_key] = df.count()
    row_count = _ROW_COUNT_CACHE[source_key]
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    if (cache_key := (source_key, key, num_tasks)) not in _SKEWED_KEYS_CACHE:
        exceeds_threshold = col("count") > max(
            row_count // num_tasks, MIN_ROWS_PER_SALT
        )
        skewed_counts = df.groupBy(key_hash).count().filter(exceeds_threshold)
        _SKEWED_KEYS_CACHE[cache_key] = [
            hash_value for hash_value, _ in skewed_counts.collect()
        ]
    if skewed_hashes := _SKEWED_KEYS_CACHE[cache_key]:
        is_skewed = key_hash.isin(skewed_hashes)
        df = df.filter(~is_skewed).unionByName(
            compute_summary(df.filter(is_skewed), pre_aggregate)
        )
    return _repartition_by_key(df, key, row_count)


def with_row_ids(stored: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID in read order, which distinguishes even exact duplicates.

    The DataFrame must come from storage rather than a shuffle, so that a task retried after an
    executor failure assigns the same IDs.
    """
    return stored.withColumn(id_col, monotonically_increasing_id())


def salted_join(
    stored: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    join_fn: Join = inner_join,
) -> DataFrame:
    """Join ``lookup`` to a stored table, salting its skewed keys.

    ``join_fn`` must not keep unmatched ``lookup`` rows, because some of them are replicated.
    """
    salting = Salting.measure(stored, keys[:1]).refined(stored, keys)
    salted = salting.scatter(with_row_ids(stored, "_row"), "_row")
    return join_fn(salted, salting.replicate(lookup), salting.keys).drop(
        "_row", salting.salt
    )


def salted_left_join(
    stored: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``salted_join``, but keep unmatched rows of ``stored``."""
    return salted_join(stored, lookup, keys, left_join)


def multiplying_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many left join, salting the keys that produce the most output rows."""
    left = materialise(left)
    right = materialise(right)
    salting = Salting.measure(left, keys, partners=right)
    salted = salting.scatter(with_row_ids(left, "_row"), "_row")
    # The output is much larger than the inputs, so stop Spark from sizing partitions by input size.
    repartitioned = salted.repartition(
        get_shuffle_partitions(left.sparkSession), *salting.keys
    )
    return repartitioned.join(salting.replicate(right), salting.keys, "left").drop(
        "_row", salting.salt
    )


def _source_cache_key(df: DataFrame) -> tuple[int, int]:
    return df.semanticHash(), hash(frozenset(df.inputFiles()))


def _repartition_by_key(df: DataFrame, key: str, row_count: int) -> DataFrame:
    if is_large(df.sparkSession, row_count):
        return df.repartition(estimate_task_count(df.sparkSession, row_count), key)
    return df.repartition(key)
