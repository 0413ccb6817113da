"""Range-partition daily tables into tiles by date range and band (a range of country names).

A row's tile depends only on its date and country. Tiled tables are therefore co-partitioned and can
be joined and sorted without another shuffle, and country attributes are shuffled once per date
range instead of once per day. Reading the tiles by date and then by band yields sorted rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from epipanel.functions.dates import month_start
from epipanel.operators.salting import MIN_ROWS_PER_SALT
from epipanel.session import borrowed_settings, get_shuffle_partitions

TILE, RUN = "_tile", "_run"

TILE_ROWS = 2_000_000
BAND_NAMES = 128_000

_MIN_ROWS = 50_000
_SAMPLES_PER_BAND = 1000
_TILES_PER_SCAN = 4
# Attributes are replicated per date range, which only pays off with this many daily rows per name.
_ROWS_PER_NAME = 16
# Epoch days are 32-bit integers; this offset makes them positive and reserves 0 for null dates.
_DAY_OFFSET = 2**31 + 1


@dataclass(frozen=True)
class Tiling:
    """Lower bounds of the date ranges (epoch days) and bands (country names); nulls sort first."""

    days: Sequence[int]
    names: Sequence[str]

    @staticmethod
    def suits(row_count: int) -> bool:
        """Return whether the daily row count is large enough for more than one tile."""
        return row_count > min(TILE_ROWS, _MIN_ROWS)

    @classmethod
    def measure(cls, dates_df: DataFrame, names_df: DataFrame) -> Tiling:
        """Compute bounds that evenly split ``names_df`` by band and ``dates_df`` by date range.

        Collects one row count per calendar day and a sample of names per band to the driver.
        """
        name_bounds, num_bands = [], math.ceil(
            (name_count := names_df.count()) / BAND_NAMES
        )
        if num_bands > 1:
            sample_df = names_df.dropna().sample(
                min(1.0, _SAMPLES_PER_BAND * num_bands / name_count), seed=0
            )
            sample = sorted(name for (name,) in sample_df.collect()) or [""]
            name_bounds = sorted(
                {
                    sample[len(sample) * band // num_bands]
                    for band in range(1, num_bands)
                }
            )

        daily_counts = sorted(
            dates_df.dropna().groupBy(unix_date("date")).count().collect()
        )
        total_rows = sum(count for _, count in daily_counts)
        spark = dates_df.sparkSession
        replication_limit = (
            num_bands * total_rows // max(name_count * _ROWS_PER_NAME, 1)
        )
        max_useful_tiles = max(replication_limit, spark.sparkContext.defaultParallelism)
        min_tiles = min(
            get_shuffle_partitions(spark),
            total_rows // MIN_ROWS_PER_SALT,
            max_useful_tiles,
        )
        num_date_ranges = math.ceil(
            max(total_rows / TILE_ROWS, min_tiles, 1) / (len(name_bounds) + 1)
        )
        day_bounds, cumulative_rows = [], 0
        for day, count in daily_counts:
            if cumulative_rows * num_date_ranges >= total_rows * (len(day_bounds) + 1):
                day_bounds.append(day)
            cumulative_rows += count
        return cls(day_bounds, name_bounds)

    @property
    def bands(self) -> int:
        """The number of country name ranges."""
        return len(self.names) + 1

    @property
    def tiles(self) -> int:
        """The number of tiles, each processed by one task."""
        return (len(self.days) + 1) * self.bands

    def deal(self, daily_df: DataFrame, as_series: bool = False) -> DataFrame:
        """Repartition by tile and add an ID for each run of its rows contiguous in sort order.

        ``as_series`` first sorts each partition by country and date, which greatly improves
        shuffle compression.
        """
        date_bucket = _bucket_index(unix_date("date"), self.days)
        if as_series:
            # Spark optimises away a sort before a join unless there is a generator between them.
            sorted_df = daily_df.sortWithinPartitions("country", "date")
            bucketed_df = sorted_df.withColumn("_stretch", explode(array(date_bucket)))
            tiled_df = self._dealt(bucketed_df, col("_stretch")).drop("_stretch")
        else:
            tiled_df = self._dealt(daily_df, date_bucket)
        run_start = col("date") if self.names else month_start("date")
        day_key = coalesce(unix_date(run_start).cast("long") + _DAY_OFFSET, lit(0))
        return tiled_df.withColumn(RUN, day_key * self.tiles + col(TILE))

    def replicate(self, country_df: DataFrame) -> DataFrame:
        """Replicate each row to every tile in its band."""
        date_bucket = explode(sequence(lit(0), lit(len(self.days))))
        replicated_df = country_df.withColumn("_stretch", date_bucket)
        return self._dealt(replicated_df, col("_stretch")).drop("_stretch")

    def sortable_scans(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context manager that splits scans so each task sorts at most a few tiles."""
        min_partitions = self.tiles // _TILES_PER_SCAN
        scan_settings = {"spark.sql.files.minPartitionNum": min_partitions}
        needs_override = min_partitions > spark.sparkContext.defaultParallelism
        return borrowed_settings(spark, scan_settings if needs_override else {})

    def day_of(self, run_id: int) -> int | None:
        """Return the epoch day of a run's date or month start, or None for a null date."""
        return run_id // self.tiles - _DAY_OFFSET if run_id >= self.tiles else None

    def _dealt(self, df: DataFrame, date_bucket: Column) -> DataFrame:
        tile_id = date_bucket * self.bands + _bucket_index(col("country"), self.names)
        return df.withColumn(TILE, tile_id).repartitionById(self.tiles, TILE)


def _bucket_index(value: Column, bounds: Sequence, offset: int = 0) -> Column:
    """Count the sorted ``bounds`` that are <= ``value`` by binary search; nulls map to bucket 0."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    right = _bucket_index(value, bounds[middle + 1 :], offset + middle + 1)
    left = _bucket_index(value, bounds[:middle], offset)
    return when(value >= bounds[middle], right).otherwise(left)
