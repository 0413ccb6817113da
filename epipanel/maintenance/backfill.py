"""Backfill the panel in monthly partitions that are committed, read and rebuilt independently.

Partitions are named by month, e.g. ``2020-03``. Rows with a null date go to the ``undated``
partition, which sorts after all months.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last_day, lit

from epipanel.functions.dates import month_start
from epipanel.operators.grouping import union_by_name
from epipanel.operators.sizing import sized_shuffles
from epipanel.plans.enrichment import PANEL, UNDATED, Enrichment, month_name
from epipanel.plans.panel import panel_table
from epipanel.sources.catalog import Sources
from epipanel.storage.folders import Folder
from epipanel.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

MONTHS_PER_BATCH = 6

_MONTH_PARTITION_PATTERN = re.compile(rf"[0-9]{{4}}-(0[1-9]|1[0-2])|{UNDATED}")


class MonthlyPanel:
    """A directory containing one versioned panel table per month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def piece(self, month: str) -> VersionedTable:
        """Return one month's partition, which any report can read as a standalone panel."""
        return panel_table(self.spark, f"{self.folder.path}/{month}")

    def months(self) -> list[str]:
        """List the completed months in order."""
        months = filter(_MONTH_PARTITION_PATTERN.fullmatch, self.folder.names())
        return [month for month in months if self.piece(month).exists()]

    def read(self) -> DataFrame:
        """Return the union of all completed partitions."""
        partition_dfs = [
            self.piece(month).read(PANEL.schema) for month in self.months()
        ]
        return union_by_name(partition_dfs or [self._no_rows()])

    def backfill(
        self,
        sources: Sources,
        first_month: str | None = None,
        last_month: str | None = None,
        overwrite: bool = False,
        months_per_batch: int = MONTHS_PER_BATCH,
    ) -> None:
        """Build the missing partitions from ``first_month`` to ``last_month``, inclusive.

        With ``overwrite``, completed partitions in the range are rebuilt too. Each batch scans the
        daily tables once, so an interruption loses at most ``months_per_batch`` months of work.
        """
        for bound in filter(None, (first_month, last_month)):
            if not _MONTH_PARTITION_PATTERN.fullmatch(bound):
                raise ValueError(
                    f"{bound!r} is neither a month like 2020-03 nor {UNDATED!r}"
                )
        completed = set(self.months())
        # Safe to collect: there is at most one row per calendar month.
        months_df = (
            sources.cases.select("date").distinct().select(month_name()).distinct()
        )
        candidates = {month for (month,) in months_df.collect()}
        candidates = candidates | completed if overwrite else candidates - completed
        pending = sorted(
            month
            for month in candidates
            if (first_month or month) <= month <= (last_month or month)
        )
        if not pending:
            return
        enrichment = Enrichment.of(sources)
        with sized_shuffles(self.spark, sources.daily_rows()):
            for start in range(0, len(pending), months_per_batch):
                self._build(
                    sources.cases, enrichment, pending[start : start + months_per_batch]
                )

    def _build(
        self, cases: DataFrame, enrichment: Enrichment, months: Sequence[str]
    ) -> None:
        log.info("building %s", ", ".join(months))
        month_filter = _build_month_filter(months)
        with self.folder.staging() as staging_dir:
            enrichment.on_dates(month_filter).write_in_order(
                cases.filter(month_filter), staging_dir, by_month=True
            )
            for month in months:
                partition_dir = staging_dir / f"month={month}"
                if partition_dir.exists():
                    self.piece(month).adopt(partition_dir)
                else:
                    self.piece(month).replace_all(self._no_rows())

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], PANEL.schema)


def monthly_summary(panel: DataFrame) -> DataFrame:
    """Count rows, countries, rows with a temperature and deduplicated confirmed cases per month."""
    reports_df = panel.groupBy("date", "country", "confirmed").agg(
        count("*").alias("panel_rows"), count("avg_temp").alias("weather_rows")
    )
    return reports_df.groupBy(month_start("date").alias("month")).agg(
        F.sum("panel_rows").alias("panel_rows"),
        count_distinct("country").alias("countries"),
        F.sum("weather_rows").alias("weather_rows"),
        F.sum("confirmed").alias("confirmed_total"),
    )


def _build_month_filter(months: Sequence[str]) -> Column:
    """Build a date range predicate for ``months`` that can be pushed down to Parquet scans."""
    date, predicate = col("date"), lit(False)
    for month in months:
        if month == UNDATED:
            predicate |= date.isNull()
        else:
            first_day = lit(f"{month}-01").cast("date")
            predicate |= date.between(first_day, last_day(first_day))
    return predicate
