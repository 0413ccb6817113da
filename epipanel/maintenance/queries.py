"""Entry points for table maintenance jobs.

Rerun a job with the same output location to resume it or to apply another change feed. If no
location is given, the job starts from scratch in a new directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epipanel.maintenance import history
from epipanel.maintenance.backfill import MonthlyPanel, monthly_summary
from epipanel.operators.sizing import sized_shuffles, compute_summary
from epipanel.plans.cases import country_days
from epipanel.plans.panel import default_panel_path, read_panel, get_or_build_panel
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, CHANGE_FEEDS
from epipanel.storage.folders import create_table
from epipanel.storage.versioned import VersionedTable
from epipanel.storage.workspace import scratch_path


def cases_as_known_on(
    spark: SparkSession, source_dir: str, date: dt.date = dt.date(2021, 5, 23)
) -> DataFrame:
    """Return a point-in-time snapshot of the daily case counts as of the end of ``date``."""
    sources = Sources(spark, source_dir)
    return history.get_country_days_as_of(sources.cases, sources.revisions, date)


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the size and delay of revisions to each country's case counts."""
    sources = Sources(spark, source_dir)
    return history.compute_revision_impact(
        country_days(sources.cases), sources.revisions
    )


def backfill_panel_by_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the panel's monthly partitions (all by default) and return a summary per month."""
    panel = MonthlyPanel(spark, output_dir or scratch_path(spark, "monthly-panel"))
    panel.backfill(Sources(spark, source_dir), first_month, last_month, redo)
    return compute_summary(panel.read(), monthly_summary)
