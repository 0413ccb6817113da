"""Entry points for the streaming jobs.

Each job reads unprocessed source files, updates the table at ``table_path`` and returns it.
Rerun a job with the same path to resume from its checkpoint, or set ``poll_seconds`` to keep it
running. If no path is given, the job starts from scratch in a new directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans.countries import populations
from epipanel.plans.enrichment import Enrichment
from epipanel.plans.weather import daily_weather
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, REVISIONS, TESTS, WEATHER
from epipanel.storage.versioned import VersionedTable
from epipanel.storage.workspace import scratch_path
from epipanel.streaming import cases, revisions
from epipanel.streaming.runner import Flow, run


def stream_panel_append(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally append incoming case rows to the panel table."""
    sources = Sources(spark, source_dir)
    path = table_path or scratch_path(spark, "panel")
    flow = cases.panel_append(sources.stream(CASES), Enrichment.of(sources), path)
    return run(flow, poll_seconds=poll_seconds)


def stream_daily_weather(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain one weather row per city and day, updating it when late readings arrive."""
    daily_df = daily_weather(Sources(spark, source_dir).stream(WEATHER))
    table = VersionedTable(
        spark, table_path or scratch_path(spark, "weather"), ["date", "city"]
    )
    return run(Flow(daily_df, table), poll_seconds=poll_seconds)


def stream_country_totals(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain total cases per country, counting duplicate reports once."""
    path = table_path or scratch_path(spark, "totals")
    flow = cases.country_totals(Sources(spark, source_dir).stream(CASES), path)
    return run(flow, poll_seconds=poll_seconds)


def stream_cases_with_tests(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join the case and test streams on country and day, regardless of arrival order."""
    sources = Sources(spark, source_dir)
    path = table_path or scratch_path(spark, "cases-with-tests")
    flow = cases.cases_with_tests(sources.stream(CASES), sources.stream(TESTS), path)
    return run(flow, poll_seconds=poll_seconds)


def stream_incidence_alerts(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain alerts for countries whose weekly incidence turns high, updated for late data."""
    sources = Sources(spark, source_dir)
    path = table_path or scratch_path(spark, "alerts")
    flow = cases.incidence_alerts(
        sources.stream(CASES), populations(sources.lookup), path
    )
    return run(flow, poll_seconds=poll_seconds)


def stream_latest_revisions(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest revision for each revised day and quarantine invalid revisions."""
    stream = Sources(spark, source_dir).stream(REVISIONS)
    flow = revisions.latest_revisions(
        stream, table_path or scratch_path(spark, "revised-days")
    )
    return run(
        flow, revisions.invalid_revisions(stream, flow.table), poll_seconds=poll_seconds
    )


def stream_revision_bursts(
    spark: SparkSession,
    source_dir: str,
    table_path: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each country's revisions into bursts."""
    path = table_path or scratch_path(spark, "bursts")
    flow = revisions.revision_bursts(Sources(spark, source_dir).stream(REVISIONS), path)
    return run(flow, poll_seconds=poll_seconds)
