"""Entry points for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.sizing import compute_summary
from epipanel.plans.panel import get_or_build_panel
from epipanel.quality import audits, keys, readings
from epipanel.sources.catalog import Sources
from epipanel.storage.workspace import scratch_path


def validate_source_keys(
    spark: SparkSession, source_dir: str, offenders_path: str | None = None
) -> DataFrame:
    """Count null, duplicate and conflicting keys in each source, and write the offending rows."""
    offenders_path = offenders_path or scratch_path(spark, "key-offenders")
    return keys.validate_keys(Sources(spark, source_dir), offenders_path)


def type_weather_readings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse weather readings into numeric columns and write them, quarantining invalid rows."""
    output_dir = output_dir or scratch_path(spark, "readings")
    return readings.store_typed_readings(Sources(spark, source_dir).weather, output_dir)


def trusted_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate valid readings per city and day without double counting across stations."""
    return readings.trusted_daily_weather(Sources(spark, source_dir).weather)


def panel_completeness(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report the monthly completeness of each column in the stored panel."""
    panel = get_or_build_panel(Sources(spark, source_dir), panel_path)
    return compute_summary(panel, audits.panel_completeness)


def panel_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each country's join fan-out in the panel and how much it inflates a naive sum."""
    return audits.panel_fanout(Sources(spark, source_dir))


def country_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which panel joins have no match for each country."""
    return audits.country_links(Sources(spark, source_dir))


def province_population_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare national populations with the sums of their provinces."""
    return audits.province_populations(Sources(spark, source_dir).lookup)


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the missing date ranges in every case, test and weather time series."""
    sources = Sources(spark, source_dir)
    return audits.reporting_gaps(sources.cases, sources.tests, sources.weather)


def frequent_weather_cities(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find cities with over ``share`` of all readings, whose many stations inflate rain hours."""
    return audits.dominant_cities(Sources(spark, source_dir).weather, share)
