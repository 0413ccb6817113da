"""Queries that read, write, filter and sort source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday, when

from epipanel.functions.arithmetic import MILLION
from epipanel.functions.dates import SATURDAY, SUNDAY
from epipanel.functions.predicates import all_not_null
from epipanel.functions.text import starts_with_ignore_case
from epipanel.plans.cases import country_days
from epipanel.plans.countries import SNAPSHOT_YEAR
from epipanel.plans.reports import DEFAULT_PREFIX
from epipanel.plans.weather import DAYTIME
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, TABLES
from epipanel.storage.folders import create_table
from epipanel.storage.workspace import scratch_path


def source_rows(
    spark: SparkSession, source_dir: str, table: str = CASES.name
) -> DataFrame:
    """Read one source table with its declared schema."""
    return Sources(spark, source_dir).read(TABLES[table])


def store_country_days(
    spark: SparkSession, source_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write one case count per country and day to a new table; fail if it already exists."""
    daily_cases = country_days(Sources(spark, source_dir).cases)
    return create_table(daily_cases, table_path or scratch_path(spark, "country-days"))


def economy_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """List yearly indicators with GDP in millions and the misspelled mortality column renamed."""
    return Sources(spark, source_dir).economies.select(
        "country",
        "year",
        (col("gdp") / MILLION).alias("gdp_millions"),
        "gini",
        col("mortaliy_under5").alias("mortality_under5"),
    )


def cases_without_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the case rows with a null confirmed count."""
    return (
        Sources(spark, source_dir)
        .cases.filter(col("confirmed").isNull())
        .drop("confirmed")
    )


def readings_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the weather readings with a non-null city."""
    return Sources(spark, source_dir).weather.filter(all_not_null("city"))


def economies_of_year(
    spark: SparkSession, source_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """List one year's economic indicators."""
    return Sources(spark, source_dir).economies.filter(col("year") == year)


def daytime_readings(
    spark: SparkSession, source_dir: str, start: str = DAYTIME[0], end: str = DAYTIME[1]
) -> DataFrame:
    """List the readings with a non-null city and a time between start and end, inclusive."""
    return readings_with_city(spark, source_dir).filter(col("time").between(start, end))


def cases_by_name_start(
    spark: SparkSession, source_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """List the case rows whose country name starts with the prefix (case-insensitive)."""
    return Sources(spark, source_dir).cases.filter(
        starts_with_ignore_case(col("country"), prefix)
    )


def weekend_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the case rows dated on a Saturday or Sunday."""
    return Sources(spark, source_dir).cases.filter(
        weekday("date").isin(SATURDAY, SUNDAY)
    )


def case_report_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each case row as new, none or correction; a null count gets a null label."""
    count = col("confirmed")
    label = (
        when(count > 0, "new").when(count == 0, "none").when(count < 0, "correction")
    )
    return Sources(spark, source_dir).cases.withColumn("kind", label)


def cases_in_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort the case rows (stored in arrival order) by date and country, with nulls first."""
    return Sources(spark, source_dir).cases.orderBy("date", "country")
