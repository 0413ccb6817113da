"""Deduplication and per-key aggregations of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from epipanel.explore.pairings import cases_by_test_entity
from epipanel.explore.rows import readings_with_city
from epipanel.functions.aggregates import latest_non_null, weighted_count_unless
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import max_row_per_group, sum_deduplicated
from epipanel.plans.cases import COUNTRY_DAY
from epipanel.plans.countries import populations
from epipanel.plans.weather import DRY, HOURS_PER_READING, parse_reading
from epipanel.sources.catalog import Sources


def distinct_case_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the case reports with exact duplicates removed."""
    return Sources(spark, source_dir).cases.distinct()


def entities_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct test entities (metric types) reported by each country."""
    return Sources(spark, source_dir).tests.select("country", "entity").distinct()


def total_tests_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum test counts by country and entity; the total is null if all counts are null."""
    by_entity = Sources(spark, source_dir).tests.groupBy("country", "entity")
    return by_entity.agg(F.sum("tests_performed").alias("tests"))


def mean_humidity_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean humidity for each city across all readings."""
    by_city = readings_with_city(spark, source_dir).groupBy("city")
    return by_city.agg(avg(parse_reading("humidity")).alias("humidity"))


def record_gust_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum gust speed for each city."""
    by_city = readings_with_city(spark, source_dir).groupBy("city")
    return by_city.agg(F.max(parse_reading("gust")).alias("max_gust"))


def rain_hours_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total hours of rain for each city across all readings."""
    by_city = readings_with_city(spark, source_dir).groupBy("city")
    return by_city.agg(
        weighted_count_unless(col("rain") == DRY, HOURS_PER_READING).alias("hours_rain")
    )


def total_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total population of all countries as a single row."""
    population_df = populations(Sources(spark, source_dir).lookup)
    return population_df.agg(F.sum("population").alias("population"))


def latest_life_expectancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest non-null life expectancy and its year for each country."""
    non_null_df = Sources(spark, source_dir).life_expectancy.filter(
        all_not_null("life_expectancy")
    )
    latest = latest_non_null(col("life_expectancy"), col("year"))
    return non_null_df.groupBy("country").agg(
        latest["value"].alias("life_expectancy"), latest["time"].alias("year")
    )


def leading_test_figure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest test count and its entity for each country and date."""
    tests_df = Sources(spark, source_dir).tests.filter(all_not_null("tests_performed"))
    return max_row_per_group(tests_df, COUNTRY_DAY, ["tests_performed", "entity"])


def cases_on_tested_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum cases by country for dates with a test count, deduplicating dates across entities."""
    tested_df = cases_by_test_entity(spark, source_dir).filter(
        all_not_null("tests_performed")
    )
    return sum_deduplicated(tested_df, ["country"], ["date"], ["confirmed"])
