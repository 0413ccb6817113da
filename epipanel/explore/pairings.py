"""Exploratory joins and self-joins on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from epipanel.operators.grouping import combine_scalar_aggregates
from epipanel.operators.joins import with_merge_join_hint, join_years
from epipanel.operators.salting import salted_left_join
from epipanel.plans import countries
from epipanel.plans.cases import COUNTRY_DAY, country_days, max_daily_tests
from epipanel.sources.catalog import Sources


def cases_with_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join each case row to its country's population."""
    sources = Sources(spark, source_dir)
    return salted_left_join(
        sources.cases, countries.populations(sources.lookup), ["country"]
    )


def cases_with_daily_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join each case row to the maximum test count for its country and date."""
    sources = Sources(spark, source_dir)
    daily_tests = with_merge_join_hint(max_daily_tests(sources.tests))
    return salted_left_join(sources.cases, daily_tests, COUNTRY_DAY)


def cases_by_test_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join cases to tests on country and date, with one row per match as in the panel."""
    sources = Sources(spark, source_dir)
    return salted_left_join(
        sources.cases, with_merge_join_hint(sources.tests), COUNTRY_DAY
    )


def differing_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List countries whose code maps to a different or missing name in the country table."""
    sources = Sources(spark, source_dir)
    crosswalk = countries.crosswalk(
        sources.lookup.distinct(), sources.countries.distinct()
    )
    return crosswalk.filter(~col("country1").eqNullSafe(col("country2"))).distinct()


def economies_under_case_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map yearly indicators to the case table's country names; unmatched names are null."""
    sources = Sources(spark, source_dir)
    crosswalk = countries.crosswalk(sources.lookup, sources.countries)
    return countries.map_to_case_names(sources.economies, crosswalk)


def adherents_in_two_years(
    spark: SparkSession,
    source_dir: str,
    start: int = 2010,
    end: int = countries.SNAPSHOT_YEAR,
) -> DataFrame:
    """Compare adherent counts between two years for each country and religion."""
    religions = Sources(spark, source_dir).religions
    return join_years(religions, ["country", "religion"], "population", start, end)


def total_tests_with_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join each country's total tests to its population, the denominator for test rates."""
    sources = Sources(spark, source_dir)
    by_country = max_daily_tests(sources.tests).groupBy("country")
    totals = by_country.agg(F.sum("tests_performed").alias("tests"))
    return totals.join(countries.populations(sources.lookup), "country", "left")


def world_cases_and_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return global case and test totals as a single row."""
    sources = Sources(spark, source_dir)
    return combine_scalar_aggregates(
        country_days(sources.cases).agg(F.sum("cases").alias("cases")),
        max_daily_tests(sources.tests).agg(F.sum("tests_performed").alias("tests")),
    )


def days_above_country_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the days on which a country's cases exceeded its daily mean."""
    daily_cases = country_days(Sources(spark, source_dir).cases)
    means = daily_cases.groupBy("country").agg(avg("cases").alias("mean_cases"))
    return daily_cases.join(means, "country").filter(col("cases") > col("mean_cases"))
