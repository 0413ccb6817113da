"""Sorting, ranking and lag queries on country totals and daily cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, count, desc, desc_nulls_last, lag

from epipanel.operators.ordering import top_k, with_rank, with_row_number
from epipanel.operators.series import by_day
from epipanel.plans.cases import country_days
from epipanel.plans.reports import DEFAULT_TOP, country_totals
from epipanel.sources.catalog import Sources


def totals_largest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort countries by total cases in descending order, with nulls last."""
    totals = country_totals(Sources(spark, source_dir).cases)
    return totals.orderBy(desc_nulls_last("confirmed_total"), asc_nulls_last("country"))


def countries_numbered_by_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign 1-based row numbers to countries by descending total cases, breaking ties by name."""
    totals = country_totals(Sources(spark, source_dir).cases)
    sort_keys = [desc_nulls_last("confirmed_total"), asc_nulls_last("country")]
    return with_row_number(totals, "place", sort_keys)


def countries_ranked_by_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries by number of reported days; ties share a rank and leave a gap."""
    by_country = country_days(Sources(spark, source_dir).cases).groupBy("country")
    return with_rank(
        by_country.agg(count("*").alias("days")), "place", "days", descending=True
    )


def previous_day_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the case count from the country's previous reported day to each country-day."""
    daily_cases = country_days(Sources(spark, source_dir).cases)
    return daily_cases.withColumn(
        "previous_cases", lag("cases").over(by_day("country"))
    )


def largest_case_days(
    spark: SparkSession, source_dir: str, k: int = DEFAULT_TOP
) -> DataFrame:
    """Return the top k country-days by cases, breaking ties by country and then date."""
    daily_cases = country_days(Sources(spark, source_dir).cases)
    return top_k(daily_cases, "place", [desc("cases"), asc("country"), asc("date")], k)
