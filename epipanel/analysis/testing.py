"""Analyses of case counts relative to testing volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from epipanel.functions.arithmetic import percentage
from epipanel.functions.dates import week_start
from epipanel.operators.grouping import max_per_group
from epipanel.operators.joins import with_merge_join_hint
from epipanel.operators.series import as_of_join
from epipanel.plans.cases import COUNTRY_DAY, max_daily_tests


def compute_weekly_test_positivity(
    daily_cases: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return cases as a percentage of tests per country, test entity and week.

    Only days with both a case count and a test count above zero are included, so that days
    without test data do not inflate the positivity rate.
    """
    valid_tests = tests.filter(col("tests_performed") > 0)
    daily_tests = max_per_group(
        valid_tests, [*COUNTRY_DAY, "entity"], ["tests_performed"]
    )
    weekly_totals = (
        daily_tests.join(with_merge_join_hint(daily_cases), COUNTRY_DAY)
        .groupBy("country", "entity", week_start("date").alias("week_start"))
        .agg(
            count("*").cast("int").alias("days"),
            F.sum("cases").alias("cases"),
            F.sum("tests_performed").alias("tests"),
        )
    )
    return weekly_totals.withColumn(
        "positivity_perc", percentage(col("cases"), col("tests"))
    )


def join_tests_as_of(daily_cases: DataFrame, tests: DataFrame) -> DataFrame:
    """As-of join each country-day to the latest test count, adding its date and age in days."""
    joined = as_of_join(daily_cases, max_daily_tests(tests), ["country"], "test_date")
    return joined.withColumn("age_days", datediff("date", "test_date"))
