"""Daily case and test counts, raw and aggregated to one value per country and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, sum_distinct, when

from epipanel.functions.dates import month_start, season_code, week_start, weekend_flag
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import max_per_group
from epipanel.operators.salting import reduce_skew_and_repartition

COUNTRY_DAY = ["country", "date"]


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the ``weekend`` flag and ``season`` code of each row's date."""
    return df.withColumns(
        {"weekend": weekend_flag("date"), "season": season_code("date")}
    )


def country_days(cases: DataFrame) -> DataFrame:
    """Return ``cases`` per country and date: the sum of the distinct counts reported for the day.

    Duplicates count once and negative corrections are included. Rows with a null country, date or
    count are dropped. The result has at most one row per country and day, which keeps per-country
    window partitions small even when the raw data is heavily skewed towards one country.
    """
    reported = cases.filter(all_not_null(*COUNTRY_DAY, "confirmed")).select(
        *COUNTRY_DAY, "confirmed"
    )
    return _sum_distinct_by_sort(
        reduce_skew_and_repartition(reported, "country", _sum_distinct_by_aggregate)
    )


def country_weeks(daily_cases: DataFrame) -> DataFrame:
    """Sum daily cases by country and Monday-to-Sunday week, and count the reported ``days``."""
    return daily_cases.groupBy("country", week_start("date").alias("week_start")).agg(
        count("*").cast("int").alias("days"), F.sum("cases").alias("cases")
    )


def country_months(daily_cases: DataFrame) -> DataFrame:
    """Sum daily cases by country and calendar month."""
    by_month = daily_cases.groupBy("country", month_start("date").alias("month"))
    return by_month.agg(F.sum("cases").alias("cases"))


def max_daily_tests(tests: DataFrame) -> DataFrame:
    """Return the maximum non-null test count across entities for each country and date."""
    reported = tests.filter(all_not_null(*COUNTRY_DAY, "tests_performed"))
    return max_per_group(reported, COUNTRY_DAY, ["tests_performed"])


def _sum_distinct_by_aggregate(reported: DataFrame) -> DataFrame:
    return reported.groupBy(COUNTRY_DAY).agg(
        sum_distinct("confirmed").alias("confirmed")
    )


def _sum_distinct_by_sort(reported: DataFrame) -> DataFrame:
    """Sum distinct counts per country and day with a single sort that downstream steps can reuse.

    The equivalent aggregation needs four hash tables, each holding nearly all of the task's rows.
    """
    ordered_window = Window.partitionBy(COUNTRY_DAY).orderBy("confirmed")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    confirmed = col("confirmed")
    previous = col("previous")
    return (
        reported.select(
            *COUNTRY_DAY,
            confirmed,
            lag(confirmed).over(ordered_window).alias("previous"),
        )
        .withColumn(
            "cases",
            F.sum(when(~confirmed.eqNullSafe(previous), confirmed)).over(full_window),
        )
        .filter(previous.isNull())
        .select(*COUNTRY_DAY, "cases")
    )
