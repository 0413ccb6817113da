"""Standard reports over the panel.

The panel repeats each case row per test entity and religion, so every report first deduplicates on
the columns it needs. Nulls compare as equal, and rows with a null country form a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lag

from epipanel.functions.arithmetic import MILLION, PERCENT, rounded_ratio
from epipanel.functions.text import starts_with_ignore_case
from epipanel.operators.grouping import (
    combine_scalar_aggregates,
    max_per_group,
    union_by_name,
    sum_deduplicated,
)
from epipanel.operators.joins import join_null_safe, split_by_keys
from epipanel.operators.ordering import top_k, with_row_number
from epipanel.operators.series import by_day
from epipanel.storage.workspace import materialise

DEFAULT_PREFIX = "cze"
DEFAULT_TOP = 10

DEVELOPMENT_COLUMNS = [
    "gdp_per_cap",
    "median_age_2018",
    "gini",
    "last_gini",
    "mortality_under5",
    "last_mortality_u5",
    "life_expectancy_2015",
    "life_expectancy_difference",
]


def cases_vs_weather(panel: DataFrame) -> DataFrame:
    """Return distinct daily case rates with the capital's weather, excluding null temperatures."""
    return (
        panel.filter(col("avg_temp").isNotNull())
        .select(
            "date",
            "country",
            "conf_per_mil",
            "avg_temp",
            "max_gust",
            "hours_rain",
            "humidity",
        )
        .distinct()
    )


def totals_per_million(panel: DataFrame) -> DataFrame:
    """Return total cases and tests per million for each distinct (country, population) pair.

    Cases and tests are deduplicated together, so a day with two different test counts has its
    cases counted twice. ``country_totals`` returns cases without this double counting.
    """
    totals = sum_deduplicated(
        panel, ["country"], ["date"], ["confirmed", "tests_performed"]
    )
    populations = panel.select("country", "population").distinct()
    population = col("population")
    return populations.join(totals, "country", "left").select(
        "country",
        rounded_ratio(col("confirmed"), population, MILLION).alias("conf_per_mil"),
        rounded_ratio(col("tests_performed"), population, MILLION).alias(
            "tests_per_mil"
        ),
    )


def country_totals(panel: DataFrame) -> DataFrame:
    """Return each country's total cases, deduplicated on date and case count."""
    totals = sum_deduplicated(panel, ["country"], ["date"], ["confirmed"])
    return totals.withColumnRenamed("confirmed", "confirmed_total")


def affected_share_ranking(panel: DataFrame) -> DataFrame:
    """Rank all countries by cases as a rounded percentage of population, breaking ties by name."""
    totals = sum_deduplicated(panel, ["country", "population"], ["date"], ["confirmed"])
    share = rounded_ratio(col("confirmed"), col("population"), PERCENT)
    shares = totals.select(
        "country", "confirmed", "population", share.alias("affected_population_perc")
    )
    order = [
        desc_nulls_last("affected_population_perc"),
        asc_nulls_last("country"),
        asc_nulls_last("population"),
    ]
    ranked = with_row_number(shares, "affected_rank", order).orderBy("affected_rank")
    return ranked.select(col("affected_rank").cast("int"), *shares.columns)


def top_countries(panel: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return the top ``k`` countries by total cases in rank order, breaking ties by name."""
    totals = sum_deduplicated(panel, ["country"], ["date"], ["confirmed"])
    order = [desc_nulls_last("confirmed"), asc_nulls_last("country")]
    return top_k(totals, "conf_rank", order, k)


def daily_change(panel: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return daily cases and tests with their changes since the previous reported day.

    Changes are computed separately for each country whose name starts with ``prefix``
    (case-insensitive). If a day has multiple values, the maximum is used.
    """
    filtered = panel.filter(
        col("date").isNotNull() & starts_with_ignore_case(col("country"), prefix)
    )
    daily_df = max_per_group(
        filtered, ["country", "date"], ["confirmed", "tests_performed"]
    )
    window = by_day("country")
    return daily_df.select(
        "country",
        "date",
        "confirmed",
        (col("confirmed") - lag("confirmed").over(window)).alias("conf_diff"),
        "tests_performed",
        (col("tests_performed") - lag("tests_performed").over(window)).alias(
            "tests_diff"
        ),
    )


def world_share(panel: DataFrame) -> DataFrame:
    """Return one row with total cases as a percentage of the panel countries' total population.

    Cases from countries with a null population are still included.
    """
    cases = sum_deduplicated(panel, [], ["date", "country"], ["confirmed"])
    population = sum_deduplicated(panel, [], ["country"], ["population"])
    totals = combine_scalar_aggregates(
        cases.toDF("world_confirmed"), population.toDF("world_population")
    )
    share = rounded_ratio(col("world_confirmed"), col("world_population"), PERCENT)
    return totals.withColumn("affected_perc", share)


def share_vs_density(panel: DataFrame) -> DataFrame:
    """Return each country's infected share, rounded to a whole percent, and population density."""
    totals = _case_totals_by_attributes(panel, ["population", "population_density"])
    share = rounded_ratio(col("confirmed"), col("population"), PERCENT, digits=0)
    return totals.select(
        "country",
        "confirmed",
        "population",
        share.alias("affected_population_perc"),
        "population_density",
    )


def cases_vs_development(panel: DataFrame) -> DataFrame:
    """Return each country's total cases per million with its development indicators."""
    totals = _case_totals_by_attributes(panel, ["population", *DEVELOPMENT_COLUMNS])
    rate = rounded_ratio(col("confirmed"), col("population"), MILLION)
    return totals.select("country", rate.alias("conf_per_mil"), *DEVELOPMENT_COLUMNS)


def _case_totals_by_attributes(
    panel: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each country's distinct attribute sets, joined to its total cases.

    For a country with multiple sets, the total on every row counts its cases once per set. Only
    these countries shuffle the attribute columns with their daily rows; for all others the
    attributes are constant and do not affect deduplication.
    """
    attribute_sets = materialise(panel.select("country", *attributes).distinct())
    multi_set_keys = (
        attribute_sets.groupBy("country")
        .count()
        .filter(col("count") > 1)
        .select("country")
    )
    multi_set_df, single_set_df = split_by_keys(panel, multi_set_keys)
    totals = union_by_name(
        sum_deduplicated(df, ["country"], ["date", *grain], ["confirmed"])
        for df, grain in [(multi_set_df, attributes), (single_set_df, [])]
    )
    return join_null_safe(attribute_sets, totals, ["country"])


REPORTS = (
    cases_vs_weather,
    totals_per_million,
    country_totals,
    affected_share_ranking,
    top_countries,
    daily_change,
    world_share,
    share_vs_density,
    cases_vs_development,
)
