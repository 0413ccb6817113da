"""Fact tables with exactly one row per country, or per country and day.

Unlike the panel they are safe to sum. Every source is reduced to one row per join key before it is
joined, so duplicate or conflicting rows never cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epipanel.functions.arithmetic import per_million, rounded_difference
from epipanel.operators.grouping import max_per_group, union_by_name
from epipanel.operators.joins import left_join_skewed, with_merge_join_hint
from epipanel.operators.salting import salted_join
from epipanel.plans import countries
from epipanel.plans.cases import (
    COUNTRY_DAY,
    country_days,
    max_daily_tests,
    with_calendar,
)
from epipanel.plans.reports import country_totals
from epipanel.plans.weather import DAILY_MEASURES, daily_weather
from epipanel.sources.catalog import Sources
from epipanel.storage.workspace import materialise

_PROFILE_INDICATORS = ["population_density", "median_age_2018"]
_ECONOMY_INDICATORS = ["gdp_per_cap", "gini", "mortality_under5"]
_LIFE_INDICATORS = ["life_expectancy_2015", "life_expectancy_difference"]
INDICATORS = [*_PROFILE_INDICATORS, *_ECONOMY_INDICATORS, *_LIFE_INDICATORS]


def country_day_facts(sources: Sources) -> DataFrame:
    """Return every country-day with its tests, incidence, calendar and the capital's weather.

    Missing values are null. The three daily tables are co-partitioned by country and date.
    """
    weather = country_weather(sources).select(*COUNTRY_DAY, *DAILY_MEASURES)
    days = (
        country_days(sources.cases)
        .join(with_merge_join_hint(max_daily_tests(sources.tests)), COUNTRY_DAY, "left")
        .join(with_merge_join_hint(weather), COUNTRY_DAY, "left")
    )
    return _with_rate_and_calendar(
        left_join_skewed(days, _places(sources), ["country"])
    ).select(
        *COUNTRY_DAY,
        "cases",
        "tests_performed",
        "population",
        "incidence",
        "weekend",
        "season",
        "capital_city",
        *DAILY_MEASURES,
    )


def country_weather(sources: Sources) -> DataFrame:
    """Return the capital's daily weather by country and date, with the country's population.

    The join is salted to spread a hot key (a capital shared by many countries) over several tasks.
    """
    weather = daily_weather(sources.weather).withColumnRenamed("city", "capital_city")
    capitals = materialise(_places(sources).dropna(subset="capital_city"))
    return salted_join(capitals, weather, ["capital_city"])


def days_with_weather(sources: Sources) -> DataFrame:
    """Return the rows of ``country_day_facts`` that have weather, without reading the tests."""
    days = with_merge_join_hint(country_days(sources.cases)).join(
        country_weather(sources), COUNTRY_DAY
    )
    return _with_rate_and_calendar(days)


def country_incidence(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return total cases and cases per million for each reporting country with a population."""
    totals = countries.populations(lookup).join(country_totals(cases), "country")
    incidence = per_million(col("confirmed_total"), col("population"))
    return totals.withColumn("incidence", incidence)


def country_facts(sources: Sources) -> DataFrame:
    """Return ``country_incidence`` with the seven development indicators."""
    incidence = country_incidence(sources.cases, sources.lookup)
    return incidence.join(country_indicators(sources), "country", "left")


def country_indicators(sources: Sources) -> DataFrame:
    """Return each indicator's maximum value in the panel, per case-table country."""
    gdp = countries.gdp_per_capita(sources.economies)
    profiles = max_per_group(
        sources.countries, ["country", "iso3"], _PROFILE_INDICATORS
    )
    economies = union_by_name([gdp, countries.latest_indicators(sources.economies)])
    economy_by_country = max_per_group(economies, ["country"], _ECONOMY_INDICATORS)
    enriched = left_join_skewed(profiles, economy_by_country, ["country"])
    max_by_iso3 = max_per_group(
        union_by_name([enriched, _life_indicators(sources.life_expectancy)]),
        ["iso3"],
        INDICATORS,
    )
    joined = left_join_skewed(
        countries.national_codes(sources.lookup), max_by_iso3, ["iso3"]
    )
    return max_per_group(joined, ["country"], INDICATORS)


def max_by_case_name(
    indicators: DataFrame, value: str, lookup: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Map ``value`` from the indicator tables' country names to the case table's via ISO3 code.

    Any other columns of ``indicators`` are kept as part of the grouping key. Each step from name
    to code to name deduplicates by taking the maximum, so duplicate rows never multiply in a join.
    """
    extra_keys = [name for name in indicators.columns if name not in ("country", value)]
    max_by_name = max_per_group(indicators, ["country", *extra_keys], [value])
    codes = profiles.select("country", "iso3").distinct()
    max_by_iso3 = max_per_group(
        max_by_name.join(codes, "country"), ["iso3", *extra_keys], [value]
    )
    mapped = max_by_iso3.join(countries.national_codes(lookup), "iso3")
    return max_per_group(mapped, ["country", *extra_keys], [value])


def country_wealth(sources: Sources) -> DataFrame:
    """Return ``population`` and ``gdp_per_cap`` as in ``country_facts``, without summing cases."""
    gdp = countries.gdp_per_capita(sources.economies)
    return (
        max_by_case_name(gdp, "gdp_per_cap", sources.lookup, sources.countries)
        .join(countries.populations(sources.lookup), "country")
        .join(sources.cases.select("country").distinct(), "country", "left_semi")
    )


def country_believers(
    sources: Sources, year: int = countries.SNAPSHOT_YEAR
) -> DataFrame:
    """Return one positive ``believers`` count per case-table country and non-null religion."""
    believer_counts = sources.religions.filter(
        (col("year") == year) & col("religion").isNotNull() & (col("population") > 0)
    ).select("country", "religion", col("population").alias("believers"))
    return max_by_case_name(
        believer_counts, "believers", sources.lookup, sources.countries
    )


def _places(sources: Sources) -> DataFrame:
    """Return each country's population and capital (the first alphabetically if it has several)."""
    capitals = (
        countries.capitals(sources.lookup, countries.profiles(sources.countries))
        .groupBy("country")
        .agg(F.min("capital_city").alias("capital_city"))
    )
    return capitals.join(countries.populations(sources.lookup), "country", "left")


def _with_rate_and_calendar(days: DataFrame) -> DataFrame:
    incidence = per_million(col("cases"), col("population"))
    return with_calendar(days).withColumn("incidence", incidence)


def _life_indicators(life_expectancy: DataFrame) -> DataFrame:
    """Return life expectancy indicators per ISO3 code; the gain is max end minus min start."""
    start_df = life_expectancy.filter(col("year") == countries.LIFE_START_YEAR)
    end_df = life_expectancy.filter(col("year") == countries.LIFE_END_YEAR)
    min_start = start_df.groupBy("country", "iso3").agg(
        F.min("life_expectancy").alias("start")
    )
    max_end = end_df.groupBy("country").agg(
        F.max("life_expectancy").alias("life_expectancy_2015")
    )
    gain = rounded_difference(col("life_expectancy_2015"), col("start"))
    joined = min_start.join(max_end, "country").withColumn(
        "life_expectancy_difference", gain
    )
    return max_per_group(joined, ["iso3"], _LIFE_INDICATORS)
