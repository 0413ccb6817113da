"""Country-level stages of the panel: names, population, economy, health and religion.

Joins use exact matches on names and codes, and null keys never match. Unless noted otherwise,
functions preserve duplicates, so a duplicate key in a source causes join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epipanel.functions.aggregates import latest_non_null
from epipanel.functions.arithmetic import (
    PERCENT,
    rounded_difference,
    rounded_per_capita,
    rounded_ratio,
)
from epipanel.functions.predicates import all_not_null
from epipanel.functions.text import recode
from epipanel.operators.grouping import max_per_group
from epipanel.operators.joins import Join, left_join, join_years

SNAPSHOT_YEAR = 2020
LIFE_START_YEAR = 1965
LIFE_END_YEAR = 2015

# Maps capital names in the country table to their spelling in the weather table.
CAPITAL_SPELLINGS = {
    "Athenai": "Athens",
    "Bruxelles [Brussel]": "Brussels",
    "Bucuresti": "Bucharest",
    "Helsinki [Helsingfors]": "Helsinki",
    "Kyiv": "Kiev",
    "Lisboa": "Lisbon",
    "Luxembourg [Luxemburg/L": "Luxembourg",
    "Praha": "Prague",
    "Roma": "Rome",
    "Wien": "Vienna",
    "Warszawa": "Warsaw",
}


def national_rows(lookup: DataFrame) -> DataFrame:
    """Return the country, ISO3 code and population of rows with a null province."""
    return lookup.filter(col("province").isNull()).select(
        "country", "iso3", "population"
    )


def national_codes(lookup: DataFrame) -> DataFrame:
    """Return distinct (country, iso3) pairs, dropping null countries but keeping null codes."""
    return (
        national_rows(lookup)
        .filter(all_not_null("country"))
        .select("country", "iso3")
        .distinct()
    )


def populations(lookup: DataFrame) -> DataFrame:
    """Return the maximum positive population among each country's national rows."""
    valid_df = national_rows(lookup).filter(
        all_not_null("country") & (col("population") > 0)
    )
    return max_per_group(valid_df, ["country"], ["population"])


def crosswalk(
    lookup: DataFrame, countries: DataFrame, join: Join = left_join
) -> DataFrame:
    """Map case-table names (``country1``) to indicator-table names (``country2``) by ISO3 code."""
    case_names = national_rows(lookup).select(col("country").alias("country1"), "iso3")
    indicator_names = countries.select("iso3", col("country").alias("country2"))
    return join(case_names, indicator_names, ["iso3"]).select(
        "country1", "iso3", "country2"
    )


def profiles(countries: DataFrame) -> DataFrame:
    """Return country attributes with capital names normalised to match the weather table."""
    return countries.select(
        "country",
        recode(col("capital_city"), CAPITAL_SPELLINGS).alias("capital_city"),
        "life_expectancy",
        "population_density",
        "median_age_2018",
        "iso3",
    )


def capitals(lookup: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct capitals of each country with a national row, or null if unknown."""
    capitals_by_code = profiles.select("iso3", "capital_city").distinct()
    return (
        national_codes(lookup)
        .join(capitals_by_code, "iso3", "left")
        .drop("iso3")
        .distinct()
    )


def latest_indicators(economies: DataFrame) -> DataFrame:
    """Return each country's latest non-null Gini and child mortality, with the year of each."""
    valid_df = economies.filter(
        col("gini").isNotNull() | col("mortaliy_under5").isNotNull()
    )
    gini = latest_non_null(col("gini"), col("year"))
    mortality = latest_non_null(col("mortaliy_under5"), col("year"))
    return valid_df.groupBy("country").agg(
        gini["value"].alias("gini"),
        gini["time"].alias("last_gini"),
        mortality["value"].alias("mortality_under5"),
        mortality["time"].alias("last_mortality_u5"),
    )


def gdp_per_capita(economies: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Return GDP per capita for ``year`` to 2 decimals, using the population in ``economies``."""
    per_capita = rounded_per_capita(col("gdp"), col("population"))
    return economies.filter(col("year") == year).select(
        "country", per_capita.alias("gdp_per_cap")
    )


def life_expectancy_change(
    life_df: DataFrame,
    start_year: int = LIFE_START_YEAR,
    end_year: int = LIFE_END_YEAR,
    join: Join = left_join,
) -> DataFrame:
    """Return life expectancy for both years and the difference, rounded to 2 decimals.

    The years are joined on country name. Countries with no row for ``start_year`` are excluded.
    """
    joined = join_years(
        life_df, ["country"], "life_expectancy", start_year, end_year, join
    )
    change = rounded_difference(
        col(f"life_expectancy_{end_year}"), col(f"life_expectancy_{start_year}")
    )
    return joined.withColumn("life_expectancy_difference", change)


def map_to_case_names(
    indicators: DataFrame, crosswalk_df: DataFrame, join: Join = left_join
) -> DataFrame:
    """Map ``country`` to its case-table name using the crosswalk; unmatched names become null."""
    name_mapping = crosswalk_df.select("country2", col("country1").alias("country"))
    renamed = indicators.withColumnRenamed("country", "country2")
    return join(renamed, name_mapping, ["country2"]).select(indicators.columns)


def religion_shares(
    religions: DataFrame,
    lookup: DataFrame,
    crosswalk_df: DataFrame,
    year: int = SNAPSHOT_YEAR,
    join: Join = left_join,
) -> DataFrame:
    """Return adherents in ``year`` as a percentage of national population, rounded to 2 decimals.

    ``crosswalk_df`` maps country names in the religion table to those in ``lookup``.
    """
    adherents = religions.filter(col("year") == year).select(
        "country", "religion", col("population").alias("rel_pop")
    )
    totals = national_rows(lookup).select(
        "country", col("population").alias("total_pop")
    )
    share = rounded_ratio(col("rel_pop"), col("total_pop"), PERCENT)
    return join(
        map_to_case_names(adherents, crosswalk_df, join), totals, ["country"]
    ).select(
        "country",
        "religion",
        share.alias("believer_percentage"),
        "rel_pop",
        "total_pop",
    )
