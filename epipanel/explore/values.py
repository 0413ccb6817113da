"""Row-level transformations of the source tables: parsing, name normalisation and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epipanel.functions.arithmetic import MILLION, rounded_ratio
from epipanel.functions.dates import season_code, weekend_flag
from epipanel.functions.text import recode, strip_unit
from epipanel.operators.salting import salted_left_join
from epipanel.plans.countries import CAPITAL_SPELLINGS, populations
from epipanel.plans.weather import UNITS, parse_reading
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import WEATHER


def weekend_marked_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a weekend flag to each test record."""
    return Sources(spark, source_dir).tests.withColumn("weekend", weekend_flag("date"))


def season_marked_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a season code to each test record."""
    return Sources(spark, source_dir).tests.withColumn("season", season_code("date"))


def readings_without_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weather readings with units stripped from their values."""
    stripped_cols = {
        column: strip_unit(col(column), unit) for column, unit in UNITS.items()
    }
    return Sources(spark, source_dir).weather.withColumns(stripped_cols)


def temperatures_and_gusts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each reading's temperature and gust speed as numbers."""
    return Sources(spark, source_dir).weather.select(
        *WEATHER.key,
        parse_reading("temp").alias("temp_c"),
        parse_reading("gust").alias("gust_kmh"),
    )


def humidity_percentages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each reading's humidity as an integer percentage."""
    humidity = parse_reading("humidity", "int")
    return Sources(spark, source_dir).weather.select(
        *WEATHER.key, humidity.alias("humidity_pct")
    )


def capital_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each capital with the city name used as its weather lookup key."""
    city = recode(col("capital_city"), CAPITAL_SPELLINGS).alias("city")
    return Sources(spark, source_dir).countries.select("country", "capital_city", city)


def rounded_densities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round each population density to 2 decimal places, half away from zero."""
    density = F.round("population_density", 2).alias("population_density")
    return Sources(spark, source_dir).countries.select("country", density)


def daily_tests_per_million(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add tests per million people to each test record, rounded to 2 decimal places."""
    sources = Sources(spark, source_dir)
    rate = rounded_ratio(col("tests_performed"), col("population"), MILLION)
    joined_df = salted_left_join(
        sources.tests, populations(sources.lookup), ["country"]
    )
    return joined_df.select(*sources.tests.columns, rate.alias("test_per_mil"))


def years_beyond_median_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return life expectancy minus median age for each country."""
    years = col("life_expectancy") - col("median_age_2018")
    return Sources(spark, source_dir).countries.select("country", years.alias("years"))
