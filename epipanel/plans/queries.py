"""Entry points for the panel, its intermediate stages and its reports.

Reports read the panel stored at ``panel_path``, building it first if it does not exist. If no path
is given, they share one panel per application and source directory, which ``build_panel`` rebuilds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.functions.predicates import all_not_null
from epipanel.operators.sizing import sized_shuffles, compute_summary
from epipanel.plans import cases, countries, facts, panel, reports, weather
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import PANEL_SOURCES
from epipanel.storage.workspace import scratch_path


def build_panel(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Build the wide panel from the eight sources and write it as a new table."""
    return panel.read_panel(
        spark, panel.store_panel(Sources(spark, source_dir), panel_path)
    )


def panel_all(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Read the full panel, building it first if needed."""
    return panel.get_or_build_panel(Sources(spark, source_dir), panel_path)


def run_sql(
    spark: SparkSession, source_dir: str, statement: str, panel_path: str | None = None
) -> DataFrame:
    """Register "panel" and each source table as temp views, then run a Spark SQL statement."""
    sources = Sources(spark, source_dir)
    panel.get_or_build_panel(sources, panel_path).createOrReplaceTempView(
        panel.PANEL.name
    )
    for table in PANEL_SOURCES:
        sources.read(table).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def cases_vs_weather(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report daily cases per million with the capital's weather."""
    return reports.cases_vs_weather(panel_all(spark, source_dir, panel_path))


def totals_per_million(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report each country's total cases and tests per million people."""
    return compute_summary(
        panel_all(spark, source_dir, panel_path), reports.totals_per_million
    )


def country_totals(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report each country's total cases."""
    return compute_summary(
        panel_all(spark, source_dir, panel_path), reports.country_totals
    )


def affected_share_ranking(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Rank all countries by the infected share of their population."""
    panel_df = panel_all(spark, source_dir, panel_path)
    with sized_shuffles(spark, panel_df.count()):
        return reports.affected_share_ranking(panel_df)


def top_countries(
    spark: SparkSession,
    source_dir: str,
    panel_path: str | None = None,
    k: int = reports.DEFAULT_TOP,
) -> DataFrame:
    """Report the ``k`` countries with the most cases."""
    top = compute_summary(
        panel_all(spark, source_dir, panel_path), partial(reports.top_countries, k=k)
    )
    return top.orderBy("conf_rank")


def daily_change(
    spark: SparkSession,
    source_dir: str,
    panel_path: str | None = None,
    prefix: str = reports.DEFAULT_PREFIX,
) -> DataFrame:
    """Report day-over-day changes in cases and tests for countries starting with ``prefix``."""
    return reports.daily_change(panel_all(spark, source_dir, panel_path), prefix)


def world_share(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report global cases, population and infected share."""
    return compute_summary(
        panel_all(spark, source_dir, panel_path), reports.world_share
    )


def share_vs_density(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report each country's infected share with its population density."""
    return compute_summary(
        panel_all(spark, source_dir, panel_path), reports.share_vs_density
    )


def cases_vs_development(
    spark: SparkSession, source_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Report each country's cases per million with GDP, age, inequality and health indicators."""
    return compute_summary(
        panel_all(spark, source_dir, panel_path), reports.cases_vs_development
    )


def daily_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every case row with its weekend flag and season."""
    return cases.with_calendar(Sources(spark, source_dir).cases)


def daily_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every daily test count with its test entity."""
    return Sources(spark, source_dir).tests


def national_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country code and population of every national row."""
    return countries.national_rows(Sources(spark, source_dir).lookup)


def country_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map country names between the lookup and countries tables by country code."""
    sources = Sources(spark, source_dir)
    return countries.crosswalk(sources.lookup, sources.countries)


def country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return country attributes, with capital names normalised to match the weather table."""
    return countries.profiles(Sources(spark, source_dir).countries)


def latest_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's latest non-null Gini coefficient and child mortality."""
    return countries.latest_indicators(Sources(spark, source_dir).economies)


def latest_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest Gini coefficient for each country that has one."""
    non_null_df = Sources(spark, source_dir).economies.filter(all_not_null("gini"))
    return countries.latest_indicators(non_null_df).select(
        "country", "gini", "last_gini"
    )


def latest_child_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest child mortality rate for each country that has one."""
    non_null_df = Sources(spark, source_dir).economies.filter(
        all_not_null("mortaliy_under5")
    )
    latest = countries.latest_indicators(non_null_df)
    return latest.select("country", "mortality_under5", "last_mortality_u5")


def gdp_per_capita(
    spark: SparkSession, source_dir: str, year: int = countries.SNAPSHOT_YEAR
) -> DataFrame:
    """Compute each country's GDP per capita for ``year``."""
    return countries.gdp_per_capita(Sources(spark, source_dir).economies, year)


def life_expectancy_change(
    spark: SparkSession,
    source_dir: str,
    start: int = countries.LIFE_START_YEAR,
    end: int = countries.LIFE_END_YEAR,
) -> DataFrame:
    """Compare each country's life expectancy between the ``start`` and ``end`` years."""
    return countries.life_expectancy_change(
        Sources(spark, source_dir).life_expectancy, start, end
    )


def religion_share(
    spark: SparkSession, source_dir: str, year: int = countries.SNAPSHOT_YEAR
) -> DataFrame:
    """Return each religion's share of the national population for ``year``."""
    sources = Sources(spark, source_dir)
    crosswalk = countries.crosswalk(sources.lookup, sources.countries)
    return countries.religion_shares(sources.religions, sources.lookup, crosswalk, year)


def daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate temperature, gusts, rain and humidity per city and day."""
    return weather.daily_weather(Sources(spark, source_dir).weather)


def daytime_temperature(
    spark: SparkSession,
    source_dir: str,
    start: str = weather.DAYTIME[0],
    end: str = weather.DAYTIME[1],
) -> DataFrame:
    """Return the mean temperature from ``start`` to ``end`` per city and day with such readings."""
    daytime = Sources(spark, source_dir).weather.filter(col("time").between(start, end))
    return weather.daily_weather(daytime, (start, end)).select(
        "date", "city", "avg_temp"
    )


def rain_hours(
    spark: SparkSession, source_dir: str, step: int = weather.HOURS_PER_READING
) -> DataFrame:
    """Return hours of rain per city and day, counting each rainy reading as ``step`` hours."""
    daily_df = weather.daily_weather(
        Sources(spark, source_dir).weather, hours_per_reading=step
    )
    return daily_df.select("date", "city", "hours_rain")


def peak_gust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum gust speed per city and day."""
    return daily_weather(spark, source_dir).select("date", "city", "max_gust")


def mean_humidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean humidity per city and day."""
    return daily_weather(spark, source_dir).select("date", "city", "humidity")


def country_day_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table with one row per country and day, which sums without double counting."""
    return facts.country_day_facts(Sources(spark, source_dir))


def country_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table with one row per country: total cases and development indicators."""
    return facts.country_facts(Sources(spark, source_dir))
