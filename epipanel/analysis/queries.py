"""Entry points for the descriptive analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.analysis import comparisons, development, series, testing, weather
from epipanel.plans import facts
from epipanel.plans.cases import country_days
from epipanel.plans.countries import populations
from epipanel.plans.weather import daily_weather
from epipanel.sources.catalog import Sources


def cumulative_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's cumulative cases and the days since its outbreak began."""
    return series.cumulative_cases(*_load_days_and_populations(spark, source_dir))


def rolling_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's rolling 7-day mean and 14-day cases per million."""
    return series.rolling_incidence(*_load_days_and_populations(spark, source_dir))


def weekly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's week-over-week case growth and doubling time."""
    return series.weekly_growth(_load_country_days(spark, source_dir))


def case_waves(
    spark: SparkSession,
    source_dir: str,
    high_incidence: int = series.HIGH_WEEKLY_INCIDENCE,
) -> DataFrame:
    """Detect sustained periods of high weekly incidence in each country."""
    return series.case_waves(
        *_load_days_and_populations(spark, source_dir), high_incidence
    )


def case_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag daily counts that are likely reporting backlogs or corrections."""
    return series.case_spikes(_load_country_days(spark, source_dir))


def absorb_negative_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redistribute negative case counts over the preceding days."""
    return series.absorb_negative_corrections(_load_country_days(spark, source_dir))


def world_daily_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return global cases, incidence and the country with the most cases for each day."""
    return comparisons.world_daily_curve(*_load_days_and_populations(spark, source_dir))


def monthly_country_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries by monthly cases per million, with the month-over-month rank change."""
    return comparisons.monthly_country_ranks(
        *_load_days_and_populations(spark, source_dir)
    )


def calendar_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cases by country, season and weekend, including all subtotals."""
    return comparisons.compute_calendar_effects(_load_country_days(spark, source_dir))


def weekly_test_positivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weekly test positivity rate per country and test entity."""
    sources = Sources(spark, source_dir)
    return testing.compute_weekly_test_positivity(
        country_days(sources.cases), sources.tests
    )


def tests_as_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join daily cases to the latest test count as of each date."""
    sources = Sources(spark, source_dir)
    return testing.join_tests_as_of(country_days(sources.cases), sources.tests)


def incidence_by_weather_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily incidence across temperature bands, split by wet and dry days."""
    return weather.compute_incidence_by_weather_band(
        facts.days_with_weather(Sources(spark, source_dir))
    )


def lagged_weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each country's cases with weather lagged by up to three weeks."""
    sources = Sources(spark, source_dir)
    daily_cases = country_days(sources.cases)
    return weather.compute_lagged_weather_correlation(
        daily_cases, facts.country_weather(sources)
    )


def monthly_city_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each city's weather by month."""
    return weather.aggregate_monthly_city_climate(
        daily_weather(Sources(spark, source_dir).weather)
    )


def fill_temperature_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interpolate missing three-hourly temperatures from the surrounding readings."""
    return weather.interpolate_missing_temperatures(Sources(spark, source_dir).weather)


def development_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate total incidence per country with each development indicator."""
    return development.compute_development_correlations(
        facts.country_facts(Sources(spark, source_dir))
    )


def incidence_by_wealth_quintile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly incidence by GDP per capita quintile, where 1 is the poorest."""
    sources = Sources(spark, source_dir)
    daily_cases = country_days(sources.cases)
    return development.compute_incidence_by_wealth_quintile(
        daily_cases, facts.country_wealth(sources)
    )


def religion_weighted_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return country counts, total adherents and adherent-weighted incidence per religion."""
    sources = Sources(spark, source_dir)
    incidence = facts.country_incidence(sources.cases, sources.lookup)
    return development.compute_religion_weighted_incidence(
        facts.country_believers(sources), incidence
    )


def yearly_indicator_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return yearly GDP per capita and its growth, with forward-filled Gini and child mortality."""
    return development.build_yearly_indicator_history(
        Sources(spark, source_dir).economies
    )


def _load_country_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_days(Sources(spark, source_dir).cases)


def _load_days_and_populations(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, source_dir)
    return country_days(sources.cases), populations(sources.lookup)
