"""Entry points for the statistical models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epipanel.models import (
    curves,
    development,
    effects,
    forecasts,
    phases,
    rates,
    reproduction,
    smoothing,
    waves,
)
from epipanel.operators.sizing import compute_summary
from epipanel.plans.cases import country_days
from epipanel.plans.countries import populations
from epipanel.plans.facts import country_facts, days_with_weather
from epipanel.sources.catalog import Sources


def smooth_case_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the smoothed level and trend of each country's daily case counts."""
    return smoothing.smooth_case_trend(_load_country_days(spark, source_dir))


def fit_wave_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each country's series into overlapping bell-shaped waves."""
    return waves.fit_wave_curves(_load_country_days(spark, source_dir))


def growth_phases(
    spark: SparkSession, source_dir: str, phase_cost: float = 1.0
) -> DataFrame:
    """Segment each country's series into phases of steady growth or decline."""
    return phases.growth_phases(_load_country_days(spark, source_dir), phase_cost)


def reproduction_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the daily effective reproduction number with a 95% credible interval."""
    return reproduction.reproduction_number(_load_country_days(spark, source_dir))


def country_and_day_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose daily case rates into multiplicative country and date fixed effects."""
    sources = Sources(spark, source_dir)
    return effects.fit_country_and_day_effects(
        country_days(sources.cases), populations(sources.lookup)
    )


def daily_case_rate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate case rate ratios for the weekend, season and weather terms."""
    return rates.daily_case_rate_model(days_with_weather(Sources(spark, source_dir)))


def forecast_daily_cases(
    spark: SparkSession,
    source_dir: str,
    last_known: dt.date = forecasts.LAST_KNOWN_DAY,
    horizon: int = forecasts.HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily cases after ``last_known`` and join the forecasts to the reported counts."""
    return compute_summary(
        Sources(spark, source_dir).cases,
        lambda cases: forecasts.forecast_daily_cases(
            country_days(cases), last_known, horizon
        ),
    )


def predict_case_surge(
    spark: SparkSession,
    source_dir: str,
    first_scored: dt.date = forecasts.FIRST_SCORED_WEEK,
) -> DataFrame:
    """Predict each country's probability of a week-over-week case increase above 20%."""
    return forecasts.predict_case_surge(
        _load_country_days(spark, source_dir), first_scored
    )


def similar_case_curves(
    spark: SparkSession, source_dir: str, reach: float = curves.SEARCH_RADIUS
) -> DataFrame:
    """Find each country's three nearest neighbours by case curve similarity."""
    return curves.find_similar_case_curves(
        _load_country_days(spark, source_dir), reach=reach
    )


def cluster_case_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group countries into six clusters by the monthly distribution of their cases."""
    return curves.cluster_case_curves(_load_country_days(spark, source_dir))


def peer_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each country's case rate with its five nearest peers by development indicators."""
    return development.find_peer_countries(country_facts(Sources(spark, source_dir)))


def development_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each indicator's association with total case rates, controlling for the others."""
    return development.fit_development_regression(
        country_facts(Sources(spark, source_dir))
    )


def development_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a PCA-based development score for each country."""
    return development.compute_development_index(
        country_facts(Sources(spark, source_dir))
    )


def estimate_missing_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing Gini coefficients from the other indicators."""
    return development.estimate_missing_gini(country_facts(Sources(spark, source_dir)))


def _load_country_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_days(Sources(spark, source_dir).cases)
