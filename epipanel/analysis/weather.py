"""Analyses of city weather and its relationship to daily cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    get,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
)

from epipanel.functions.aggregates import argmax_label, pearson_corr
from epipanel.functions.arithmetic import per_million
from epipanel.functions.dates import month_start
from epipanel.functions.predicates import all_not_null
from epipanel.operators.ordering import exact_median
from epipanel.operators.series import to_date_so_far
from epipanel.plans.cases import COUNTRY_DAY
from epipanel.plans.weather import DAILY_MEASURES, HOURS_PER_READING, parse_reading
from epipanel.storage.workspace import checkpointed

SLOT_TIMES = [f"{hour:02d}:00" for hour in range(0, 24, HOURS_PER_READING)]


def compute_incidence_by_weather_band(
    facts: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Return pooled and exact median daily incidence by temperature band and wet-day flag.

    ``facts`` is the output of ``epipanel.plans.facts.days_with_weather``.
    """
    group_cols = ["temp_from", "wet"]
    binned = checkpointed(
        facts.filter(all_not_null("population", "avg_temp")).select(
            (floor(col("avg_temp") / band_degrees) * band_degrees).alias("temp_from"),
            (col("hours_rain") > 0).alias("wet"),
            "country",
            "cases",
            "population",
            "incidence",
        )
    )
    person_days = F.sum(col("population").cast("double"))
    pooled = binned.groupBy(group_cols).agg(
        count("*").alias("country_days"),
        count_distinct("country").alias("countries"),
        F.sum("cases").alias("cases"),
        per_million(F.sum("cases"), person_days).alias("pooled_incidence"),
    )
    return pooled.join(
        exact_median(binned, "median_incidence", "incidence", group_cols), group_cols
    )


def compute_lagged_weather_correlation(
    daily_cases: DataFrame,
    weather: DataFrame,
    lags: Sequence[int] = (0, 7, 14, 21),
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each country's cases with each weather measure lagged by exactly ``lags`` days.

    ``weather`` is keyed by country and date, and is filtered to dates with a case report.
    """
    daily_cases = daily_cases.hint("merge")
    lagged_weather = (
        weather.join(daily_cases, COUNTRY_DAY, "left_semi")
        .select(
            *COUNTRY_DAY, *DAILY_MEASURES, explode(lit(list(lags))).alias("lag_days")
        )
        .withColumn("date", date_add("date", "lag_days"))
    )
    joined = daily_cases.join(lagged_weather, COUNTRY_DAY)
    pairs = joined.unpivot(
        ["country", "lag_days", "cases"], DAILY_MEASURES, "measure", "value"
    )
    return (
        pairs.filter(col("value").isNotNull())
        .groupBy("country", "measure", "lag_days")
        .agg(
            count("*").alias("pairs"),
            pearson_corr(col("cases"), col("value")).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def aggregate_monthly_city_climate(daily_weather: DataFrame) -> DataFrame:
    """Summarise daily weather by city and month, with the warmest day and longest wet spell."""
    city_days = daily_weather.filter(col("date").isNotNull()).withColumns(
        {"month": month_start("date"), "wet": col("hours_rain") > 0}
    )
    # Gaps and islands: the day number minus the running wet-day count is constant within a spell.
    spell_id = unix_date("date") - count_if("wet").over(to_date_so_far("city", "month"))
    spell_length = count_if("wet").over(Window.partitionBy("city", "month", "spell"))
    return (
        city_days.withColumn("spell", spell_id)
        .withColumn("spell_length", spell_length)
        .groupBy("city", "month")
        .agg(
            count("*").cast("int").alias("days"),
            avg("avg_temp").alias("mean_temp"),
            argmax_label(col("date"), col("avg_temp")).alias("warmest_date"),
            F.max("max_gust").alias("max_gust"),
            count_if("wet").cast("int").alias("wet_days"),
            F.max("spell_length").cast("int").alias("longest_wet_spell"),
        )
    )


def interpolate_missing_temperatures(
    weather: DataFrame, max_gap_hours: int = 24
) -> DataFrame:
    """Linearly interpolate missing three-hourly temperatures between observed values.

    Readings are averaged per slot. Gaps may cross midnight; any over ``max_gap_hours`` are skipped.
    """
    times = lit(SLOT_TIMES)
    slots_per_day = len(SLOT_TIMES)
    slot = (
        unix_date("date").cast("bigint") * slots_per_day
        + array_position(times, col("time"))
        - 1
    )
    observed = (
        weather.filter(all_not_null("city", "date") & col("time").isin(SLOT_TIMES))
        .groupBy("city", slot.alias("slot"))
        .agg(avg(parse_reading("temp")).alias("temp"))
        .filter(col("temp").isNotNull())
    )
    city_window = Window.partitionBy("city").orderBy("slot")
    steps, step = col("steps"), col("step")
    missing_slots = (
        observed.withColumn("steps", lead("slot").over(city_window) - col("slot"))
        .withColumn("rise", lead("temp").over(city_window) - col("temp"))
        .filter(steps.between(2, max_gap_hours // HOURS_PER_READING))
        .withColumn("step", explode(sequence(lit(1), steps - 1)))
    )
    filled_slot = col("slot") + step
    return missing_slots.select(
        "city",
        date_from_unix_date(floor(filled_slot / slots_per_day).cast("int")).alias(
            "date"
        ),
        get(times, pmod(filled_slot, lit(slots_per_day)).cast("int")).alias("time"),
        F.round(col("temp") + col("rise") * step / steps, 6).alias("temp_c"),
        (steps * HOURS_PER_READING).cast("int").alias("gap_hours"),
    )
