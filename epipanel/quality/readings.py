"""Parse and validate the weather feed, and quarantine invalid readings."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, substring, when

from epipanel.functions.predicates import all_not_null
from epipanel.plans.weather import DAYTIME, HOURS_PER_READING, parse_reading
from epipanel.sources.schemas import WEATHER
from epipanel.storage.folders import create_table

OK = "ok"
TYPED, QUARANTINE = "typed", "quarantine"

# Maps each raw column to (parsed column, minimum valid value, maximum valid value).
MEASURES = {
    "temp": ("temp_c", -90, 60),
    "gust": ("gust_kmh", 0, 500),
    "rain": ("rain_mm", 0, math.inf),
    "humidity": ("humidity_pct", 0, 100),
}

_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_and_validate_readings(weather: DataFrame) -> DataFrame:
    """Add the four parsed numeric columns and a ``status`` set by the first matching rule.

    ``bad_key``: date, city or time is null, or the time isn't ``HH:MM``. ``bad_text``: a non-null
    value can't be parsed. ``out_of_range``: a value is outside its valid range. Otherwise ``ok``.
    """
    parsed_columns = {}
    parse_errors = []
    range_errors = []
    for raw_col, (parsed_col, min_value, max_value) in MEASURES.items():
        parsed_columns[parsed_col] = parse_reading(raw_col)
        parse_errors.append(col(raw_col).isNotNull() & col(parsed_col).isNull())
        range_errors.append(~col(parsed_col).between(min_value, max_value))
    status = (
        when(~all_not_null(*WEATHER.key) | ~col("time").rlike(_TIME_PATTERN), "bad_key")
        .when(reduce(or_, parse_errors), "bad_text")
        .when(reduce(or_, range_errors), "out_of_range")
        .otherwise(OK)
    )
    return weather.withColumns(parsed_columns).withColumn("status", status)


def store_typed_readings(weather: DataFrame, output_dir: str) -> DataFrame:
    """Store every reading in ``table=typed`` or ``table=quarantine``, and return both together.

    Quarantined rows keep their text in the column ``original``. One write makes both tables, so the
    feed is parsed once and no row can land in both or in neither.
    """
    is_valid = col("status") == OK
    routed = parse_and_validate_readings(weather).withColumns(
        {
            "original": when(~is_valid, struct(*MEASURES)),
            "table": when(is_valid, TYPED).otherwise(QUARANTINE),
        }
    )
    stored = create_table(routed.drop(*MEASURES), output_dir, partition_by=["table"])
    return stored.drop("original", "table")


def trusted_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate daily weather from ``ok`` readings only, counting each three-hour slot once.

    The panel counts every reading, so out-of-range values distort its means and a city with many
    stations can exceed 24 hours of rain. Here each slot is averaged across stations, and is rainy
    if at least half of its non-null rain values are positive. ``slots`` is the number of slots
    with a valid reading.
    """

    def null_if_invalid(column: str) -> Column:
        return when(col("status") == OK, col(column))

    hour = substring("time", 1, 2).try_cast("int")
    # Avoid filtering on status: predicate pushdown would repeat the parsing for every rule.
    slots = (
        parse_and_validate_readings(weather)
        .groupBy("date", "city", (hour - hour % HOURS_PER_READING).alias("hour"))
        .agg(
            count(null_if_invalid("status")).alias("readings"),
            avg(null_if_invalid("temp_c")).alias("temp"),
            F.max(null_if_invalid("gust_kmh")).alias("gust"),
            avg((null_if_invalid("rain_mm") > 0).cast("int")).alias("wet_share"),
            avg(null_if_invalid("humidity_pct")).alias("humidity"),
        )
        .filter(col("readings") > 0)
    )
    is_daytime = col("hour").between(*(int(time[:2]) for time in DAYTIME))
    return slots.groupBy("date", "city").agg(
        count("*").alias("slots"),
        avg(when(is_daytime, col("temp"))).alias("avg_temp"),
        F.max("gust").alias("max_gust"),
        (count_if(col("wet_share") >= 0.5) * HOURS_PER_READING).alias("hours_rain"),
        avg("humidity").alias("humidity"),
    )
