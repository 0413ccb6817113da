"""Parse three-hourly weather readings and aggregate them to one row per city and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    substring_index,
    try_sum,
    when,
)

from epipanel.functions.aggregates import weighted_count_unless
from epipanel.functions.arithmetic import rounded_quotient
from epipanel.functions.text import extract_numeric_string

# Raw feed format: each column's unit suffix, and the value that means no rain.
UNITS = {"temp": " °c", "gust": "km/h", "rain": "mm", "humidity": "%"}
DRY = "0.0 mm"

HOURS_PER_READING = 3
DAYTIME = ("06:00", "18:00")
DAILY_MEASURES = ["avg_temp", "max_gust", "hours_rain", "humidity"]

# Means are exact as long as readings and their sums fit in 19 integer and 18 fractional digits.
_READING_DECIMAL_TYPE = "decimal(37,18)"

# Nearly all readings are a small integer followed by exactly this suffix.
_COMMON_SUFFIXES = {"temp": " °c", "gust": " km/h", "rain": ".0 mm", "humidity": "%"}
_COMMON_VALUES = range(-30, 101)


def parse_reading(column: str, data_type: str = "double") -> Column:
    """Parse one of the four measurement columns as ``data_type``; malformed values become null.

    Common values take a hash lookup fast path, several times cheaper than the general parser.
    """
    suffix = _COMMON_SUFFIXES[column]
    common_literals = ", ".join(f"'{number}{suffix}'" for number in _COMMON_VALUES)
    fast_path = substring_index(column, suffix[0], 1).cast("int").cast(data_type)
    fallback = extract_numeric_string(
        col(column), UNITS[column], whole=column == "humidity"
    ).try_cast(data_type)
    return when(expr(f"{column} IN ({common_literals})"), fast_path).otherwise(fallback)


def daily_weather(
    weather: DataFrame,
    daytime: tuple[str, str] = DAYTIME,
    hours_per_reading: int = HOURS_PER_READING,
) -> DataFrame:
    """Summarise batch or streaming readings by date and city in a single aggregation.

    ``avg_temp`` is the exact daytime mean rounded to 2 decimal places. ``max_gust``, ``hours_rain``
    and mean ``humidity`` cover the whole day. Readings are not deduplicated, and count as rainy
    unless the value is exactly ``0.0 mm``. Rows with a null city are dropped.
    """
    is_daytime = col("time").between(*daytime)
    readings = weather.filter(col("city").isNotNull()).select(
        "date",
        "city",
        when(is_daytime, parse_reading("temp")).alias("temp"),
        when(is_daytime, parse_reading("temp", _READING_DECIMAL_TYPE)).alias(
            "exact_temp"
        ),
        parse_reading("gust").alias("gust"),
        "rain",
        parse_reading("humidity").alias("humidity"),
    )
    all_fit_decimal = count("exact_temp") == count("temp")
    temp_sum = when(
        all_fit_decimal, try_sum("exact_temp").try_cast(_READING_DECIMAL_TYPE)
    )
    avg_temp = coalesce(
        rounded_quotient(temp_sum, count("temp")), F.round(avg("temp"), 2)
    )
    return readings.groupBy("date", "city").agg(
        avg_temp.alias("avg_temp"),
        F.max("gust").alias("max_gust"),
        weighted_count_unless(col("rain") == DRY, hours_per_reading).alias(
            "hours_rain"
        ),
        avg("humidity").alias("humidity"),
    )
