"""Edge-case tests that check analyses and audits against hand-calculated results.

All countries and figures are synthetic. Day 0 is Monday, 2 March 2020.
"""

import datetime as dt
import math

import pytest

from epipanel.jobs import JOBS
from tests.datasets import MAR_28, WORKED_EXAMPLE
from tests.support import assert_same_rows, day, write_sources

MARCH, APRIL, JUNE = (dt.date(2020, month, 1) for month in (3, 4, 6))
MILLION = 10**6


def make_case_rows(**counts_by_country):
    """Build case and lookup rows from daily counts. Each country except X has a million people."""
    cases = [
        (day(n), name, count)
        for name, daily_counts in counts_by_country.items()
        for n, count in daily_counts.items()
    ]
    lookup_countries = [name for name in counts_by_country if name != "X"]
    return {
        "covid19_basic_differences": cases + cases[:1],
        "lookup_table": [(name, name, None, MILLION) for name in lookup_countries],
        "countries": [
            (name, name, f"{name} City", None, None, None) for name in lookup_countries
        ],
    }


def make_weather_row(day_offset, temp, time="12:00", rain="0.0 mm", city="A City"):
    return day(day_offset), city, time, f"{temp} °c", "5 km/h", rain, "50%"


def make_revision_row(revision_id, issued_offset, day_offset, kind, count):
    return (
        revision_id,
        dt.datetime.combine(day(issued_offset), dt.time(23, 59)),
        day(day_offset),
        "A",
        kind,
        count,
    )


CASES_WITH_TESTS = make_case_rows(A={0: 10, 1: 20, 2: 30, 9: 5}) | {
    "covid19_tests": [
        (day(1), "A", "swabs", 100),
        (day(1), "A", "swabs", 400),
        (day(2), "A", "swabs", 0),
        (day(2), "A", None, 60),
    ]
}
CASES_WITH_REVISIONS = make_case_rows(A={0: 10, 1: 20, 2: 30, 6: 40}) | {
    "case_revisions": [
        make_revision_row(1, 5, 0, "set", 11),
        make_revision_row(2, 6, 0, "set", 12),
        make_revision_row(3, 3, 1, "withdraw", 99),
        make_revision_row(4, 4, 3, "set", 7),
    ]
}
CASES_WITH_GDP = make_case_rows(A={0: 10}, B={0: 20}, C={0: 60}) | {
    "economies": [
        (n, 2020, gdp, 1, None, None) for n, gdp in zip("ABC", [1.0, 1.0, 4.0])
    ],
    "religions": [
        (n, 2020, "Tide", count) for n, count in zip("ABC", [500_000, 0, 750_000])
    ],
}


def test_as_of_query_includes_revisions_issued_through_end_of_day(spark, tmp_path):
    as_of_df = JOBS["cases_as_known_on"](
        spark, write_sources(tmp_path, CASES_WITH_REVISIONS), day(5)
    )
    assert_same_rows(
        as_of_df, [("A", day(0), 11, 1), ("A", day(2), 30, None), ("A", day(3), 7, 4)]
    )


def test_validated_weather_counts_each_time_slot_once_and_drops_invalid_readings(
    spark, tmp_path
):
    station_rows = [make_weather_row(26, temp, rain="1.0 mm") for temp in (2, 4, 6)]
    rows = {
        "weather": [
            *station_rows,
            make_weather_row(26, 10, "15:00", "0 mm"),
            make_weather_row(26, -99, "09:00"),
        ]
    }
    validated_df = JOBS["trusted_daily_weather"](spark, write_sources(tmp_path, rows))
    assert_same_rows(
        validated_df.select("date", "avg_temp", "hours_rain"), [(MAR_28, 7.0, 3)]
    )
