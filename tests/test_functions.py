"""Test column expressions against exact arithmetic and hand-picked strings."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from epipanel.functions import arithmetic
from epipanel.functions.aggregates import argmax_label, latest_non_null, pearson_corr
from epipanel.functions.text import extract_numeric_string, starts_with_ignore_case
from epipanel.plans.weather import daily_weather
from epipanel.sources.schemas import WEATHER
from tests.support import day, collect_rows

MAX_LONG = 2**63 - 1
A, B = "a", "b"


def evaluate(spark, rows, schema, expression):
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return (units if value > 0 else -units) / 10**digits


@pytest.mark.parametrize(("scale", "digits"), [(100, 2), (100, 0), (1_000_000, 2)])
def test_ratio_is_rounded_from_the_exact_quotient(spark, scale, digits):
    rng = random.Random(1)
    pairs = [
        (count, base)
        for count in range(-450, 450)
        for base in (20000, -20000, 2 * 10**8)
    ]
    for _ in range(300):
        pairs.append(
            (rng.randrange(-MAX_LONG, MAX_LONG), rng.randrange(10**12, MAX_LONG))
        )
    pairs += [(-MAX_LONG - 1, MAX_LONG), (201 * 10**14, 2 * 10**18), (5, -MAX_LONG - 1)]
    ratio = arithmetic.rounded_ratio(col(A), col(B), scale, digits)
    expected = [
        round_half_away_from_zero(Fraction(count * scale, base), digits)
        for count, base in pairs
    ]
    actual = evaluate(spark, pairs, "a long, b long", ratio)
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_ratio_handles_nulls_zero_division_and_overflow(spark):
    pairs = [(1, 0), (None, 5), (5, None), (MAX_LONG, 0), (MAX_LONG, 1)]
    ratio = arithmetic.rounded_ratio(col(A), col(B), arithmetic.MILLION)
    assert evaluate(spark, pairs, "a long, b long", ratio) == [None] * 4 + [
        MAX_LONG * 1e6
    ]


def test_doubles_are_rounded_using_decimal_representation(spark):
    per_capita = arithmetic.rounded_per_capita(col(A), col(B))
    amounts = [(2.01, 2), (-2.01, 2), (1e30, 4), (1.0, 0)]
    assert evaluate(spark, amounts, "a double, b long", per_capita) == [
        1.01,
        -1.01,
        2.5e29,
        None,
    ]
    difference = arithmetic.rounded_difference(col(A), col(B))
    years = [(71.005, 70.0), (70.0, 71.005), (1e30, 1.0), (None, 1.0)]
    assert evaluate(spark, years, "a double, b double", difference) == [
        1.01,
        -1.01,
        1e30,
        None,
    ]


def test_min_count_for_rate_rounds_up(spark):
    count = arithmetic.min_count_for_rate(500, col(A))
    populations = [(1,), (2000,), (2001,), (MAX_LONG,)]
    assert evaluate(spark, populations, "a long", count) == [
        1,
        1,
        2,
        -(-MAX_LONG // 2000),
    ]


def test_extracts_only_plain_decimal_numbers(spark):
    # The malformed readings are synthetic.
    valid = {"-3 °c": "-3", " +4.50 °c ": "+4.50", "12": "12", "1 °c2 °c": "12"}
    invalid = [
        "12 °C",
        "12°c",
        "12,5 °c",
        "NaN",
        "1e3",
        ".5",
        "5.",
        "5\n",
        "\t5",
        "٣",
        "- 3",
    ]
    invalid += ["", None]
    texts = [(text,) for text in [*valid, *invalid]]
    actual = evaluate(spark, texts, "a string", extract_numeric_string(col(A), " °c"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("temperatures", "mean"),
    [
        (["1", "1.01"], 1.01),
        (["-1", "-1.01"], -1.01),
        (["0.1", "0.2", "0.015"], 0.11),
        (["1.004999999999999999"], 1.0),
        (["1.00499999", "1.00500001", "1.005"], 1.01),
        (["123456789", "0.01"], 61728394.51),
        (["1" + "0" * 40, "0"], 5e39),
        (["junk"], None),
    ],
)
def test_mean_temperature_is_exact(spark, temperatures, mean):
    rows = [
        (day(0), "Port", "12:00", f"{text} °c", None, None, None)
        for text in temperatures
    ]
    assert (
        daily_weather(spark.createDataFrame(rows, WEATHER.schema)).first().avg_temp
        == mean
    )


@pytest.mark.parametrize(
    ("prefix", "matching"), [("", 4), ("č", 3), ("ČEs", 3), ("česK", 2), ("česká", 1)]
)
def test_prefix_match_is_case_insensitive(spark, prefix, matching):
    names = [("Česko",), ("čESKÁ",), ("Čest",), ("Cesko",)]
    matches = starts_with_ignore_case(col(A), prefix)
    assert sum(evaluate(spark, names, "a string", matches)) == matching


def test_prefix_match_treats_wildcards_as_literals(spark):
    names = [("C_e",), ("c_E land",), ("Cze",), (" c_e",), (None,)]
    matches = starts_with_ignore_case(col(A), "C_e")
    assert evaluate(spark, names, "a string", matches) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_aggregates_handle_ties_nulls_and_constants(spark):
    rows = [
        (2019, 3.0, "b"),
        (2019, 4.0, "c"),
        (None, 9.0, "e"),
        (2020, None, "a"),
        (1, 9.0, "d"),
    ]
    year, value = col("year"), col("value")
    result = spark.createDataFrame(rows, "year int, value double, label string").agg(
        latest_non_null(value, year),
        argmax_label(col("label"), value),
        pearson_corr(year, lit(0.1)),
    )
    assert tuple(result.first()) == ((2019, 4.0), "d", None)
