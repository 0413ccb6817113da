"""Test growth phases and reproduction numbers against brute-force implementations."""

import math
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col

from epipanel.models.phases import growth_phases
from epipanel.models.reproduction import gamma_quantile, reproduction_number
from epipanel.session import create_small_dataframe
from tests.support import assert_same_rows, day
from tests.test_series_models import DAILY_CASES_SCHEMA


def test_phases_match_minimum_cost_segmentation(spark):
    weeks = np.array([week for week in range(26) if week not in (4, 17, 18)])
    counts = np.random.default_rng(1).poisson(np.exp(4 + 3 * np.sin(weeks / 2.5)))
    rows = [
        ("A", day(7 * int(week) + 2), 2 * count) for week, count in zip(weeks, counts)
    ]
    rows += [("A", day(7 * int(week) + 6), -9) for week in weeks]
    rows += [("Brief", day(0), 5), ("Brief", day(7), 5)]

    @cache
    def find_best_segments(start):
        candidates = [(0 if start == len(weeks) else math.inf, [])]
        for end in range(start + 3, len(weeks) + 1):
            points = weeks[start:end], np.log1p(counts[start:end])
            coeffs, (cost,), *_ = np.polyfit(*points, 1, full=True)
            week_starts = day(7 * int(weeks[start])), day(7 * int(weeks[end - 1]))
            phase = (
                *week_starts,
                end - start,
                2 * counts[start:end].sum(),
                math.exp(coeffs[0]),
            )
            candidates.append(
                (
                    cost + 1 + find_best_segments(end)[0],
                    [phase, *find_best_segments(end)[1]],
                )
            )
        return min(candidates)

    expected = [
        ("A", number, *phase)
        for number, phase in enumerate(find_best_segments(0)[1], 1)
    ]
    assert len(expected) > 2
    assert_same_rows(
        growth_phases(create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA)), expected
    )


def test_reproduction_number_matches_direct_summation(spark):
    cases = {n: (n * 37) % 50 - 5 for n in range(60) if n % 9 != 4} | {200: 8}
    weights = {lag: lag * math.exp(-lag / 2.5) for lag in range(1, 21)}
    expected = []
    for day_offset in (n for n in cases if n >= 26):
        window = range(day_offset - 6, day_offset + 1)
        count = sum(max(cases.get(n, 0), 0) for n in window)
        pressure = sum(
            max(cases.get(n - s, 0), 0) * weights[s] for n in window for s in weights
        )
        pressure /= sum(weights.values())
        mean = (1 + count) / (0.2 + pressure) if pressure else None
        expected.append((day(day_offset), count, pressure, mean))
    actual = reproduction_number(
        create_small_dataframe(
            spark, [("A", day(n), cases[n]) for n in cases], DAILY_CASES_SCHEMA
        )
    )
    assert_same_rows(actual.select("date", "cases_7", "pressure_7", "r_mean"), expected)
    assert (
        actual.filter("r_low < r_mean AND r_mean < r_high").count() == len(expected) - 1
    )


@pytest.mark.parametrize("probability", [0.025, 0.975])
def test_gamma_quantile_inverts_cdf(spark, probability):
    shapes = create_small_dataframe(
        spark, zip([1, 2, 30, 1000, 1001, 20_000]), "shape long"
    )
    for shape, x in shapes.select(
        "*", gamma_quantile(col("shape"), probability)
    ).collect():
        upper_tail = math.fsum(
            math.exp(n * math.log(x) - x - math.lgamma(n + 1)) for n in range(shape)
        )
        assert 1 - upper_tail == pytest.approx(probability, abs=1e-10)


@pytest.mark.parametrize("model", [growth_phases, reproduction_number])
def test_empty_input_returns_no_rows(spark, model):
    assert model(create_small_dataframe(spark, [], DAILY_CASES_SCHEMA)).collect() == []
