"""Daily effective reproduction number R (Cori, Ferguson, Fraser and Cauchemez, 2013).

A day's infection pressure is the sum of earlier cases weighted by the serial interval distribution.
Weekly cases are modelled as Poisson with mean R times the week's infection pressure, so a gamma
prior on R gives a gamma posterior.
"""

from __future__ import annotations

from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, datediff, element_at, lit, when

from epipanel.functions.arithmetic import clamp_non_negative
from epipanel.functions.dates import DAYS_PER_WEEK
from epipanel.operators.series import over_trailing_days, to_date_so_far

_PRIOR_SHAPE, _PRIOR_RATE = 1, 0.2
_INTERVAL_DAYS, _INTERVAL_SCALE = 20, 2.5
# Above this shape, the series expansion of the gamma quantile is accurate to twelve digits.
_TABULATED_SHAPES = 1000


def reproduction_number(days: DataFrame, credibility: float = 0.95) -> DataFrame:
    """Estimate R over the trailing 7-day window of each country-day, with a credible interval.

    Negative counts and missing days are treated as 0. Each country's first 26 days are dropped
    because their lookback window is incomplete. Estimates are null where infection pressure is 0.
    """
    lags = np.arange(_INTERVAL_DAYS + 1)
    weights = lags * np.exp(-lags / _INTERVAL_SCALE)
    # Element i weights a day's cases in the infection pressure of the week ending i days later.
    weekly_weights = np.convolve(weights / weights.sum(), np.ones(DAYS_PER_WEEK))

    def add_weighted_cases(acc: Column, day: Column) -> Column:
        return acc + day["cases"] * lit(weekly_weights)[datediff("date", day["date"])]

    recent_days = over_trailing_days(
        "collect_list(struct(date, cases))", len(weekly_weights), "country"
    )
    rolling_totals = days.withColumn("cases", clamp_non_negative(col("cases"))).select(
        "country",
        "date",
        over_trailing_days("sum(cases)", DAYS_PER_WEEK, "country").alias("cases_7"),
        aggregate(recent_days, lit(0.0), add_weighted_cases).alias("pressure_7"),
        datediff("date", F.min("date").over(to_date_so_far("country"))).alias("age"),
    )
    shape = col("cases_7") + _PRIOR_SHAPE
    rate = when(col("pressure_7") > 0, col("pressure_7") + _PRIOR_RATE)
    estimates = {
        "r_mean": shape / rate,
        "r_low": gamma_quantile(shape, (1 - credibility) / 2) / rate,
        "r_high": gamma_quantile(shape, (1 + credibility) / 2) / rate,
    }
    return (
        rolling_totals.filter(col("age") >= len(weekly_weights) - 1)
        .drop("age")
        .withColumns(estimates)
    )


def gamma_quantile(shape: Column, probability: float) -> Column:
    """Return a quantile of the gamma distribution with a positive integer ``shape`` and rate 1.

    Small shapes use a lookup table, and larger ones use the Cornish-Fisher expansion.
    """
    z = NormalDist().inv_cdf(probability)
    coefficients = [
        1,
        z,
        (z**2 - 1) / 3,
        (z**3 - 7 * z) / 36,
        -(3 * z**4 + 7 * z**2 - 16) / 810,
        (9 * z**5 + 256 * z**3 - 433 * z) / 38880,
        (12 * z**6 - 243 * z**4 - 923 * z**2 + 1472) / 204120,
    ]
    expansion = sum(
        coef * F.pow(shape, 1 - i / 2) for i, coef in enumerate(coefficients)
    )
    tabulated = element_at(lit(_gamma_quantiles(probability)), shape.cast("int"))
    return when(shape <= _TABULATED_SHAPES, tabulated).otherwise(expansion)


@cache
def _gamma_quantiles(probability: float) -> np.ndarray:
    """Tabulate gamma quantiles for shapes 1, 2, ... by bisection.

    Uses the identity P(Gamma(n, 1) > x) = P(Poisson(x) < n).
    """
    counts = np.arange(_TABULATED_SHAPES)
    log_factorials = np.cumsum(np.log(np.maximum(counts, 1)))
    low = np.zeros(len(counts))
    high = 2.0 * counts + 100
    for _ in range(55):
        mid = (low + high) / 2
        poisson_pmf = np.exp(
            np.outer(np.log(mid), counts) - mid[:, None] - log_factorials
        )
        too_low = np.tril(poisson_pmf).sum(axis=1) > 1 - probability
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return (low + high) / 2
