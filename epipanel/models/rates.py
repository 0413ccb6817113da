"""Poisson regression of the daily case rate on calendar and weather features."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from epipanel.functions.arithmetic import MILLION
from epipanel.functions.predicates import all_not_null
from epipanel.operators.moments import (
    Scaling,
    cross_products,
    is_singular,
    linear_combination,
)
from epipanel.session import create_small_dataframe
from epipanel.storage.workspace import checkpointed

_MAX_ITERATIONS = 60
# Newton's method converges quadratically, so the error after a step this small is about its square.
_STEP_TOLERANCE = 1e-6
# A large step with negligible likelihood gain means the coefficients are diverging to infinity.
_LONG_STEP, _NO_GAIN = 1e-2, 1e-8


def daily_case_rate_model(
    facts: DataFrame, max_passes: int = _MAX_ITERATIONS
) -> DataFrame:
    """Return each term's rate ratio: the multiplier on cases per million for a one-unit increase.

    ``facts`` is the result of ``epipanel.plans.facts.days_with_weather``. The ratios are null if
    the likelihood has no unique finite maximum. Raises ``RuntimeError`` if the fit doesn't converge
    within ``max_passes``.
    """
    weather_columns = ["avg_temp", "max_gust", "humidity"]
    terms = {
        "weekend": col("weekend"),
        **{f"season_{season}": col("season") == season for season in (1, 2, 3)},
        **{name: col(name) for name in weather_columns},
        "wet": col("hours_rain") > 0,
    }
    observations = checkpointed(
        facts.filter(
            (col("cases") >= 0) & all_not_null("population", *weather_columns)
        ).select(
            col("cases").cast("double").alias("count"),
            (col("population") / MILLION).alias("exposure"),
            *(term.cast("double").alias(name) for name, term in terms.items()),
        )
    )
    scaling = Scaling.fit(observations, list(terms))
    coefficients = fit_poisson(observations, scaling, max_passes)
    names = ["intercept", *terms]
    rate_ratios = [None] * len(names) if coefficients is None else np.exp(coefficients)
    return create_small_dataframe(
        facts.sparkSession,
        [
            (name, ratio, scaling.rows)
            for name, ratio in zip(names, rate_ratios, strict=True)
        ],
        "term string, rate_ratio double, observations bigint",
    )


def fit_poisson(
    observations: DataFrame, scaling: Scaling, max_passes: int
) -> np.ndarray | None:
    """Fit ``count`` per ``exposure`` on the scaled columns, with one aggregation per Newton step.

    Returns the intercept and slopes, or None if the terms are linearly dependent or a coefficient
    diverges. MLlib's solver isn't used because it doesn't distinguish these cases from a valid fit.
    """
    total_count, total_exposure = observations.agg(
        F.sum("count"), F.sum("exposure")
    ).first()
    if not total_count:
        return None
    evaluate_likelihood = _make_likelihood_evaluator(
        scaling.apply(observations), scaling.columns
    )
    coefficients = np.array(
        [math.log(total_count / total_exposure), *np.zeros(len(scaling.columns))]
    )
    step = np.zeros_like(coefficients)
    best_loglik = -math.inf
    for _ in range(max_passes):
        loglik, gradient, neg_hessian = evaluate_likelihood(coefficients + step)
        should_backtrack = not math.isfinite(
            loglik
        ) or loglik < best_loglik - 1e-10 * abs(best_loglik)
        if should_backtrack:
            step /= 4
            continue
        if is_singular(neg_hessian):
            return None
        coefficients = coefficients + step
        best_loglik = loglik
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return scaling.to_own_units() @ (coefficients + step)
        if np.abs(step).max() > _LONG_STEP and gradient @ step < _NO_GAIN:
            return None
    raise RuntimeError(f"the rate model didn't converge in {max_passes} passes")


def _make_likelihood_evaluator(
    observations: DataFrame, columns: Sequence[str]
) -> Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]:
    """Return a function mapping coefficients to log-likelihood, gradient and negative Hessian."""
    features = [lit(1.0), *map(col, columns)]
    count = col("count")
    log_rate = col("log_rate")
    expected = col("expected")
    aggregates = [
        F.sum(count * log_rate - expected),
        array(*(F.sum((count - expected) * feature) for feature in features)),
        cross_products(features, weight=expected),
    ]

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loglik, gradient, neg_hessian = (
            observations.withColumn(
                "log_rate", linear_combination(features, coefficients)
            )
            .withColumn("expected", col("exposure") * exp(log_rate))
            .agg(*aggregates)
            .first()
        )
        return loglik, np.array(gradient), np.array(neg_hessian)

    return evaluate
