"""Model each country's case series as a constant baseline plus overlapping Gaussian waves.

Spark aggregates each country to one row per week, which removes day-of-week seasonality and bounds
the group size by the date range. A small least-squares fit then runs per country. Each row of the
parameter matrix describes one wave: log height, peak day and log width. The first row is the
baseline, represented as a wave with a fixed width so large that it is effectively constant.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epipanel.functions.arithmetic import clamp_non_negative
from epipanel.functions.dates import DAYS_PER_WEEK, week_start
from epipanel.operators.series import by_day
from epipanel.operators.sizing import estimate_task_count
from epipanel.storage.workspace import materialise

_FIT_COLUMNS = ["height", "peak", "width", "background_cases", "explained_share"]
_WAVE_SCHEMA = pa.schema(
    {"country": pa.string(), "status": pa.string(), "wave": pa.int32()}
    | dict.fromkeys(_FIT_COLUMNS, pa.float64())
)
_PARAMS_PER_WAVE = 3
_WEEKS_FOR_FIRST_WAVE = 4
_WEEKS_PER_FURTHER_WAVE = 6
_LOOKAHEAD_WAVES = 3
_INITIAL_WIDTH_DAYS = 21
_FLAT_LOG_WIDTH = 30
_BACKLOG_FACTOR = 5
# A fourth-root transform stabilises the variance, which otherwise grows with the counts.
_TRANSFORM_EXPONENT = 0.25
_MAX_ITERATIONS = 200
# If the loss does not improve even at this damping, the fit has reached a minimum.
_MAX_DAMPING = 1e8


def fit_wave_curves(daily_df: DataFrame) -> DataFrame:
    """Return each country's fitted waves, numbered chronologically.

    Each wave has a ``peak_date``, ``peak_cases`` per day, a standard deviation ``width_days`` and a
    ``size``, the total cases under its curve. ``background_cases`` per day and the
    ``explained_share`` of the variance in weekly means describe the country's overall fit.

    Every country has a ``status``: ``fitted``, ``unconverged`` if the fit was still improving at
    the iteration limit, ``flat`` if no wave is distinguishable from noise, or ``too short`` with
    fewer than four weeks of data. The last two produce a single row with null wave columns.
    """
    weekly_df = materialise(_weekly_means(daily_df))
    num_tasks = estimate_task_count(daily_df.sparkSession, weekly_df.count())
    by_country = weekly_df.repartition(num_tasks, "country").groupBy("country")
    return by_country.applyInArrow(
        _fit_country, from_arrow_schema(_WAVE_SCHEMA)
    ).select(
        "country",
        "status",
        "wave",
        date_from_unix_date(F.round("peak").cast("int")).alias("peak_date"),
        col("height").alias("peak_cases"),
        col("width").alias("width_days"),
        (col("height") * col("width") * math.sqrt(2 * math.pi)).alias("size"),
        "background_cases",
        "explained_share",
    )


def _weekly_means(daily_df: DataFrame) -> DataFrame:
    """Average daily cases by week after smoothing reporting artefacts.

    Backlog spikes and negative corrections are replaced with the mean of the surrounding days.
    Otherwise, backlogs would be fitted as separate narrow waves.
    """
    cases = col("cases")
    clamped_cases = clamp_non_negative(col("cases"))
    window = by_day("country").rangeBetween(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    surrounding_sum = F.sum(clamped_cases).over(window) - clamped_cases
    surrounding_mean = try_divide(surrounding_sum, count("*").over(window) - 1)
    expected = col("usual")
    is_artefact = (cases < 0) | (cases > _BACKLOG_FACTOR * (expected + 1))
    return (
        daily_df.withColumn("usual", coalesce(surrounding_mean, clamped_cases))
        .groupBy("country", week_start("date").alias("week"))
        .agg(
            avg(unix_date("date")).alias("day"),
            avg(when(is_artefact, expected).otherwise(cases)).alias("cases"),
            (count("*") / DAYS_PER_WEEK).alias("weight"),
        )
    )


def _fit_country(weeks: pa.Table) -> pa.Table:
    weeks = weeks.sort_by("day")
    days, cases, weights = (
        weeks[name].to_numpy() for name in ("day", "cases", "weight")
    )
    waves, converged = _select_waves(days, cases, weights)
    residuals = cases - _curve_and_jacobian(days, waves)[0]
    if len(waves) > 1:
        status = "fitted" if converged else "unconverged"
    else:
        status = "flat" if len(days) >= _WEEKS_FOR_FIRST_WAVE else "too short"
    summary = {
        "country": weeks["country"][0].as_py(),
        "status": status,
        "background_cases": math.exp(waves[0, 0]) if cases.any() else 0.0,
        "explained_share": (
            1 - np.mean(residuals**2) / cases.var() if np.ptp(cases) else None
        ),
    }
    sorted_waves = sorted(waves[1:], key=lambda wave: wave[1])
    rows = [
        {
            "wave": i,
            "height": math.exp(log_height),
            "peak": peak,
            "width": math.exp(log_width),
            **summary,
        }
        for i, (log_height, peak, log_width) in enumerate(sorted_waves, start=1)
    ]
    return pa.Table.from_pylist(rows or [summary], _WAVE_SCHEMA)


def _select_waves(
    days: np.ndarray, cases: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run forward selection from a baseline-only fit, adding waves while the penalised loss falls."""
    transformed = (cases + 1) ** _TRANSFORM_EXPONENT
    level = np.average(transformed, weights=weights)
    loss = weights @ (transformed - level) ** 2
    converged = True
    waves = _background_params(level ** (1 / _TRANSFORM_EXPONENT) - 1, days)
    trial = _background_params(np.quantile(cases, 0.1), days)
    max_waves = 1 + (len(days) - _WEEKS_FOR_FIRST_WAVE) // _WEEKS_PER_FURTHER_WAVE
    while len(trial) <= max_waves and (
        guess := _guess_next_wave(days, cases, _curve_and_jacobian(days, trial)[0])
    ):
        trial, trial_loss, trial_converged = _optimise_waves(
            np.vstack([trial, guess]), days, cases, weights
        )
        if (
            trial_loss * _required_gain(len(days), len(waves) - 1, len(trial) - 1)
            < loss
        ):
            waves = trial
            loss = trial_loss
            converged = trial_converged
        # One of several similar waves explains little alone, so try a few together before stopping.
        elif len(trial) > _LOOKAHEAD_WAVES:
            break
    return waves, converged


def _background_params(level: float, days: np.ndarray) -> np.ndarray:
    return np.array([[math.log(max(level, 1e-3)), days[0], _FLAT_LOG_WIDTH]])


def _required_gain(weeks: int, waves_before: int, waves_after: int) -> float:
    """Return the factor by which additional waves must reduce the loss.

    This is the Bayesian information criterion with two adjustments: the search for a wave's
    location counts as an extra parameter, and the residual degrees of freedom replace the sample
    size in the exponent, which matters for short series.
    """
    residual_dof = max(weeks - _PARAMS_PER_WAVE * waves_after - 1, 0.5)
    return weeks ** (
        (_PARAMS_PER_WAVE + 1) * (waves_after - waves_before) / residual_dof
    )


def _guess_next_wave(
    days: np.ndarray, cases: np.ndarray, fitted: np.ndarray
) -> list[float] | None:
    """Initialise a wave at the most underpredicted three weeks, or return None if negligible."""
    residual_windows = sliding_window_view(np.pad(cases - fitted, 1, "reflect"), 3)
    residuals = np.maximum(residual_windows.mean(axis=1), 0)
    residuals[residuals <= 0.01 * fitted.max()] = 0
    peak_idx = np.argmax(
        (fitted + residuals) ** _TRANSFORM_EXPONENT - fitted**_TRANSFORM_EXPONENT
    )
    if not residuals[peak_idx]:
        return None
    return [
        math.log(residuals[peak_idx]),
        days[peak_idx],
        math.log(_INITIAL_WIDTH_DAYS),
    ]


def _curve_and_jacobian(
    days: np.ndarray, waves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the waves on each day and its Jacobian with respect to the parameters."""
    log_height, peak, log_width = waves.T
    width = np.exp(log_width)
    z_score = (days[:, None] - peak) / width
    gaussians = np.exp(log_height - z_score**2 / 2)
    derivatives = np.stack(
        [gaussians, gaussians * z_score / width, gaussians * z_score**2], axis=2
    )
    return gaussians.sum(axis=1), derivatives.reshape(len(days), -1).T


def _optimise_waves(
    waves: np.ndarray, days: np.ndarray, cases: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Optimise all waves with Levenberg-Marquardt, constraining peaks to the observed date range.

    Returns the wave parameters, their loss, and whether the optimisation converged.
    """
    log_max_cases = math.log(cases.max())
    lower_bounds = [log_max_cases - 20, days[0], math.log(DAYS_PER_WEEK)]
    upper_bounds = [log_max_cases + 1, days[-1], math.log(days[-1] - days[0])]
    trial, loss, damping = waves, math.inf, 0.1
    for _ in range(_MAX_ITERATIONS):
        fitted, derivatives = _curve_and_jacobian(days, trial)
        residuals = (cases + 1) ** _TRANSFORM_EXPONENT - (
            fitted + 1
        ) ** _TRANSFORM_EXPONENT
        trial_loss = weights @ residuals**2
        if trial_loss >= loss:
            damping *= 5
            if damping > _MAX_DAMPING:
                return waves, loss, True
        elif trial_loss > 0.999 * loss:
            return trial, trial_loss, True
        else:
            waves = trial
            loss = trial_loss
            damping = damping / 3
            jacobian = (
                derivatives
                * _TRANSFORM_EXPONENT
                * (fitted + 1) ** (_TRANSFORM_EXPONENT - 1)
            )
            hessian = (jacobian * weights) @ jacobian.T
            gradient = jacobian @ (weights * residuals)
        step = np.linalg.solve(
            hessian + np.diag(damping * np.diag(hessian) + 1e-9), gradient
        )
        trial = np.clip(waves + step.reshape(waves.shape), lower_bounds, upper_bounds)
        trial[0, 2] = _FLAT_LOG_WIDTH
    return waves, loss, False
