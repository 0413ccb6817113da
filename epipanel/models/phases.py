"""Changepoint detection that segments each country's series into growth and decline phases.

Each phase is a linear fit to the log of weekly mean cases. The best segmentation is found exactly
by optimal partitioning (Jackson et al., 2005). Spark first aggregates each country to one row per
week, so group size is bounded by the number of calendar weeks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from epipanel.functions.arithmetic import clamp_non_negative
from epipanel.functions.dates import DAYS_PER_WEEK
from epipanel.operators.grouping import repartition_across_cores
from epipanel.plans.cases import country_weeks

_PHASES_SCHEMA = pa.schema(
    {
        "country": pa.string(),
        "phase": pa.int32(),
        "first_week": pa.date32(),
        "last_week": pa.date32(),
        "weeks": pa.int32(),
        "cases": pa.int64(),
        "weekly_factor": pa.float64(),
    }
)
_MIN_PHASE_WEEKS = 3


def growth_phases(days: DataFrame, phase_cost: float = 1.0) -> DataFrame:
    """Return the phases that minimise the residual sum of squares plus ``phase_cost`` per phase.

    A phase spans at least three reported weeks; countries with fewer are omitted. ``weekly_factor``
    is the multiplicative change in cases per calendar week. Negative counts are treated as 0.
    """
    weeks = country_weeks(days.withColumn("cases", clamp_non_negative(col("cases"))))
    by_country = repartition_across_cores(weeks, "country").groupBy("country")
    return by_country.applyInArrow(
        lambda series: _segment_country_phases(series, phase_cost),
        from_arrow_schema(_PHASES_SCHEMA),
    )


def _segment_country_phases(weeks: pa.Table, phase_cost: float) -> pa.Table:
    weeks = weeks.sort_by("week_start")
    week_starts = weeks["week_start"]
    cases = weeks["cases"].to_numpy()
    x = week_starts.cast(pa.int32()).to_numpy() / DAYS_PER_WEEK
    y = np.log1p(cases / weeks["days"].to_numpy())

    min_cost = np.append(0, np.full(len(weeks), np.inf))
    last_phase = {}
    for end in range(_MIN_PHASE_WEEKS, len(weeks) + 1):
        slopes, residual_ss = _fit_trailing_segments(x[:end], y[:end])
        costs = min_cost[: len(residual_ss)] + residual_ss + phase_cost
        start = int(costs.argmin())
        min_cost[end], last_phase[end] = costs[start], (start, slopes[start])

    phases, end = [], len(weeks)
    while end in last_phase:
        start, slope = last_phase[end]
        phases.append(
            (
                week_starts[start],
                week_starts[end - 1],
                end - start,
                cases[start:end].sum(),
                np.exp(slope),
            )
        )
        end = start
    rows = [
        (weeks["country"][0], n, *phase)
        for n, phase in enumerate(reversed(phases), start=1)
    ]
    return pa.Table.from_pylist(
        [dict(zip(_PHASES_SCHEMA.names, row)) for row in rows], _PHASES_SCHEMA
    )


def _fit_trailing_segments(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slope and residual sum of squares of each valid segment ending at ``x[-1]``."""

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[_MIN_PHASE_WEEKS - 1 :][::-1]

    x, y = x - x[-1], y - y[-1]
    count, sum_x, sum_y = map(suffix_sums, (np.ones(len(x)), x, y))
    centred_sum_xy = suffix_sums(x * y) - sum_x * sum_y / count
    slopes = centred_sum_xy / (suffix_sums(x * x) - sum_x**2 / count)
    return slopes, suffix_sums(y * y) - sum_y**2 / count - slopes * centred_sum_xy
