"""Exponential smoothing of each country's daily cases."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def smooth_case_trend(
    days: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Add the ``level`` and ``trend`` from Holt's linear smoothing, one step per reported day.

    Negative counts are treated as 0, and each series is initialised at its first count with zero
    trend. Window functions can't reference their own previous result, so the recurrence runs on one
    Arrow table per country, each with at most one row per calendar day.
    """

    def update_state(state: tuple[float, float], count: float) -> tuple[float, float]:
        level, trend = state
        new_level = level_weight * count + (1 - level_weight) * (level + trend)
        return (
            new_level,
            trend_weight * (new_level - level) + (1 - trend_weight) * trend,
        )

    def smooth_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        first, *rest = np.maximum(series["cases"].to_numpy(), 0.0).tolist()
        level, trend = zip(
            *accumulate(rest, update_state, initial=(first, 0.0)), strict=True
        )
        return series.append_column("level", [level]).append_column("trend", [trend])

    schema = "country string, date date, cases bigint, level double, trend double"
    return days.groupBy("country").applyInArrow(smooth_series, schema)
