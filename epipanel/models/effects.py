"""Two-way fixed effects model of case rates by country and date, fitted by least squares.

Given the date effects, a country's effect is the mean of its residuals. Eliminating the country
effects this way leaves one equation per calendar date, regardless of the number of countries. Spark
aggregates those equations, so the size of the data on the driver depends only on the date count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    inline,
    lit,
    log1p,
    struct,
    unix_date,
)

from epipanel.functions.arithmetic import per_million
from epipanel.session import create_small_dataframe
from epipanel.storage.workspace import checkpointed

# Up to this many dates, the full system (an 18 MB matrix) is aggregated in one pass over the data.
# With more dates, each solver iteration takes one pass instead.
MAX_DENSE_DATES = 1500

_BLOCK_CELLS = 4_000_000
_TOLERANCE = 1e-12


def fit_country_and_day_effects(
    days: DataFrame, populations: DataFrame, max_dense_dates: int = MAX_DENSE_DATES
) -> DataFrame:
    """Model ln(1 + cases per million) as a country effect plus a date effect.

    Returns each exponentiated effect as ``factor``. The date effects sum to 0 within each connected
    component of dates linked by shared countries. Days with negative counts are excluded.
    """
    y = log1p(per_million(col("cases"), col("population")))
    observation = struct(unix_date("date").alias("day"), y.alias("y"))
    # collect_list is bounded: each country has at most one entry per calendar day.
    series = checkpointed(
        days.filter(col("cases") >= 0)
        .join(populations, "country")
        .groupBy("country")
        .agg(collect_list(observation).alias("seen"), avg(y).alias("mean"))
    )
    date_effects = _solve_date_effects(series, max_dense_dates)
    country_effects = (
        series.select("country", inline("seen"))
        .join(broadcast(date_effects.select("day", "effect")), "day")
        .groupBy(lit("country").alias("kind"), col("country").alias("label"))
        .agg(
            count("*").alias("observations"),
            exp(avg(col("y") - col("effect"))).alias("factor"),
        )
    )
    label = date_from_unix_date("day").cast("string")
    return country_effects.union(
        date_effects.select(lit("date"), label, "observations", exp("effect"))
    )


def _solve_date_effects(series: DataFrame, max_dense_dates: int) -> DataFrame:
    """Return one row per observed calendar day with its ``observations`` and ``effect``."""
    daily_totals = (
        series.select("mean", inline("seen"))
        .groupBy("day")
        .agg(count("*"), F.sum(col("y") - col("mean")))
    )
    calendar, counts, demeaned_sums = (
        column.to_numpy() for column in daily_totals.toArrow().sort_by("day")
    )
    if len(calendar) <= max_dense_dates:
        sum_country_means = _sum_country_means_by_date(
            series, calendar, np.eye(len(calendar))
        ).dot
    else:
        sum_country_means = partial(_sum_country_means_by_date, series, calendar)
    effects = _solve_conjugate_gradient(
        lambda x: counts * x - sum_country_means(x),
        target=demeaned_sums,
        tolerance=_TOLERANCE * counts.max(initial=1),
    )
    rows = zip(calendar, counts, effects, strict=True)
    return create_small_dataframe(
        series.sparkSession, rows, "day int, observations bigint, effect double"
    )


def _sum_country_means_by_date(
    series: DataFrame, calendar: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average ``values`` (one row per date) over each country's dates and sum the means by date."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(values)
        block_rows = _BLOCK_CELLS // (len(calendar) + 1) + 1
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch["day"].slice(start, block_rows)
                lengths = pc.list_value_length(block).to_numpy()
                observed_mask = np.zeros((len(block), len(calendar)))
                date_indices = np.searchsorted(calendar, block.flatten().to_numpy())
                observed_mask[
                    np.repeat(np.arange(len(block)), lengths), date_indices
                ] = 1
                total += (observed_mask.T / lengths) @ (observed_mask @ values)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = series.select("seen.day").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    result = np.zeros_like(values)
    result.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return result


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``matvec(x) = target`` for a symmetric, positive semi-definite linear operator.

    Starting from zero, the method converges to the minimum-norm solution. Its effects sum to 0 in
    each connected component of dates, so the components never have to be computed.
    """
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(20 * len(target) + 1):
        if np.abs(residual).max(initial=0) <= tolerance:
            return solution
        product = matvec(direction)
        squared_norm = residual @ residual
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    raise ArithmeticError("the date effects did not converge")
