"""Time series analyses of cases per country.

``daily_cases`` is the output of ``epipanel.plans.cases.country_days``, with one row per country
and date. ``populations`` is the output of ``epipanel.plans.countries.populations``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from epipanel.functions.aggregates import argmax_label
from epipanel.functions.arithmetic import min_count_for_rate, per_million
from epipanel.functions.dates import DAYS_PER_WEEK
from epipanel.operators.series import (
    by_date,
    by_day,
    over_trailing_days,
    run_id,
    to_date_so_far,
    trailing_days,
    value_at,
)
from epipanel.plans.cases import country_weeks

OUTBREAK_CASES = 100
HIGH_WEEKLY_INCIDENCE = 500
MIN_WAVE_DAYS = 14


def cumulative_cases(
    daily_cases: DataFrame,
    populations: DataFrame,
    outbreak_threshold: int = OUTBREAK_CASES,
) -> DataFrame:
    """Add running totals and the days since the total first reached ``outbreak_threshold``."""
    window = to_date_so_far("country")
    totals = daily_cases.withColumn("cumulative", F.sum("cases").over(window))
    outbreak_date = F.min(
        when(col("cumulative") >= outbreak_threshold, col("date"))
    ).over(window)
    # Apply both window functions before the join, which does not preserve the date ordering.
    aligned = totals.withColumn("outbreak_day", datediff("date", outbreak_date))
    return aligned.join(populations, "country", "left").select(
        *totals.columns,
        per_million(col("cumulative"), col("population")).alias("cumulative_per_mil"),
        "outbreak_day",
    )


def rolling_incidence(daily_cases: DataFrame, populations: DataFrame) -> DataFrame:
    """Return the 7-day mean and 14-day cases per million; windows span calendar days, not rows."""
    window_7d = trailing_days(7, "country")
    window_14d = trailing_days(14, "country")
    rolling_totals = daily_cases.select(
        "country",
        "date",
        count("*").over(window_7d).cast("int").alias("days_7"),
        F.sum("cases").over(window_7d).alias("cases_7"),
        F.sum("cases").over(window_14d).alias("cases_14"),
    )
    return rolling_totals.join(populations, "country", "left").select(
        "country",
        "date",
        "days_7",
        "cases_7",
        (col("cases_7") / col("days_7")).alias("mean_7"),
        per_million(col("cases_14"), col("population")).alias("incidence_14"),
    )


def weekly_growth(daily_cases: DataFrame) -> DataFrame:
    """Return case growth over the previous calendar week and the implied doubling time.

    A negative doubling time is a halving time. Incomplete weeks are not extrapolated.
    """
    country_window = Window.partitionBy("country").orderBy("week_start")
    lagged_cases = value_at(
        "cases", "week_start", date_sub("week_start", DAYS_PER_WEEK), country_window
    )
    cases = col("cases")
    prev_cases = col("previous_cases")
    growth = col("growth")
    return (
        country_weeks(daily_cases)
        .withColumn("previous_cases", lagged_cases)
        .withColumn("growth", when((cases > 0) & (prev_cases > 0), cases / prev_cases))
        .withColumn(
            "doubling_days", try_divide(lit(DAYS_PER_WEEK * math.log(2)), ln(growth))
        )
    )


def case_waves(
    daily_cases: DataFrame,
    populations: DataFrame,
    high_incidence: int = HIGH_WEEKLY_INCIDENCE,
    min_days: int = MIN_WAVE_DAYS,
) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive high-incidence days, with totals and peaks.

    A day qualifies, even if unreported, when its trailing 7-day total reaches ``high_incidence``
    cases per million. Countries without a known population are excluded.
    """
    thresholds = populations.select(
        "country",
        min_count_for_rate(high_incidence, col("population")).alias("threshold"),
    )
    high_incidence_days = (
        _fill_unreported_days(daily_cases, thresholds)
        .withColumn(
            "cases_7", over_trailing_days("sum(cases)", DAYS_PER_WEEK, "country")
        )
        .filter(col("cases_7") >= col("threshold"))
    )
    runs = (
        high_incidence_days.withColumn("run", run_id("country"))
        .groupBy("country", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("cases").alias("cases"),
            argmax_label(col("date"), col("cases_7")).alias("peak_date"),
            F.max("cases_7").alias("peak_cases_7"),
        )
    )
    waves = runs.filter(datediff("end_date", "start_date") + 1 >= min_days)
    wave_number = row_number().over(Window.partitionBy("country").orderBy("run"))
    return waves.withColumn("run", wave_number).withColumnRenamed("run", "wave")


def case_spikes(
    daily_cases: DataFrame,
    baseline_days: int = 14,
    min_periods: int = 7,
    min_spike_cases: int = 100,
    spike_factor: int = 5,
) -> DataFrame:
    """Flag negative counts as corrections, and counts far above the rolling median as spikes.

    ``baseline`` is the median over the preceding ``baseline_days`` calendar days, or null if fewer
    than ``min_periods`` of those days were reported.
    """
    cases = col("cases")
    baseline_window = by_day("country").rangeBetween(-baseline_days, -1)
    candidates = (
        daily_cases.withColumn("recent", collect_list(cases).over(baseline_window))
        .filter((cases < 0) | (cases >= min_spike_cases))
        .withColumn("recent", sort_array("recent"))
    )
    baseline = when(F.size("recent") >= min_periods, _median_of_sorted(col("recent")))
    label = when(cases < 0, "correction").when(
        cases > spike_factor * col("baseline"), "spike"
    )
    classified = candidates.select(
        *daily_cases.columns, baseline.alias("baseline")
    ).withColumn("kind", label)
    return classified.dropna(subset="kind")


def absorb_negative_corrections(daily_cases: DataFrame) -> DataFrame:
    """Offset negative counts against the nearest preceding days, so that no day is negative.

    In reverse date order, the unapplied correction (floored at zero) equals the running sum's
    drawdown from its running maximum. This lets two windows replace a day-by-day loop.
    """
    reverse_window = Window.partitionBy("country").orderBy(desc("date"))
    cumulative_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    deficit = greatest(F.max("running").over(cumulative_window), lit(0)) - col(
        "running"
    )
    carried_deficit = lag("debt_left", 1, 0).over(reverse_window)
    return (
        daily_cases.withColumn("running", F.sum("cases").over(cumulative_window))
        .withColumn("debt_left", deficit)
        .withColumn("adjusted", greatest(col("cases") - carried_deficit, lit(0)))
        .select(*daily_cases.columns, "adjusted", "debt_left")
    )


def _fill_unreported_days(daily_cases: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Zero-fill missing dates within a series when their trailing 7-day window contains a report.

    Neither the explode nor the ``thresholds`` join preserves ordering, so one sort follows both.
    """
    days_to_next = datediff(lead("date").over(by_date("country")), "date")
    days_covered = least(coalesce(days_to_next, lit(1)), lit(DAYS_PER_WEEK))
    exploded = (
        daily_cases.withColumn("covered", days_covered)
        .join(thresholds, "country")
        .withColumn("offset", explode(sequence(lit(0), col("covered") - 1)))
    )
    return exploded.select(
        "country",
        "threshold",
        date_add("date", col("offset")).alias("date"),
        when(col("offset") == 0, col("cases")).otherwise(0).alias("cases"),
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
