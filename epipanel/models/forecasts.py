"""Daily case forecasts and next-week surge prediction.

Both models are pooled across countries to stabilise estimates for short or noisy series.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    expm1,
    first,
    floor,
    get,
    lit,
    ln,
    log1p,
    max_by,
    min_by,
    pmod,
    sequence,
    unix_date,
    when,
)

from epipanel.functions.arithmetic import clamp_non_negative, clamp
from epipanel.functions.dates import DAYS_PER_WEEK, week_start
from epipanel.functions.predicates import all_not_null
from epipanel.operators.moments import (
    cross_product_matrix,
    linear_combination,
    ridge_coefficients,
)
from epipanel.storage.workspace import checkpointed

LAST_KNOWN_DAY = dt.date(2021, 5, 9)
HORIZON_DAYS = 14
FIRST_SCORED_WEEK = dt.date(2021, 2, 1)

_SEASONALITY_WEEKS = 8
_TREND_WEEKS = 4
_RIDGE_PENALTY = 10.0
# Log growth beyond this is a reporting artefact, which a linear model shouldn't extrapolate.
_MAX_LOG_GROWTH = 1.5


def forecast(
    days: DataFrame, last_known: dt.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each country's cases for ``horizon`` days, using only data up to ``last_known``.

    Log daily cases are modelled as the latest week's level plus the country's day-of-week
    seasonality, corrected for recent growth. The correction is fitted on rolling-origin backtests
    spaced ``horizon`` days apart over the full history. ``baseline`` is the last reported count. It
    serves as the naive benchmark and as the fallback for countries with no reports in two months.
    """
    history = days.filter(col("date") <= last_known)
    history = checkpointed(
        history.withColumn("cases", clamp_non_negative(col("cases")))
    )
    # The explode is bounded: each day is a target for one origin and in the lookback of only a few.
    age_days = datediff(lit(last_known), "date")
    min_origin_index = clamp_non_negative(
        floor((age_days - _SEASONALITY_WEEKS * DAYS_PER_WEEK) / horizon) + 1
    )
    origin_days = (
        history.withColumn(
            "back", explode(sequence(min_origin_index, floor(age_days / horizon) + 1))
        )
        .withColumn(
            "origin", date_sub(lit(last_known), (col("back") * horizon).cast("int"))
        )
        .withColumns({"ahead": datediff("date", "origin"), "y": log1p("cases")})
    )
    features = checkpointed(_build_origin_features(origin_days))
    targets = origin_days.filter(col("ahead").between(1, horizon))
    log_cases = _fit_backtest_correction(
        targets.join(features, ["country", "origin"]), horizon
    )
    predicted = clamp_non_negative(F.round(expm1(log_cases), 4))
    return (
        history.groupBy("country")
        .agg(max_by("cases", "date").alias("baseline"))
        .join(features.filter(col("origin") == last_known), "country", "left")
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            "country",
            date_add(lit(last_known), "ahead").alias("date"),
            "baseline",
            coalesce(predicted, "baseline").alias("predicted"),
        )
    )


def forecast_daily_cases(
    days: DataFrame, last_known: dt.date = LAST_KNOWN_DAY, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Join the ``forecast`` to the ``actual`` counts reported after ``last_known``."""
    actuals = days.filter(col("date") > last_known).select(
        "country", "date", clamp_non_negative(col("cases")).alias("actual")
    )
    return actuals.join(forecast(days, last_known, horizon), ["country", "date"])


def predict_case_surge(
    days: DataFrame, first_scored: dt.date = FIRST_SCORED_WEEK, min_cases: int = 50
) -> DataFrame:
    """Predict the probability that next week's cases exceed this week's by more than 20%.

    A logistic regression is trained on the weeks before ``first_scored`` and scores the rest, which
    are returned with their ``surged`` label. The score is constant unless the training data
    contains both classes.
    """
    is_eligible = (col("cases") >= min_cases) & all_not_null("surged")
    examples = checkpointed(_build_surge_examples(days).filter(is_eligible))
    is_training = col("week_start") < first_scored
    training = examples.filter(is_training).select(
        array_to_vector("signals").alias("features"),
        col("surged").cast("double").alias("label"),
    )
    num_examples, num_surges = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    score = lit((num_surges + 1) / (num_examples + 2))
    if 0 < num_surges < num_examples:
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(training)
        features = [col("signals")[i] for i in range(model.numFeatures)]
        log_odds = (
            linear_combination(features, model.coefficients.toArray()) + model.intercept
        )
        score = F.round(1 / (1 + exp(-log_odds)), 6)
    return examples.filter(~is_training).withColumn("score", score).drop("signals")


def _build_origin_features(origin_days: DataFrame) -> DataFrame:
    """Compute ``level``, ``growth`` and day-of-week seasonality (``rhythm``) at each origin."""
    days_ahead = col("ahead")
    y = col("y")
    mean = col("mean")
    age_weeks = col("age")
    weekdays = range(DAYS_PER_WEEK)
    weekday_values = [
        F.max(when(pmod(days_ahead, lit(DAYS_PER_WEEK)) == day, y)) for day in weekdays
    ]
    weeks = (
        origin_days.withColumn("age", floor(-days_ahead / DAYS_PER_WEEK))
        .filter(age_weeks.between(0, _SEASONALITY_WEEKS - 1))
        .groupBy("country", "origin", "age")
        .agg(avg(y).alias("mean"), array(*weekday_values).alias("days"))
    )
    weekly_means = [
        F.max(when(age_weeks == week, mean)) for week in range(_TREND_WEEKS)
    ]
    growth = [
        _clip_log_ratio(later - earlier) for later, earlier in pairwise(weekly_means)
    ]
    return weeks.groupBy("country", "origin").agg(
        min_by(mean, age_weeks).alias("level"),
        array(*growth).alias("growth"),
        array(*(avg(col("days")[day] - mean) for day in weekdays)).alias("rhythm"),
    )


def _fit_backtest_correction(backtests: DataFrame, horizon: int) -> Column:
    """Fit a ridge model to backtest residuals and return the corrected log-cases expression."""
    days_ahead, level = col("ahead"), col("level")
    seasonality = coalesce(get("rhythm", days_ahead % DAYS_PER_WEEK), lit(0.0))
    growth = [col("growth")[week] for week in range(_TREND_WEEKS - 1)]
    extrapolated_growth = [rate * days_ahead / horizon for rate in growth]
    features = [lit(1.0), level, seasonality, *growth, *extrapolated_growth]
    gram_matrix = cross_product_matrix(
        backtests, [*features, col("y") - level - seasonality]
    )
    coefficients = ridge_coefficients(gram_matrix, [_RIDGE_PENALTY] * len(features))
    return level + seasonality + linear_combination(features, coefficients)


def _build_surge_examples(days: DataFrame) -> DataFrame:
    """Build point-in-time features (``signals``) and the ``surged`` label per country-week."""
    cases = col("cases")
    weeks = days.groupBy("country", week_start("date").alias("week_start")).agg(
        F.sum(cases).alias("cases"),
        log1p(clamp_non_negative(F.sum(cases))).alias("total"),
        avg(when(cases > 0, log1p(cases))).alias("typical_day"),
        ln(count("*") / DAYS_PER_WEEK).alias("coverage"),
    )
    growth = [
        col(name) - _lead_by_weeks(name, -lag)
        for name in ("total", "typical_day")
        for lag in range(1, _TREND_WEEKS + 1)
    ]
    # A total far above seven typical days indicates a reporting backlog that won't recur next week.
    backlog = col("total") - col("typical_day") - math.log(DAYS_PER_WEEK)
    features = array(*map(_clip_log_ratio, [*growth, backlog, col("coverage")]))
    next_week_cases = _lead_by_weeks("cases", 1)
    surged = next_week_cases.cast("decimal(19,0)") * 5 > cases.cast("decimal(19,0)") * 6
    return weeks.select(
        "country",
        "week_start",
        "cases",
        surged.alias("surged"),
        features.alias("signals"),
    )


def _lead_by_weeks(column: str, weeks: int) -> Column:
    """Return a country's value exactly ``weeks`` calendar weeks later, or null if it is missing."""
    offset_days = weeks * DAYS_PER_WEEK
    country_window = Window.partitionBy("country").orderBy(unix_date("week_start"))
    return first(column).over(country_window.rangeBetween(offset_days, offset_days))


def _clip_log_ratio(log_ratio: Column) -> Column:
    """Clip a log ratio to +/- ``_MAX_LOG_GROWTH``, treating null as 0 (no change)."""
    return clamp(coalesce(log_ratio, lit(0.0)), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)
