"""Cross-country comparisons and global case aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, when

from epipanel.functions.aggregates import argmax_label
from epipanel.functions.arithmetic import MILLION, per_million, rounded_ratio
from epipanel.operators.ordering import with_rank, with_running_total
from epipanel.operators.series import value_at
from epipanel.plans.cases import country_months, with_calendar


def world_daily_curve(daily_cases: DataFrame, populations: DataFrame) -> DataFrame:
    """Return global new and cumulative cases, incidence and the top country for each date.

    Incidence includes only countries that reported on that date and have a known population.
    """
    cases = col("cases")
    population = col("population")
    cases_with_population = F.sum(when(population.isNotNull(), cases))
    global_totals = (
        daily_cases.join(populations, "country", "left")
        .groupBy("date")
        .agg(
            count("*").alias("countries"),
            F.sum(cases).alias("cases"),
            per_million(cases_with_population, F.sum(population)).alias("incidence"),
            argmax_label(col("country"), cases).alias("top_country"),
            F.max(cases).alias("top_cases"),
        )
    )
    return with_running_total(global_totals, "cumulative", cases, [col("date")]).select(
        "date",
        "countries",
        "cases",
        "cumulative",
        "incidence",
        "top_country",
        "top_cases",
    )


def monthly_country_ranks(daily_cases: DataFrame, populations: DataFrame) -> DataFrame:
    """Rank countries by monthly cases per million, with the month-over-month rank change."""
    incidence = rounded_ratio(col("cases"), col("population"), MILLION)
    monthly_rates = (
        country_months(daily_cases)
        .join(populations, "country")
        .select("month", "country", "cases", incidence.alias("conf_per_mil"))
    )
    ranked = with_rank(
        monthly_rates, "month_rank", "conf_per_mil", by=["month"], descending=True
    )
    rank = col("month_rank").cast("int")
    country_window = Window.partitionBy("country").orderBy("month")
    prev_rank = value_at(rank, "month", add_months("month", -1), country_window)
    return ranked.select(
        *monthly_rates.columns,
        rank.alias("month_rank"),
        (prev_rank - rank).alias("places_up"),
    )


def compute_calendar_effects(daily_cases: DataFrame) -> DataFrame:
    """Aggregate cases by country, season and weekend, including all subtotals.

    Rolled-up dimensions are null. Pre-aggregating means the cube expands at most eight rows per
    country instead of every daily row.
    """
    dimensions = ["country", "season", "weekend"]
    pre_aggregated = (
        with_calendar(daily_cases)
        .groupBy(dimensions)
        .agg(
            count("*").alias("days"),
            F.sum("cases").alias("cases"),
            count_if(col("cases") == 0).alias("zero_days"),
        )
    )
    return pre_aggregated.cube(dimensions).agg(
        F.sum("days").alias("days"),
        F.sum("cases").alias("cases"),
        (F.sum("cases") / F.sum("days")).alias("mean_cases"),
        F.sum("zero_days").alias("zero_days"),
    )
