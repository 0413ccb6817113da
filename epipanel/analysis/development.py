"""Analyses of case incidence by wealth, health and religion.

``facts`` is the output of ``epipanel.plans.facts.country_facts``, with one row per country. That
table also scales with the input, so it is ranked with distributed operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from epipanel.functions.aggregates import latest_non_null, pearson_corr
from epipanel.functions.arithmetic import per_million, integer_divide
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import union_by_name
from epipanel.operators.ordering import value_ranks, with_row_number
from epipanel.operators.salting import salted_join
from epipanel.operators.series import value_at
from epipanel.plans.cases import country_months
from epipanel.plans.facts import INDICATORS
from epipanel.storage.workspace import checkpointed

QUINTILES = 5


def compute_development_correlations(facts: DataFrame) -> DataFrame:
    """Return the Pearson and Spearman correlations between incidence and each indicator.

    Countries missing either value are excluded. Every indicator gets a row, even with no data.
    """
    unpivoted = facts.unpivot("incidence", INDICATORS, "indicator", "level")
    pairs = checkpointed(unpivoted.dropna())
    value_cols = ["incidence", "level"]
    stacked_values = pairs.unpivot("indicator", value_cols, "side", "value")
    ranks = value_ranks(stacked_values, "value", by=["indicator", "side"])
    mean_rank = (col("first_rank") + col("last_rank")) / 2
    for col_name in value_cols:
        col_ranks = ranks.filter(col("side") == col_name).select(
            "indicator",
            col("value").alias(col_name),
            mean_rank.alias(f"{col_name}_rank"),
        )
        pairs = checkpointed(salted_join(pairs, col_ranks, [col_name, "indicator"]))
    all_indicators = facts.sparkSession.tvf.explode(lit(INDICATORS)).toDF("indicator")
    return (
        union_by_name([pairs, all_indicators])
        .groupBy("indicator")
        .agg(
            count("level").alias("countries"),
            pearson_corr(col("level"), col("incidence")).alias("pearson"),
            pearson_corr(col("level_rank"), col("incidence_rank")).alias("spearman"),
        )
    )


def compute_incidence_by_wealth_quintile(
    daily_cases: DataFrame, wealth: DataFrame
) -> DataFrame:
    """Return monthly cases per million by GDP per capita quintile, where 1 is the poorest.

    ``wealth`` has one row per country with its ``population`` and ``gdp_per_cap``.
    """
    with_gdp = checkpointed(wealth.filter(col("gdp_per_cap").isNotNull()))
    ranked = with_row_number(with_gdp, "place", [col("gdp_per_cap"), col("country")])
    bucket = integer_divide(
        (col("place") - 1) * QUINTILES, with_gdp.agg(count("*")).scalar()
    )
    quintiles = ranked.select(
        "country", "population", (bucket + 1).cast("int").alias("quintile")
    )
    monthly_totals = (
        country_months(daily_cases)
        .join(quintiles, "country")
        .groupBy("quintile", "month")
        .agg(
            count("*").alias("countries"),
            F.sum("population").alias("population"),
            F.sum("cases").alias("cases"),
        )
    )
    return monthly_totals.withColumn(
        "incidence", per_million(col("cases"), col("population"))
    )


def compute_religion_weighted_incidence(
    adherents: DataFrame, incidence: DataFrame
) -> DataFrame:
    """Return country counts, total adherents and adherent-weighted incidence per religion."""
    weight = col("believers")
    is_majority = weight > col("population") - weight
    return (
        adherents.join(incidence.filter(col("incidence").isNotNull()), "country")
        .groupBy("religion")
        .agg(
            count("*").alias("countries"),
            F.sum(weight).alias("believers"),
            count_if(is_majority).alias("majority_countries"),
            (F.sum(weight * col("incidence")) / F.sum(weight)).alias(
                "weighted_incidence"
            ),
        )
    )


def build_yearly_indicator_history(economies: DataFrame) -> DataFrame:
    """Return yearly GDP per capita and its growth, with forward-filled Gini and mortality."""
    gdp_per_capita = when(col("population") > 0, col("gdp") / col("population"))
    yearly_indicators = (
        economies.filter(all_not_null("country", "year"))
        .groupBy("country", "year")
        .agg(
            F.max(gdp_per_capita).alias("gdp_per_cap"),
            F.max("gini").alias("year_gini"),
            F.max("mortaliy_under5").alias("year_mortality"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("year")
    cumulative_window = country_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    year = col("year")
    gdp_pc = col("gdp_per_cap")
    prev_gdp_pc = col("year_before")
    forward_filled = yearly_indicators.withColumns(
        {
            "year_before": value_at(
                gdp_pc, "year", year.cast("bigint") - 1, country_window
            ),
            "last_gini": latest_non_null(col("year_gini"), year).over(
                cumulative_window
            ),
            "last_mortality": latest_non_null(col("year_mortality"), year).over(
                cumulative_window
            ),
        }
    )
    return forward_filled.select(
        "country",
        "year",
        "gdp_per_cap",
        when((gdp_pc > 0) & (prev_gdp_pc > 0), gdp_pc / prev_gdp_pc).alias(
            "growth_factor"
        ),
        col("last_gini.value").alias("gini"),
        col("last_gini.time").alias("gini_year"),
        col("last_mortality.value").alias("mortality_under5"),
        col("last_mortality.time").alias("mortality_year"),
    )
