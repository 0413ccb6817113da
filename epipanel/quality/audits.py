"""Audits of the panel's join fan-out, missing data and issues inherited from its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from epipanel.functions.arithmetic import PERCENT, percentage, rounded_ratio
from epipanel.functions.dates import month_start
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import max_per_group, union_by_name
from epipanel.operators.joins import left_join_skewed
from epipanel.operators.series import gaps
from epipanel.plans import countries
from epipanel.plans.attributes import attribute_counts
from epipanel.plans.cases import COUNTRY_DAY
from epipanel.plans.feeds import feed_reports
from epipanel.sources.catalog import Sources


def panel_fanout(sources: Sources) -> DataFrame:
    """Return each country's panel row count after join fan-out, and the naive sum of its cases.

    Results are computed from row counts without materialising the fan-out, so the audit can detect
    a row explosion before an expensive build.
    """
    case_counts = sources.cases.groupBy(*COUNTRY_DAY, "confirmed").agg(
        count("*").alias("copies")
    )
    test_rows = sources.tests.groupBy(COUNTRY_DAY).agg(count("*").alias("test_rows"))
    row_count = col("copies")
    confirmed = col("confirmed")
    joined_row_count = row_count * coalesce("test_rows", lit(1))
    counts = (
        case_counts.join(test_rows, COUNTRY_DAY, "left")
        .groupBy("country")
        .agg(
            F.sum(row_count).alias("case_rows"),
            F.sum(row_count * confirmed).alias("case_total"),
            F.sum(joined_row_count).alias("tested_rows"),
            F.sum(joined_row_count * confirmed).alias("tested_total"),
            F.sum(confirmed).alias("safe_total"),
        )
    )
    entity_counts = (
        sources.tests.select(*COUNTRY_DAY, "entity")
        .distinct()
        .join(sources.cases.select(COUNTRY_DAY).distinct(), COUNTRY_DAY, "left_semi")
        .groupBy("country")
        .agg(count_distinct("entity").alias("entities"))
    )
    fanout_factors = attribute_counts(sources).join(entity_counts, "country", "left")
    # Countries without a national row have a null fan-out factor, so their counts are unchanged.
    return counts.join(fanout_factors, "country", "left").select(
        "country",
        "case_rows",
        coalesce(col("tested_rows") * col("factor"), "case_rows").alias("panel_rows"),
        coalesce("entities", lit(0)).alias("entities"),
        coalesce("religions", lit(0)).alias("religions"),
        coalesce(col("tested_total") * col("factor"), "case_total").alias(
            "plain_total"
        ),
        "safe_total",
    )


def country_links(sources: Sources) -> DataFrame:
    """Flag which tables each reporting country matches when joined by name, code or capital."""
    sources.check()

    def flag_distinct_keys(df: DataFrame, join_key: str, flag: str) -> DataFrame:
        return df.select(join_key).distinct().withColumn(flag, lit(True))

    is_snapshot_year = col("year") == countries.SNAPSHOT_YEAR
    join_specs = [
        (sources.economies.filter(is_snapshot_year), "country", "has_economy"),
        (sources.religions.filter(is_snapshot_year), "country", "has_religions"),
        (
            sources.weather.withColumnRenamed("city", "capital_city"),
            "capital_city",
            "has_weather",
        ),
    ]
    profiles = countries.profiles(sources.countries).withColumn(
        "has_profile", lit(True)
    )
    for df, join_key, flag in join_specs:
        profiles = left_join_skewed(
            profiles, flag_distinct_keys(df, join_key, flag), [join_key]
        )
    life_expectancy = sources.life_expectancy.filter(
        col("year") == countries.LIFE_START_YEAR
    )
    flags = [
        "has_profile",
        "has_economy",
        "has_religions",
        "has_life_expectancy",
        "has_weather",
    ]
    code_flags = union_by_name(
        [profiles, flag_distinct_keys(life_expectancy, "iso3", "has_life_expectancy")]
    )
    codes = countries.national_codes(sources.lookup)
    joined = left_join_skewed(
        codes, max_per_group(code_flags, ["iso3"], flags), ["iso3"]
    )
    country_flags = max_per_group(joined, ["country"], flags).withColumn(
        "has_national_row", lit(True)
    )
    test_rows = sources.tests.groupBy("country").agg(count("*").alias("test_rows"))
    unmatched_test_rows = when(col("has_national_row").isNull(), col("test_rows"))
    return (
        sources.cases.filter(all_not_null("country"))
        .select("country")
        .distinct()
        .join(country_flags, "country", "left")
        .join(test_rows, "country", "left")
        .select(
            "country",
            *(
                col(flag).isNotNull().alias(flag)
                for flag in ["has_national_row", *flags]
            ),
            coalesce(unmatched_test_rows, lit(0)).alias("lost_test_rows"),
        )
    )


def panel_completeness(panel: DataFrame) -> DataFrame:
    """Return the percentage of country-days with a non-null value, per month and panel column."""
    columns = [name for name in panel.columns if name not in COUNTRY_DAY]
    # Pack the non-null flags into a bitmask to keep shuffled rows narrow.
    bits = {name: 2**index for index, name in enumerate(columns)}
    non_null_mask = sum(
        all_not_null(name).cast("long") * bit for name, bit in bits.items()
    )
    daily_masks = panel.groupBy(COUNTRY_DAY).agg(bit_or(non_null_mask).alias("known"))
    monthly_counts = daily_masks.groupBy(month_start("date").alias("month")).agg(
        count("*").alias("country_days"),
        *(
            count_if(col("known").bitwiseAND(bit) > 0).alias(name)
            for name, bit in bits.items()
        ),
    )
    unpivoted = monthly_counts.unpivot(
        ["month", "country_days"], columns, "column_name", "filled_days"
    )
    return unpivoted.withColumn(
        "filled_perc", percentage(col("filled_days"), col("country_days"))
    )


def province_populations(lookup: DataFrame) -> DataFrame:
    """Reconcile province totals against the national population for countries with provinces."""
    areas = max_per_group(
        lookup.filter(all_not_null("country")), ["country", "province"], ["population"]
    )
    is_province = col("province").isNotNull()
    population = col("population")
    totals = areas.groupBy("country").agg(
        count("province").alias("provinces"),
        count_if(is_province & population.isNull()).alias("unknown_provinces"),
        F.sum(when(is_province, population)).alias("province_total"),
        F.max(when(~is_province, population)).alias("national_population"),
    )
    province_total = col("province_total")
    national_total = col("national_population")
    return totals.filter(col("provinces") > 0).withColumns(
        {
            "difference": province_total - national_total,
            "covered_perc": rounded_ratio(province_total, national_total, PERCENT),
        }
    )


def reporting_gaps(cases: DataFrame, tests: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive reports for each feed and place."""
    reports = feed_reports(
        cases.filter(all_not_null("confirmed")),
        tests.filter(all_not_null("tests_performed")),
        weather,
    )
    return gaps(reports.distinct(), ["feed", "place"])


def dominant_cities(weather: DataFrame, share_threshold: float) -> DataFrame:
    """Return cities whose share of the readings with a non-null city exceeds ``share_threshold``.

    Counts are exact: each task emits one partial count per city, which is cheaper than a sketch.
    """
    city_counts = (
        weather.filter(all_not_null("city"))
        .groupBy("city")
        .agg(count("*").alias("readings"))
    )
    with_total = city_counts.withColumn(
        "total_readings", city_counts.agg(F.sum("readings")).scalar()
    )
    return with_total.filter(col("readings") > share_threshold * col("total_readings"))
