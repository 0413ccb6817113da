"""The panel's static country attributes and the join fan-out they cause per case row.

Duplicate keys in a country table multiply that country's rows, sometimes across several joins.
Just 100 copies of one national row and one profile produce 10^14 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    struct,
)

from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import union_by_name
from epipanel.operators.joins import left_join_skewed, left_join
from epipanel.operators.salting import multiplying_left_join, with_row_ids
from epipanel.plans import countries
from epipanel.sources.catalog import Sources

# A single task can produce this many rows in seconds.
MAX_UNSPLIT_ROWS = 5_000_000

_RELIGION_CHUNK_SIZE = 32


def country_attributes(
    sources: Sources,
    crosswalk_df: DataFrame | None = None,
    profiles: DataFrame | None = None,
    max_unsplit_rows: int = MAX_UNSPLIT_ROWS,
) -> DataFrame:
    """Return attributes by case-table country and capital, with ``religions`` as chunked arrays.

    ``crosswalk_df`` and ``profiles`` override those derived from ``sources``. If a country could
    exceed ``max_unsplit_rows``, each join's fan-out is measured and its skewed keys are salted.
    """
    join = (
        multiplying_left_join
        if _attribute_row_upper_bound(sources) > max_unsplit_rows
        else left_join
    )
    if crosswalk_df is None:
        crosswalk_df = countries.crosswalk(sources.lookup, sources.countries, join)
    if profiles is None:
        profiles = countries.profiles(sources.countries)
    life_expectancy = countries.life_expectancy_change(
        sources.life_expectancy, join=join
    )
    economy_dfs = [
        df.withColumnRenamed("country", "country2")
        for df in (
            countries.gdp_per_capita(sources.economies),
            countries.latest_indicators(sources.economies),
        )
    ]
    religions = countries.religion_shares(
        sources.religions, sources.lookup, crosswalk_df, join=join
    )
    join_specs = [
        (profiles.drop("country", "life_expectancy"), "iso3"),
        (life_expectancy.drop("country"), "iso3"),
        *((df, "country2") for df in economy_dfs),
        (countries.national_rows(sources.lookup).drop("iso3"), "country"),
        (_chunk_religions(religions), "country"),
    ]
    joined = crosswalk_df.filter(all_not_null("country1")).withColumnRenamed(
        "country1", "country"
    )
    for right, join_key in join_specs:
        joined = join(joined, right, [join_key])
    return joined.drop("iso3", "country2")


def attribute_counts(sources: Sources) -> DataFrame:
    """Return each country's attribute fan-out ``factor`` and number of distinct ``religions``.

    Multiplies each source's row counts per join key instead of materialising the joined rows.
    """

    def count_by_key(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias(count_col))

    def fan_out(count_col: str) -> Column:
        return coalesce(count_col, lit(1))

    def prepare_snapshot(df: DataFrame) -> DataFrame:
        return _filter_year(df, countries.SNAPSHOT_YEAR).withColumnRenamed(
            "country", "country2"
        )

    life_start, life_end = _life_expectancy_snapshots(sources)
    life_end = count_by_key(life_end, "ends", "country")
    life_counts = (
        left_join_skewed(
            count_by_key(life_start, "n", "country", "iso3"), life_end, ["country"]
        )
        .groupBy("iso3")
        .agg(F.sum(col("n") * fan_out("ends")).alias("life_rows"))
    )
    religions = prepare_snapshot(sources.religions)
    profiles = sources.countries.withColumnRenamed("country", "country2")
    national = countries.national_rows(sources.lookup).filter(all_not_null("country"))
    join_specs = [
        (count_by_key(national, "populations", "country"), "country"),
        (count_by_key(profiles, "spellings", "iso3", "country2"), "iso3"),
        (count_by_key(profiles, "profiles", "iso3"), "iso3"),
        (life_counts, "iso3"),
        (
            count_by_key(prepare_snapshot(sources.economies), "gdp_rows", "country2"),
            "country2",
        ),
        (count_by_key(religions, "faith_rows", "country2"), "country2"),
    ]
    key_counts = count_by_key(national, "national", "country", "iso3")
    for right, join_key in join_specs:
        key_counts = left_join_skewed(key_counts, right, [join_key])

    crosswalk_rows = col("national") * fan_out("spellings")
    population_rows = F.max("populations")
    indicator_rows = F.sum(
        crosswalk_rows
        * fan_out("profiles")
        * fan_out("life_rows")
        * fan_out("gdp_rows")
    )
    religion_rows = coalesce(
        F.sum(crosswalk_rows * col("faith_rows")) * population_rows, lit(1)
    )
    factors = key_counts.groupBy("country").agg(
        (indicator_rows * population_rows * religion_rows).alias("factor")
    )
    religion_counts = (
        key_counts.join(religions.select("country2", "religion").distinct(), "country2")
        .groupBy("country")
        .agg(count_distinct("religion").alias("religions"))
    )
    return factors.join(religion_counts, "country", "left")


def _attribute_row_upper_bound(sources: Sources) -> int:
    """Return an upper bound on attribute rows per country, using each join key's top frequency."""
    national = countries.national_rows(sources.lookup)
    life_start, life_end = _life_expectancy_snapshots(sources)
    # (table, join key, number of joins in which its duplicates multiply rows)
    key_specs = [
        (national, "country", 4),
        (sources.countries, "iso3", 3),
        (life_start, "iso3", 1),
        (life_end, "country", 1),
        (_filter_year(sources.economies, countries.SNAPSHOT_YEAR), "country", 1),
        (_filter_year(sources.religions, countries.SNAPSHOT_YEAR), "country", 1),
    ]
    key_values = union_by_name(
        df.select(lit(index).alias("place"), col(key).alias("value"))
        for index, (df, key, _) in enumerate(key_specs)
    )
    max_counts = (
        key_values.dropna()
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .max("count")
    )
    return math.prod(
        max_count ** key_specs[index][2] for index, max_count in max_counts.collect()
    )


def _chunk_religions(religions: DataFrame) -> DataFrame:
    """Collect each country's religions into bounded-size arrays, to be exploded after sorting."""
    entry = struct("religion", "believer_percentage")
    entries = religions.select("country", entry.alias("entry"))
    # Sorting keeps a country's rows contiguous and makes row IDs deterministic on task retry.
    sorted_entries = entries.sortWithinPartitions("country", "entry")
    chunks = with_row_ids(sorted_entries, "row").groupBy(
        "country", floor(col("row") / _RELIGION_CHUNK_SIZE)
    )
    return chunks.agg(collect_list("entry").alias("religions")).select(
        "country", "religions"
    )


def _filter_year(df: DataFrame, year: int) -> DataFrame:
    return df.filter(col("year") == year)


def _life_expectancy_snapshots(sources: Sources) -> list[DataFrame]:
    years = countries.LIFE_START_YEAR, countries.LIFE_END_YEAR
    return [_filter_year(sources.life_expectancy, year) for year in years]
