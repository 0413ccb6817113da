"""Build the panel by enriching case rows with tests, country attributes, religions and weather.

Each case row fans out per test entity and religion, and again for every duplicate key in the
other sources. Summing the panel directly therefore overcounts. The reports correct for the
fan-out, and ``epipanel.plans.facts`` provides deduplicated tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline_outer,
    lit,
    substring,
    xxhash64,
)

from epipanel.functions.arithmetic import MILLION, rounded_ratio
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import union_by_name
from epipanel.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_null_safe,
    with_merge_join_hint,
    prefilter,
)
from epipanel.operators.salting import (
    Salting,
    compute_salt_counts,
    salted_join,
    with_row_ids,
)
from epipanel.plans import countries
from epipanel.plans.attributes import country_attributes
from epipanel.plans.cases import COUNTRY_DAY
from epipanel.plans.tiles import RUN, TILE, Tiling
from epipanel.plans.weather import daily_weather
from epipanel.session import run_concurrently
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, Table, columns
from epipanel.storage.folders import CODEC, Folder
from epipanel.storage.versioned import BAND_MARKER
from epipanel.storage.workspace import checkpointed

UNDATED = "undated"

# In a single-day file, each country's values occur in one contiguous block of rows, so only
# low-cardinality columns benefit from dictionary encoding.
_LOW_CARDINALITY_COLUMNS = (
    "date",
    "entity",
    "last_gini",
    "last_mortality_u5",
    "religion",
    "believer_percentage",
    "hours_rain",
)
_DAY_FILE_OPTIONS = {
    "parquet.enable.dictionary": False,
    **{f"parquet.enable.dictionary#{name}": True for name in _LOW_CARDINALITY_COLUMNS},
    "parquet.page.row.count.limit": 200_000,
    "parquet.compression.codec.zstd.level": 9,
}

PANEL = Table(
    "panel",
    columns(
        date=DATE,
        country=TEXT,
        confirmed=LONG,
        conf_per_mil=DOUBLE,
        entity=TEXT,
        tests_performed=LONG,
        test_per_mil=DOUBLE,
        population=LONG,
        population_density=DOUBLE,
        median_age_2018=DOUBLE,
        gdp_per_cap=DOUBLE,
        gini=DOUBLE,
        last_gini=INT,
        mortality_under5=DOUBLE,
        last_mortality_u5=INT,
        life_expectancy_1965=DOUBLE,
        life_expectancy_2015=DOUBLE,
        life_expectancy_difference=DOUBLE,
        religion=TEXT,
        believer_percentage=DOUBLE,
        avg_temp=DOUBLE,
        max_gust=DOUBLE,
        hours_rain=LONG,
        humidity=DOUBLE,
    ),
    key=("date", "country"),
)


class _SkewProfile(NamedTuple):
    """Case and test row counts per country, and the salting needed for skewed countries."""

    counts: DataFrame
    saltings: list[Salting]


@dataclass(frozen=True)
class Enrichment:
    """The tables joined to case rows to build the panel. Case rows must be read from storage.

    Shared by full builds, monthly backfills, refreshes and streams. There are no broadcast hints
    because every source grows with the number of countries; Spark broadcasts a table only when
    its measured size is small enough.

    Daily rows are shuffled once, by tile, and the wide attribute columns are joined last. A tile
    can't split a country-day, so inputs with a skewed country fall back to salted joins.
    """

    capitals: Callable[[], DataFrame]
    attributes: Callable[[], DataFrame]
    tests: DataFrame
    readings: DataFrame

    @classmethod
    def of(
        cls,
        sources: Sources,
        crosswalk_df: DataFrame | None = None,
        profiles: DataFrame | None = None,
    ) -> Enrichment:
        """Validate source schemas and create an instance, optionally overriding crosswalk and profiles.

        The static tables are computed once, on first use.
        """
        sources.check()
        if profiles is None:
            profiles = countries.profiles(sources.countries)
        return cls(
            cache(lambda: checkpointed(countries.capitals(sources.lookup, profiles))),
            cache(
                lambda: checkpointed(
                    country_attributes(sources, crosswalk_df, profiles)
                )
            ),
            sources.tests.filter(all_not_null(*COUNTRY_DAY)),
            sources.weather,
        )

    def on_dates(self, predicate: Column) -> Enrichment:
        """Filter tests and weather readings by a predicate on ``date``."""
        return replace(
            self,
            tests=self.tests.filter(predicate),
            readings=self.readings.filter(predicate),
        )

    def narrowed_to(self, cases: DataFrame) -> Enrichment:
        """Prune tests and weather readings that can't match a small batch of case rows.

        The filter has at most one literal per calendar day and lets scans skip whole row groups.
        """
        case_keys = cases.select(COUNTRY_DAY).filter(all_not_null(*COUNTRY_DAY))
        counts_by_date = dict(case_keys.groupBy("date").count().collect())
        date_literals = [f"DATE '{date}'" for date in counts_by_date]
        filtered = self.on_dates(
            expr(f"date IN ({', '.join(date_literals) or 'NULL'})")
        )
        if sum(counts_by_date.values()) > MAX_BROADCAST_KEYS:
            return filtered
        weather_keys = (
            case_keys.distinct()
            .join(self.capitals(), "country")
            .select(col("capital_city").alias("city"), "date")
        )
        tests, readings = run_concurrently(
            cases.sparkSession,
            [
                lambda: prefilter(filtered.tests, case_keys),
                lambda: prefilter(filtered.readings, weather_keys),
            ],
        )
        return replace(self, tests=tests, readings=readings)

    def apply(self, cases: DataFrame, sort_partitions: bool = False) -> DataFrame:
        """Enrich ``cases`` into panel rows, preserving any extra input columns.

        If ``sort_partitions`` is set, each partition is sorted by date and country.
        """
        skew = self._load(cases)
        if tiling := self._tiling(cases, skew):
            return (
                self._tiled(cases, skew, tiling)
                .sortWithinPartitions(RUN, *PANEL.key)
                .drop(RUN)
            )
        if sort_partitions:
            return self._sorted(cases, skew, ())
        return _select_panel_columns(
            _explode_religions(self._joined(cases, skew)), cases
        )

    def apply_in_order(
        self, cases: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return panel rows sorted by ``partition_cols`` from ``cases``, then by date and country.

        Ties are broken by input order, which also lets the sort split a skewed day across
        partitions. Religions are exploded only after the sort's shuffle.
        """
        return self._sorted(cases, self._load(cases), partition_cols)

    def write_in_order(
        self,
        cases: DataFrame,
        target: Folder,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_month: bool = False,
    ) -> None:
        """Write panel rows to a new folder, with file names that sort in date and country order.

        ``transform`` may add or drop columns. ``by_month`` writes partitions like ``month=2020-03``.
        """
        skew = self._load(cases)
        if not (tiling := self._tiling(cases, skew)):
            partition_cols = {"month": month_name()} if by_month else {}
            panel = transform(
                self._sorted(cases.withColumns(partition_cols), skew, [*partition_cols])
            )
            panel.write.parquet(
                target.path, partitionBy=[*partition_cols], compression=CODEC
            )
            return

        def build_file_path(partition_value: str, file_name: str) -> str:
            run = int(partition_value)
            month_dir = (
                f"month={_epoch_day_to_month(tiling.day_of(run))}/" if by_month else ""
            )
            band_suffix = f"{BAND_MARKER}{run % tiling.bands}"
            return f"{month_dir}part-{run:019d}{band_suffix}{file_name.removeprefix('part')}"

        cities = self.capitals().select(col("capital_city").alias("city"))
        capitals_only = replace(self, readings=prefilter(self.readings, cities))
        tiled = capitals_only._tiled(cases, skew, tiling, as_series=True)
        panel = transform(tiled).sortWithinPartitions(RUN, *PANEL.key)
        with tiling.sortable_scans(
            cases.sparkSession
        ), target.parent.staging() as staging_dir:
            writer = (
                panel.write.options(**_DAY_FILE_OPTIONS)
                if tiling.bands > 1
                else panel.write
            )
            writer.parquet(staging_dir.path, partitionBy=RUN, compression=CODEC)
            target.gather_parts(staging_dir, build_file_path)

    def _load(self, cases: DataFrame) -> _SkewProfile:
        counts, attributes, _ = run_concurrently(
            cases.sparkSession,
            [
                lambda: checkpointed(
                    _count_rows_per_country(cases=cases, tests=self.tests)
                ),
                self.attributes,
                self.capitals,
            ],
        )
        return _SkewProfile(counts, _build_saltings(counts, attributes))

    def _tiling(self, cases: DataFrame, skew: _SkewProfile) -> Tiling | None:
        """Return the tiling, or None if a country is skewed or there are too few rows to tile."""
        if any(salting.parts is not None for salting in skew.saltings):
            return None
        num_case_rows, num_test_rows = skew.counts.agg(
            F.sum("cases"), F.sum("tests")
        ).first()
        if not num_case_rows or not Tiling.suits(num_case_rows + num_test_rows):
            return None
        dates = union_by_name(df.select("date") for df in (cases, self.tests))
        country_names = union_by_name(
            df.select("country") for df in (skew.counts, self.attributes())
        )
        return Tiling.measure(dates, country_names)

    def _tiled(
        self,
        cases: DataFrame,
        skew: _SkewProfile,
        tiling: Tiling,
        as_series: bool = False,
    ) -> DataFrame:
        """Sort-merge join the narrow daily tables per tile, then hash join the attributes."""
        case_countries = skew.counts.filter(col("cases") > 0)
        capitals = checkpointed(
            self.capitals().join(case_countries, "country", "left_semi")
        )
        attributes = self.attributes().join(case_countries, "country", "left_semi")
        city_weather = daily_weather(self.readings.filter(all_not_null("date")))
        weather = salted_join(
            capitals.filter(all_not_null("capital_city")),
            with_merge_join_hint(
                city_weather.withColumnRenamed("city", "capital_city")
            ),
            ["capital_city"],
        )
        capital_lookup = tiling.replicate(capitals).withColumn("known", lit(True))
        country_keys = ["country", TILE]
        day_keys = [RUN, *PANEL.key, TILE]
        joined = (
            tiling.deal(cases, as_series)
            .join(capital_lookup.hint("shuffle_hash"), country_keys, "left")
            .join(
                with_merge_join_hint(tiling.deal(weather)),
                [*day_keys, "capital_city"],
                "left",
            )
        )
        tests = tiling.deal(self.tests, as_series)
        tests = tests.withColumnsRenamed({key: f"_test{key}" for key in day_keys})
        join_conditions = [col(key) == col(f"_test{key}") for key in day_keys]
        joined = joined.join(
            with_merge_join_hint(tests), [*join_conditions, col("known")], "left"
        )
        attribute_lookup = _explode_religions(tiling.replicate(attributes)).hint(
            "shuffle_hash"
        )
        joined = join_null_safe(
            joined,
            attribute_lookup,
            [*country_keys, "capital_city"],
            "left",
            exact=country_keys,
        )
        return _select_panel_columns(joined, cases, RUN)

    def _sorted(
        self, cases: DataFrame, skew: _SkewProfile, partition_cols: Sequence[str]
    ) -> DataFrame:
        joined = self._joined(cases, skew)
        sort_keys = [*partition_cols, *PANEL.key, "case_row", "test_row"]
        if not partition_cols:
            return _select_panel_columns(
                _explode_religions(joined.orderBy(sort_keys)), cases
            )
        # A partitioned write adds its own sort unless sorting is the last step in the plan.
        partitioned = _select_panel_columns(
            _explode_religions(joined.repartitionByRange(*sort_keys)), cases
        )
        return partitioned.sortWithinPartitions(*partition_cols, *PANEL.key)

    def _joined(self, cases: DataFrame, skew: _SkewProfile) -> DataFrame:
        """Join the narrow daily tables first and the wide attribute table last."""
        weather = checkpointed(daily_weather(self.readings))
        attributes = self.attributes()
        case_salting, test_salting, output_salting = skew.saltings
        joined = self._with_weather(
            with_row_ids(cases, "case_row"), weather, case_salting
        )
        joined = self._with_tests(
            joined,
            case_salting.refined(cases, COUNTRY_DAY),
            test_salting.refined(self.tests, COUNTRY_DAY),
        )
        return join_null_safe(
            output_salting.scatter(joined, "case_row", "test_row"),
            output_salting.replicate(attributes),
            [*output_salting.keys, "capital_city"],
            "left",
        )

    def _with_weather(
        self, cases: DataFrame, weather: DataFrame, case_salting: Salting
    ) -> DataFrame:
        """Join the capital and its weather, and flag countries with a national row as ``known``."""
        capital_lookup = self.capitals().withColumn("known", lit(True))
        capital_salting = case_salting.carried_to(["capital_city"], self.capitals())
        weather = capital_salting.replicate(
            weather.withColumnRenamed("city", "capital_city")
        )
        return (
            case_salting.scatter(cases, "case_row")
            .join(case_salting.replicate(capital_lookup), case_salting.keys, "left")
            .join(weather, [*capital_salting.keys, "date"], "left")
        )

    def _with_tests(
        self, cases: DataFrame, case_salting: Salting, test_salting: Salting
    ) -> DataFrame:
        """Join daily tests. As with the other sources, only ``known`` countries match.

        An unmatched case row that was replicated across salt buckets is kept only once.
        """
        tests = with_row_ids(self.tests, "test_row").withColumn("known", lit(True))
        left = test_salting.replicate(case_salting.scatter(cases, "case_row"))
        right = case_salting.replicate(test_salting.scatter(tests, "test_row"))
        joined = left.join(
            right, sorted({*case_salting.keys, *test_salting.keys, "known"}), "left"
        )
        return joined.filter(all_not_null("test_row") | test_salting.in_first_part)


def month_name() -> Column:
    """Return the month of ``date``, like ``2020-03``, or ``undated`` if it is null."""
    return coalesce(
        substring(col("date").cast("string"), 1, len("2020-03")), lit(UNDATED)
    )


def _epoch_day_to_month(epoch_day: int | None) -> str:
    if epoch_day is None:
        return UNDATED
    return (dt.date(1970, 1, 1) + dt.timedelta(epoch_day)).isoformat()[: len("2020-03")]


def _count_rows_per_country(**tables: DataFrame) -> DataFrame:
    """Count rows per country in a single shuffle, with one column named after each table."""
    combined = union_by_name(
        df.select("country", lit(1).alias(name)) for name, df in tables.items()
    )
    return combined.groupBy("country").agg(
        *(count(name).alias(name) for name in tables)
    )


def _build_saltings(counts: DataFrame, attributes: DataFrame) -> list[Salting]:
    """Build saltings for countries skewed by case rows, test rows and attribute join output."""
    cases = col("cases")
    tests = col("tests")
    factor = coalesce("factor", lit(1))
    size_estimates = [
        (cases, cases),
        (tests, tests),
        (cases + tests, (cases + tests) * factor),
    ]
    factors = _count_rows_per_country(
        factor=attributes.select("country", explode_outer("religions"))
    )
    key_stats = counts.join(factors, "country", "left").withColumn(
        "_hash", xxhash64("country")
    )
    salt_counts = compute_salt_counts(key_stats, size_estimates)
    return [
        Salting(["country"], *pair)
        for pair in zip(["_salt", "_test_salt", "_salt"], salt_counts)
    ]


def _explode_religions(df: DataFrame) -> DataFrame:
    return df.select("*", inline_outer("religions")).drop("religions")


def _select_panel_columns(
    joined: DataFrame, cases: DataFrame, *extra_cols: str
) -> DataFrame:
    passthrough_cols = [
        name for name in cases.columns if name not in PANEL.schema.names
    ]
    population = col("population")
    rates = {
        "conf_per_mil": rounded_ratio(col("confirmed"), population, MILLION),
        "test_per_mil": rounded_ratio(col("tests_performed"), population, MILLION),
    }
    return joined.withColumns(rates).select(
        *PANEL.schema.names, *passthrough_cols, *extra_cols
    )
