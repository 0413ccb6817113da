"""Test the physical plan properties that matter on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline_outer, spark_partition_id

from epipanel.jobs import JOBS
from epipanel.operators import neighbours
from epipanel.operators.grouping import union_by_name
from epipanel.operators.joins import left_join_skewed
from epipanel.plans import facts
from epipanel.plans.attributes import country_attributes
from epipanel.plans.countries import populations
from epipanel.plans.enrichment import Enrichment
from epipanel.plans.weather import daily_weather
from epipanel.quality.keys import offending_rows
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, COUNTRIES, LOOKUP, RELIGIONS, TESTS
from epipanel.storage.versioned import VersionedTable
from epipanel.storage.workspace import checkpointed
from tests import datasets
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    day,
    final_plan,
    count_spark_jobs,
    lose_every_other_map_output,
    settings,
    write_sources,
)

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# For each table, rows that skew the panel heavily towards a single country.
SKEWED_ROWS = {
    CASES.name: [(datasets.MAR_28, "Austria", number) for number in range(4000)],
    TESTS.name: [
        (datasets.MAR_28, name, "swabs", 5)
        for name in ["Austria", "Cruise Ship"] * 4000
    ],
    RELIGIONS.name: [("Austria", 2020, "Lantern", 5)] * 40,
}


def write_skewed_sources(directory, table):
    source_dir = write_sources(directory, datasets.WORKED_EXAMPLE)
    add_file(
        source_dir, CASES, [(day(offset), "Austria", 1) for offset in range(40, 140)]
    )
    for _ in range(8):
        add_file(source_dir, table, SKEWED_ROWS[table.name])
    return source_dir


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    return write_skewed_sources(tmp_path_factory.mktemp("crowded"), CASES)


def test_panel_plan_has_no_python_udfs_or_non_equi_joins(spark, worked):
    sources = Sources(spark, worked)
    weather_plan = final_plan(daily_weather(sources.weather))
    assert weather_plan.count("FileScan") == weather_plan.count("Exchange") == 1
    attributes_plan = final_plan(country_attributes(sources))
    panel_plan = final_plan(Enrichment.of(sources).apply_in_order(sources.cases))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", weather_plan + attributes_plan + panel_plan
    )


def test_filtered_enrichment_pushes_down_date_predicates(spark, worked):
    sources = Sources(spark, worked)
    enrichment = Enrichment.of(sources).narrowed_to(
        sources.cases.filter("confirmed = 100")
    )
    for daily_df in (enrichment.tests, enrichment.readings):
        assert "EqualTo(date,2020-03-28)" in final_plan(daily_df)
    assert {row.city for row in enrichment.readings.collect()} == {"Prague"}


def test_key_validation_scans_table_once(spark, awkward):
    with settings(spark, LARGE_INPUT_CONF):
        plan = final_plan(offending_rows(Sources(spark, awkward).cases, CASES))
    assert plan.count("FileScan") == 1


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ["cases_with_population", "cases_by_test_entity"])
def test_salted_join_distributes_skewed_date_and_preserves_rows(spark, crowded, name):
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = checkpointed(JOBS[name](spark, crowded))
    assert get_largest_partition_fraction(joined_df) < 0.3
    assert_matches_spec(joined_df, name, crowded)


def test_weather_join_distributes_skewed_capital_across_partitions(
    spark, worked, monkeypatch
):
    capitals_df = spark.range(40_000).selectExpr(
        "string(id) country", "'Prague' capital_city"
    )
    monkeypatch.setattr(facts, "_places", lambda _: capitals_df)
    sources = Sources(spark, worked)
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = checkpointed(facts.country_weather(sources))
    assert get_largest_partition_fraction(joined_df) < 0.3
    num_days = daily_weather(sources.weather).filter("city = 'Prague'").count()
    assert (
        joined_df.count()
        == joined_df.select("country", "date").distinct().count()
        == 40_000 * num_days
    )


def test_salted_panel_is_deterministic_across_task_retries(spark, crowded):
    sources = Sources(spark, crowded)
    with settings(spark, LARGE_INPUT_CONF):
        panel_df = Enrichment.of(sources).apply_in_order(sources.cases)
        original_rows = panel_df.collect()
        assert lose_every_other_map_output(spark)
        assert panel_df.collect() == original_rows


def test_read_after_large_upsert_distributes_skewed_key(spark, crowded, tmp_path):
    cases_df = Sources(spark, crowded).cases
    table = VersionedTable(spark, str(tmp_path), CASES.key)
    table.create(cases_df)
    unmatched_df = spark.range(200_000).select(
        col("id").cast("string").alias("country")
    )
    table.upsert(
        cases_df.limit(0),
        cleared=union_by_name([cases_df.filter("country = 'Czechia'"), unmatched_df]),
    )
    with settings(spark, LARGE_INPUT_CONF):
        snapshot_df = checkpointed(table.read())
    assert get_largest_partition_fraction(snapshot_df) < 0.3
    assert_same_rows(snapshot_df, cases_df.filter("country != 'Czechia'"))


def write_sources_with_duplicate_country(directory, num_copies):
    """Write the worked example with `num_copies` copies of one country's lookup and profile rows."""
    source_dir = write_sources(directory, datasets.WORKED_EXAMPLE)
    for table in (LOOKUP, COUNTRIES):
        add_file(
            source_dir,
            table,
            datasets.WORKED_EXAMPLE[table.name][:1] * (num_copies - 1),
        )
    return source_dir


def test_fanout_audit_computes_counts_without_materialising_rows(spark, tmp_path):
    audit_df = JOBS["panel_fanout_audit"](
        spark, write_sources_with_duplicate_country(tmp_path, 100)
    )
    # Fan-out: crosswalk (100^2) * profile (100) * population (100) * (2 religions * crosswalk * population).
    fanout = 100**2 * 100 * 100 * (2 * 100**2 * 100)
    expected = ("Czechia", 3, 4 * fanout, 2, 2, (2 * 100 + 150 - 4) * fanout, 246)
    assert_same_rows(audit_df.filter("country = 'Czechia'"), [expected])


def test_duplicate_country_fanout_is_distributed_across_partitions(spark, tmp_path):
    sources = Sources(spark, write_sources_with_duplicate_country(tmp_path, 6))
    with settings(spark, LARGE_INPUT_CONF):
        split_df = checkpointed(country_attributes(sources, max_unsplit_rows=10_000))
    assert get_largest_partition_fraction(split_df) < 0.3

    def count_exploded_rows(attributes_df):
        exploded_df = attributes_df.select("*", inline_outer("religions")).drop(
            "religions"
        )
        return exploded_df.groupBy(sorted(exploded_df.columns)).count()

    assert_same_rows(
        count_exploded_rows(split_df), count_exploded_rows(country_attributes(sources))
    )


def test_date_filter_is_pushed_down_to_both_scans(spark, worked):
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = (
            JOBS["cases_as_known_on"](spark, worked, day(27))
            ._jdf.queryExecution()
            .toString()
        )
    assert plan.count("LessThanOrEqual(date,2020-03-29)") == 2


def test_case_statistics_are_cached_across_jobs(spark, worked):
    JOBS["weekly_growth"](spark, worked)
    schema_job_count = count_spark_jobs(spark, lambda: Sources(spark, worked).cases)
    assert (
        count_spark_jobs(spark, lambda: JOBS["case_spikes"](spark, worked))
        == schema_job_count
    )


@pytest.mark.parametrize(
    "name",
    "country_day_facts weekly_test_positivity cases_by_test_entity cases_with_daily_tests".split(),
)
def test_daily_tables_are_never_broadcast(spark, worked, name):
    assert not re.search(
        r"BroadcastHashJoin \[[^]]*date", final_plan(JOBS[name](spark, worked))
    )


def test_panel_is_sorted_before_exploding_religions(spark, worked):
    sources = Sources(spark, worked)
    plan = final_plan(Enrichment.of(sources).apply_in_order(sources.cases))
    assert plan.index("Generate inline(religions") < plan.index(
        "Exchange rangepartitioning"
    )


def test_large_cell_pivots_are_limited_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "checkpointed", lambda df: df)
    points_df = spark.range(5000).selectExpr(
        "id % 2 AS cell", "array(double(id)) AS vector"
    )
    plan = final_plan(neighbours._fit_pivots(points_df, k=5, cell_size=1024, seed=0))
    assert re.search(r"WindowGroupLimit .*, Partial", plan)


def test_aqe_splits_skewed_join_with_aggregate(spark, crowded):
    sources = Sources(spark, crowded)
    low_skew_threshold_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, LARGE_INPUT_CONF | low_skew_threshold_conf):
        joined_df = left_join_skewed(
            sources.cases, populations(sources.lookup), ["country"]
        )
        assert "skew=true" in final_plan(joined_df)


@pytest.mark.parametrize(
    "name", ["affected_share_ranking", "monthly_country_ranks", "world_daily_curve"]
)
def test_rankings_and_global_totals_avoid_single_partition(spark, worked, name):
    assert "SinglePartition" not in final_plan(JOBS[name](spark, worked))


@pytest.mark.parametrize(
    "name", ["cumulative_cases", "rolling_incidence", "case_waves"]
)
def test_windows_and_population_join_share_one_shuffle_by_country(spark, worked, name):
    with settings(spark, LARGE_INPUT_CONF):
        plan = final_plan(JOBS[name](spark, worked))
    assert len(re.findall(r"Exchange hashpartitioning\(country#\d+, \d+\)", plan)) == 2
    assert plan.count("Exchange") == 2


def test_skewed_country_is_preaggregated_by_day_before_country_shuffle(spark, crowded):
    growth_df = JOBS["weekly_growth"](spark, crowded)
    *_, first_shuffle = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", final_plan(growth_df)
    )
    assert "confirmed" in first_shuffle
    assert_matches_spec(growth_df, "weekly_growth", crowded)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "country_totals",
            "ReadSchema: struct<date:date,country:string,confirmed:bigint>",
        ),
        ("cases_vs_weather", "PushedFilters: [IsNotNull(avg_temp)]"),
        ("daily_change", "StringStartsWith(country,CZE)"),
        ("top_countries", "TakeOrderedAndProject(limit=10"),
    ],
)
def test_reports_prune_columns_and_push_down_filters_and_limits(
    spark, worked, name, expected
):
    assert expected in final_plan(JOBS[name](spark, worked))
