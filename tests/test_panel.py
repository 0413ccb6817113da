"""Test the panel and its reports: a worked example, storage guarantees, and publishing."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epipanel.explore.rankings import totals_largest_first
from epipanel.explore.rows import cases_in_date_order
from epipanel.plans import queries
from epipanel.plans.panel import panel_table
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, WEATHER, SchemaError
from tests.datasets import APR_1, MAR_28, MAR_30, WORKED_EXAMPLE
from tests.support import (
    add_file,
    assert_same_rows,
    collect_rows,
    settings,
    write_sources,
)

WORKED_EXAMPLE_RESULTS = {
    queries.cases_vs_weather: [(MAR_28, "Czechia", 10000.0, 3.5, 40.0, 6, 75.25)],
    queries.totals_per_million: [
        ("Czechia", 34600.0, 300000.0),
        ("Austria", 10050.0, 25000.0),
        ("Zeroland", None, None),
        ("Cruise Ship", None, None),
    ],
    queries.country_totals: [
        ("Czechia", 246),
        ("Austria", 201),
        ("Zeroland", 7),
        ("Cruise Ship", 7),
    ],
    queries.affected_share_ranking: [
        (1, "Czechia", 246, 10000, 2.46),
        (2, "Austria", 201, 20000, 1.01),
        (3, "Cruise Ship", 7, None, None),
        (4, "Zeroland", 7, 0, None),
    ],
    queries.top_countries: [
        (1, "Czechia", 246),
        (2, "Austria", 201),
        (3, "Cruise Ship", 7),
        (4, "Zeroland", 7),
    ],
    queries.daily_change: [
        ("Czechia", MAR_28, 100, None, 1000, None),
        ("Czechia", MAR_30, 150, 50, 1200, 200),
        ("Czechia", APR_1, -4, -154, None, None),
    ],
    queries.world_share: [(461, 30000, 1.54)],
    queries.share_vs_density: [
        ("Czechia", 246, 10000, 2.0, 135.0),
        ("Austria", 201, 20000, 1.0, 106.0),
        ("Zeroland", 7, 0, None, None),
        ("Cruise Ship", 7, None, None, None),
    ],
    queries.cases_vs_development: [
        ("Czechia", 24600.0, 20000.0, 43.0, 25.0, 2018, 3.2, 2019, 78.75, 8.5),
        ("Austria", 10050.0, 47619.05, 44.0, *[None] * 6),
        ("Zeroland", *[None] * 9),
        ("Cruise Ship", *[None] * 9),
    ],
    queries.religion_share: [
        ("Czechia", "Christianity", 20.0, 2000, 10000),
        ("Czechia", "Unaffiliated", 85.0, 8500, 10000),
        ("Austria", "Christianity", 75.0, 15000, 20000),
        (None, "Other", None, 10, None),
    ],
}


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize(
    "query", WORKED_EXAMPLE_RESULTS, ids=lambda query: query.__name__
)
def test_worked_example(spark, worked, query):
    assert_same_rows(query(spark, worked), WORKED_EXAMPLE_RESULTS[query])


def test_case_rows_fan_out_per_entity_and_religion(spark, worked):
    panel_df = queries.panel_all(spark, worked)
    expected_counts = [
        ("Czechia", 8),
        ("Austria", 3),
        ("Zeroland", 1),
        ("Cruise Ship", 1),
    ]
    assert_same_rows(panel_df.groupBy("country").count(), expected_counts)
    assert panel_df.filter("country = 'Cruise Ship'").first().tests_performed is None


def test_reports_accept_parameters(spark, worked):
    assert collect_rows(queries.top_countries(spark, worked, k=3))[-1] == (
        3,
        "Cruise Ship",
        7,
    )
    changes = queries.daily_change(spark, worked, prefix="AU").collect()
    assert {row.country for row in changes} == {"Austria"}


def test_sorted_results_are_collected_in_order(spark, awkward):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for query in (queries.affected_share_ranking, queries.top_countries):
            ranks = [row[0] for row in query(spark, awkward).collect()]
            assert ranks == list(range(1, len(ranks) + 1))
        case_keys = [row[:2] for row in cases_in_date_order(spark, awkward).collect()]
        totals = [row[1:] for row in totals_largest_first(spark, awkward).collect()]
    assert case_keys == sorted(case_keys, key=nulls_first)
    assert totals == sorted(totals, key=nulls_first, reverse=True)


def test_rejects_panel_with_mismatched_schema(spark, worked, tmp_path):
    renamed_df = queries.panel_all(spark, worked).withColumnRenamed(
        "gini", "inequality"
    )
    panel_table(spark, str(tmp_path)).create(renamed_df)
    with pytest.raises(SchemaError, match="gini is missing; inequality is unexpected"):
        queries.country_totals(spark, worked, str(tmp_path))


def test_default_panel_does_not_read_sources_until_rebuilt(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path, {CASES.name: [(MAR_28, "A", 1)]})
    assert_same_rows(queries.country_totals(spark, source_dir), [("A", 1)])
    add_file(source_dir, CASES, [(MAR_30, "A", 2)])
    with monkeypatch.context() as patch:
        patch.setattr(Sources, "path", lambda *_: pytest.fail("a source was touched"))
        assert queries.panel_all(spark, source_dir).count() == 1
    queries.build_panel(spark, source_dir)
    assert_same_rows(queries.country_totals(spark, source_dir), [("A", 3)])


def test_mean_temperature_is_exact_for_high_precision_readings(spark, tmp_path):
    # These extreme readings are synthetic.
    temps = ["1000000000000000000.01 °c", "-1000000000000000000 °c"]
    readings = [(MAR_28, "Port", "12:00", temp, None, None, None) for temp in temps]
    source_dir = write_sources(tmp_path, {WEATHER.name: readings})
    assert queries.daily_weather(spark, source_dir).first().avg_temp == 0.01
