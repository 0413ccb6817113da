"""Exercise large-table code paths on small tables by lowering task and tile size limits."""

import json
import random
import re
from inspect import signature
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epipanel.jobs import JOBS
from epipanel.operators import joins, sizing
from epipanel.plans import tiles
from epipanel.plans.enrichment import Enrichment
from epipanel.quality.keys import suspect_rows
from epipanel.session import borrowed_settings
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, LOOKUP, TESTS
from epipanel.storage.versioned import VersionedTable
from tests import datasets
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    day,
    final_plan,
    settings,
    write_sources,
)
from tests.test_maintenance import inject_write_failure
from tests.test_plans import LARGE_INPUT_CONF

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    """Write the worked example with null keys, duplicate rows and a conflicting population."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("dirty"), datasets.WORKED_EXAMPLE
    )
    keys = product(
        [datasets.MAR_28, datasets.APR_1, None], ["Austria", "Czechia", "Élan", None]
    )
    add_file(source_dir, CASES, [(*key, 3) for key in keys] * 2)
    add_file(source_dir, LOOKUP, [("Austria", "AUT", None, 30000)])
    return source_dir


@pytest.fixture
def shrunk(dirty, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 3)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    monkeypatch.setattr(tiles, "BAND_NAMES", 7)
    return dirty


@pytest.fixture
def long_series(awkward, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    return awkward


def assert_scales_partitions_and_restores_conf(
    spark, monkeypatch, job_name, source_dir
):
    """Assert that a job automatically scales up its partitions and restores the session config."""
    if "panel_path" in signature(JOBS[job_name]).parameters:
        JOBS["panel_all"](spark, source_dir)
    original_conf = spark.conf.getAll
    requested_partitions = []

    def record_settings(session, overrides):
        requested_partitions.append(overrides.get(INITIAL_PARTITION_NUM_KEY, 0))
        return borrowed_settings(session, overrides)

    monkeypatch.setattr(sizing, "borrowed_settings", record_settings)
    result_df = JOBS[job_name](spark, source_dir)
    assert max(requested_partitions) > 8 and spark.conf.getAll == original_conf
    assert_matches_spec(result_df, job_name, source_dir)
    return result_df


def get_country_partition_count(df):
    counts = re.findall(
        r"Exchange hashpartitioning\(country#\d+, (\d+)\)", final_plan(df)
    )
    return max(map(int, counts))


def assert_series_partitioned_by_size(spark, job_name, source_dir):
    result_df = JOBS[job_name](spark, source_dir)
    assert get_country_partition_count(result_df) > 8
    assert_matches_spec(result_df, job_name, source_dir)


def count_country_day_buffers(spark, df):
    """Count country-day sorts and hash aggregates after skewed countries are pre-aggregated."""
    with settings(spark, LARGE_INPUT_CONF):
        plan = final_plan(df).partition("Union")[0]
    return len(re.findall(r"(?:Sort \[|HashAggregate\(keys=\[)country#[^,\]]*,", plan))


def test_wide_rows_are_neither_shuffled_nor_sorted(spark, shrunk):
    sources = Sources(spark, shrunk)
    with settings(spark, LARGE_INPUT_CONF):
        plan = final_plan(Enrichment.of(sources).apply(sources.cases))
    downstream_plan, attributes_join, _ = plan.partition("ShuffledHashJoin")
    assert attributes_join and not re.search("Exchange|Sort", downstream_plan)


def test_overlapping_conf_overrides_restore_original_setting(spark):
    first, second = (
        borrowed_settings(spark, {INITIAL_PARTITION_NUM_KEY: count})
        for count in (30, 20)
    )
    first.__enter__()
    with second:
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "30"
        first.__exit__(None, None, None)
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "20"
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


def test_saturated_key_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 10)
    candidates_df, unmatched_df = joins.split_by_keys(
        spark.range(5000), spark.range(100)
    )
    assert (
        100 < candidates_df.count() < 1000 and unmatched_df.filter("id < 100").isEmpty()
    )
    assert_same_rows(candidates_df.union(unmatched_df), spark.range(5000))


def test_deletion_masks_for_many_blocks_are_packed_into_few_pages(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(0, 10_000, numPartitions=1))
    table.upsert(spark.range(0), cleared=spark.range(0, 10_000, 91))
    assert_same_rows(table.read(), spark.range(10_000).filter("id % 91 != 0"))
    page_files = tmp_path.glob("*change/_replaced_pages/part*")
    assert sum(pq.read_metadata(file).num_rows for file in page_files) == 3


def test_stream_join_uses_no_state_store_and_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    rows_by_table = {CASES.name: [(day(0), "A", 1), (day(1), "A", 2)]}
    source_dir = write_sources(tmp_path / "in", rows_by_table)
    path = tmp_path / "pairs"
    JOBS["stream_cases_with_tests"](spark, source_dir, str(path))
    add_file(source_dir, TESTS, [(day(0), "A", None, 4)] * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_write_failure(patch, "upsert", "pairs")
        JOBS["stream_cases_with_tests"](spark, source_dir, str(path))
    assert_same_rows(
        JOBS["stream_cases_with_tests"](spark, source_dir, str(path)),
        [(day(0), "A", 1, None, 4, 25.0), (day(1), "A", 2, None, None, None)],
    )
    assert not (path / "_checkpoint/state").exists()


def test_world_share_scales_partitions(spark, shrunk, monkeypatch):
    assert_scales_partitions_and_restores_conf(
        spark, monkeypatch, "world_share", shrunk
    )


def test_country_totals_scale_partitions(spark, shrunk, monkeypatch):
    assert_scales_partitions_and_restores_conf(
        spark, monkeypatch, "country_totals", shrunk
    )


def test_files_with_many_deletes_are_rewritten_individually(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_masks=20)
    table.create(spark.range(0, 3000, numPartitions=3))
    table.upsert(spark.range(0), cleared=spark.range(0, 3000, 2))
    files = tmp_path.glob("*change/part*")
    ids_per_file = filter(
        None, (pq.ParquetFile(file).read()["id"].to_pylist() for file in files)
    )
    assert sorted(ids_per_file) == [
        list(range(start, start + 1000, 2)) for start in (1, 1001, 2001)
    ]
    assert_same_rows(table.read(), spark.range(1, 3000, 2))


def test_share_ranking_scales_partitions(spark, shrunk, monkeypatch):
    ranking = assert_scales_partitions_and_restores_conf(
        spark, monkeypatch, "affected_share_ranking", shrunk
    ).collect()
    assert [row.affected_rank for row in ranking] == list(range(1, len(ranking) + 1))


def test_top_countries_scales_partitions(spark, shrunk, monkeypatch):
    ranking = assert_scales_partitions_and_restores_conf(
        spark, monkeypatch, "top_countries", shrunk
    ).collect()
    assert [row.conf_rank for row in ranking] == list(range(1, len(ranking) + 1))


def test_running_totals_are_partitioned_by_size(spark, long_series):
    assert_series_partitioned_by_size(spark, "cumulative_cases", long_series)


def test_waves_are_partitioned_by_size(spark, long_series):
    assert_series_partitioned_by_size(spark, "case_waves", long_series)


def test_only_rows_with_suspect_keys_are_fully_validated(spark, tmp_path):
    invalid_rows = [
        (day(0), "A", 1),
        (day(0), "A", 2),
        (None, "A", 1),
        *[(day(1), "A", 1)] * 2,
    ]
    valid_rows = [(day(offset), "B", 1) for offset in range(50)]
    sources = Sources(
        spark, write_sources(tmp_path, {CASES.name: invalid_rows + valid_rows})
    )
    assert_same_rows(suspect_rows(sources.cases, CASES), invalid_rows)


def test_reproduction_numbers_are_partitioned_by_size(spark, awkward, request):
    expected = JOBS["reproduction_number"](spark, awkward).toArrow()
    result_df = JOBS["reproduction_number"](
        spark, request.getfixturevalue("long_series")
    )
    assert get_country_partition_count(result_df) > 8
    assert_same_rows(result_df, expected)


def test_wave_fit_partitions_scale_with_week_count(spark, awkward, monkeypatch):
    expected = JOBS["fit_wave_curves"](spark, awkward).toArrow()
    monkeypatch.setattr(sizing, "TASK_ROWS", 5)
    result_df = JOBS["fit_wave_curves"](spark, awkward)
    assert get_country_partition_count(result_df) > 8
    assert_same_rows(result_df, expected)


def test_smoothing_is_partitioned_by_size(spark, awkward, request):
    expected = JOBS["smooth_case_trend"](spark, awkward).toArrow()
    result_df = JOBS["smooth_case_trend"](spark, request.getfixturevalue("long_series"))
    assert get_country_partition_count(result_df) > 8
    assert_same_rows(result_df, expected)


def test_forecasts_are_unchanged_by_partition_scaling(spark, awkward, request):
    expected = JOBS["forecast_daily_cases"](spark, awkward, day(20)).toArrow()
    result_df = JOBS["forecast_daily_cases"](
        spark, request.getfixturevalue("long_series"), day(20)
    )
    assert len(expected) and "Exchange" not in final_plan(result_df)
    assert_same_rows(result_df, expected)


def test_sparse_deletes_fit_in_broadcast_without_rewriting_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_mask_bytes=240)
    table.create(spark.range(0, 10_000, numPartitions=2))
    table.upsert(spark.range(0), cleared=spark.range(0, 10_000, 91))
    assert not table.superseded_paths()
    assert_same_rows(table.read(), spark.range(10_000).filter("id % 91 != 0"))


def test_deletion_masks_support_arbitrary_rows_and_legacy_layout(spark, tmp_path):
    deleted_ids = {
        0,
        4095,
        4096,
        *range(8000, 12_400),
        *random.Random(5).sample(range(30_000), 2000),
    }
    expected = [(row_id,) for row_id in range(30_000) if row_id not in deleted_ids]
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(0, 30_000, numPartitions=1))
    table.upsert(
        spark.range(0), spark.createDataFrame(list(zip(deleted_ids)), "id bigint")
    )
    assert not table.superseded_paths()
    assert_same_rows(table.read(), expected)

    state = json.loads((tmp_path / "v=00000001-change/_state.json").read_text())
    del state["in_pieces"]
    (table.folder / "v=00000002-append/_state.json").write_text(json.dumps(state))
    assert_same_rows(table.read(), expected)


def test_tiling_limits_attribute_replication_with_few_days_per_country(spark):
    cores = spark.sparkContext.defaultParallelism
    countries_df = spark.range(2000 * cores).selectExpr("string(id) AS country")
    dates_df = spark.range(5000 * cores).selectExpr(
        "date_from_unix_date(int(id % 5000)) AS date"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(5 * cores)}):
        assert cores <= tiles.Tiling.measure(dates_df, countries_df).tiles < 2 * cores


def test_running_totals_buffer_rows_once(spark, long_series):
    totals_df = JOBS["cumulative_cases"](spark, long_series)
    assert count_country_day_buffers(spark, totals_df) == 1
    assert_matches_spec(totals_df, "cumulative_cases", long_series)


def test_sorted_scan_partitions_scale_with_tile_count(spark):
    original_conf = spark.conf.getAll
    with tiles.Tiling(range(3999), []).sortable_scans(spark):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1000"
    assert spark.conf.getAll == original_conf


def test_wave_detection_sorts_reports_days_and_runs_once_each(spark, long_series):
    waves_df = JOBS["case_waves"](spark, long_series)
    assert count_country_day_buffers(spark, waves_df) == 3
    assert_matches_spec(waves_df, "case_waves", long_series)


def test_reproduction_numbers_buffer_rows_once(spark, long_series):
    assert (
        count_country_day_buffers(
            spark, JOBS["reproduction_number"](spark, long_series)
        )
        == 1
    )


@pytest.mark.parametrize("others", [3000, 40_000])
def test_smoothing_is_partitioned_by_size_with_skewed_country(
    spark, tmp_path, monkeypatch, others
):
    monkeypatch.setattr(sizing, "TASK_ROWS", others // 16)
    skewed_rows = [(day(i % 2), "A", i % 4) for i in range(3000)]
    other_rows = [(day(i % 500), f"B{i // 500}", 1) for i in range(others)]
    result_df = JOBS["smooth_case_trend"](
        spark, write_sources(tmp_path, {CASES.name: skewed_rows + other_rows})
    )
    assert get_country_partition_count(result_df) > 16 and "Union" in final_plan(
        result_df
    )
    assert count_country_day_buffers(spark, result_df) == 1
    expected = [("A", day(0), 2, 2.0, 0.0), ("A", day(1), 4, 2.6, 0.06)]
    assert_same_rows(result_df.filter("country = 'A'"), expected)
    assert result_df.count() == others + 2
