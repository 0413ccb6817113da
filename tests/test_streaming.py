"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from epipanel.plans.queries import build_panel, panel_all
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import CASES, LOOKUP, REVISIONS, TESTS, WEATHER
from epipanel.streaming import queries
from epipanel.streaming.cases import country_totals
from epipanel.streaming.runner import Flow, run
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    day,
    settings,
    stored_files,
    write_sources,
)

STREAMED_TABLES = {
    queries.stream_panel_append: [CASES],
    queries.stream_daily_weather: [WEATHER],
    queries.stream_country_totals: [CASES],
    queries.stream_cases_with_tests: [CASES, TESTS],
    queries.stream_incidence_alerts: [CASES],
    queries.stream_latest_revisions: [REVISIONS],
    queries.stream_revision_bursts: [REVISIONS],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def inject_failure_after_write(monkeypatch):
    """Fail a micro-batch after its rows are written but before Spark commits it."""
    original_write_once = Flow._write_once

    def write_then_fail(flow, batch_df, batch_id):
        original_write_once(flow, batch_df, batch_id)
        raise InterruptedError

    monkeypatch.setattr(Flow, "_write_once", write_then_fail)


def test_backlog_is_processed_in_batches_and_compacted(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", {CASES.name: [(day(0), "A", 1)]})
    for offset in range(3):
        add_file(source_dir, CASES, [(day(offset), "A", 1), (day(offset), None, 2)])
    cases_stream = Sources(spark, source_dir).stream(CASES, max_batch_bytes=1)
    flow = country_totals(cases_stream, str(tmp_path / "totals"))
    flow.table.max_changes = 1
    assert_matches_spec(run(flow), "stream_country_totals", source_dir)
    assert len(flow.table.labels()) == 4 and len(flow.table.superseded_paths()) == 3


def test_late_rows_update_and_retract_alerts(spark, tmp_path):
    rows = {LOOKUP.name: [("A", "AAA", None, 20000)], CASES.name: [(day(3), "A", 10)]}
    source_dir = write_sources(tmp_path / "sources", rows)
    path = str(tmp_path / "alerts")

    def run_alerts_stream():
        return queries.stream_incidence_alerts(spark, source_dir, path)

    assert_same_rows(run_alerts_stream(), [("A", day(3), 10, 500.0)])
    add_file(source_dir, CASES, [(day(0), "A", -1)])
    assert_same_rows(run_alerts_stream(), [("A", day(7), 10, 500.0)])
    add_file(source_dir, CASES, [(day(3), "A", -1)])
    assert_same_rows(run_alerts_stream(), [])


def test_batch_without_alerts_writes_no_rows(spark, tmp_path):
    rows = {LOOKUP.name: [("A", "AAA", None, 20000)], CASES.name: [(day(3), "A", 10)]}
    source_dir = write_sources(tmp_path / "sources", rows)
    path = str(tmp_path / "alerts")
    queries.stream_incidence_alerts(spark, source_dir, path)
    add_file(source_dir, CASES, [(day(30), country, 1) for country in "ABCDEF"])
    assert queries.stream_incidence_alerts(spark, source_dir, path).count() == 1
    assert sum(pq.read_metadata(file).num_rows for file in stored_files(path)) == 1


def test_stream_rejects_panel_created_by_batch_job(spark, worked, tmp_path):
    row_count = build_panel(spark, worked, str(tmp_path)).count()
    with pytest.raises(FileExistsError, match="no stream started"):
        queries.stream_panel_append(spark, worked, str(tmp_path))
    assert panel_all(spark, worked, str(tmp_path)).count() == row_count


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, small):
    conf_before = spark.conf.getAll
    assert_matches_spec(
        queries.stream_country_totals(spark, small), "stream_country_totals", small
    )
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active
