"""Test that merges, refreshes and backfills are consistent across batching, failures and reruns."""

import datetime as dt

import pytest
from epipanel.maintenance.queries import backfill_panel_by_month
from epipanel.plans.queries import build_panel, country_totals
from epipanel.sources.schemas import CASES, REVISIONS
from epipanel.storage.versioned import VersionedTable
from tests.datasets import APR_1, MAR_28
from tests.support import (
    assert_same_rows,
    day,
    write_sources,
)

INVALID_REVISIONS_SQL = """
    SELECT DISTINCT * FROM case_revisions
    WHERE date IS NULL OR country IS NULL OR coalesce(kind, '') NOT IN ('set', 'withdraw')
"""


def inject_write_failure(monkeypatch, method_name, folder_name):
    """Patch a write method to fail for tables whose path ends with ``folder_name``."""
    original_write = getattr(VersionedTable, method_name)

    def failing_write(table, *args, **kwargs):
        if table.folder.path.endswith(folder_name):
            raise InterruptedError
        original_write(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, method_name, failing_write)


def test_backfill_redo_overwrites_only_selected_months(spark, tmp_path):
    may_1, output = day(60), tmp_path / "panel"
    old_rows = [(MAR_28, "A", 1), (APR_1, "A", 2), (may_1, "A", 3), (None, "A", 4)]
    new_rows = [(MAR_28, "A", 10), (APR_1, "A", 20), (None, "A", 40)]
    old_dir = write_sources(tmp_path / "old", {CASES.name: old_rows})
    new_dir = write_sources(tmp_path / "new", {CASES.name: new_rows})
    backfill_panel_by_month(spark, old_dir, str(output))
    summary = backfill_panel_by_month(
        spark, new_dir, str(output), "2020-04", "2020-05", redo=True
    )
    totals = [(day(-1), 1), (APR_1, 20), (None, 4)]
    assert_same_rows(summary.select("month", "confirmed_total"), totals)
    assert_same_rows(
        country_totals(spark, new_dir, str(output / "2020-04")), [("A", 20)]
    )

    summary = backfill_panel_by_month(spark, new_dir, str(output), "undated", redo=True)
    assert_same_rows(
        summary.select("month", "confirmed_total"), [*totals[:2], (None, 40)]
    )
    with pytest.raises(ValueError, match="2020-4"):
        backfill_panel_by_month(spark, new_dir, str(output), "2020-4")
