"""Write and read the panel table."""

from __future__ import annotations

import threading
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.sizing import sized_shuffles
from epipanel.plans.enrichment import PANEL, Enrichment
from epipanel.sources.catalog import Sources
from epipanel.storage.versioned import VersionedTable
from epipanel.storage.workspace import shared_folder

_BUILD_LOCKS: dict[str, threading.RLock] = {}


def panel_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a handle to the panel table at ``path``, which may not exist yet."""
    return VersionedTable(spark, path, PANEL.key)


def store_panel(sources: Sources, path: str | None = None) -> str:
    """Build the panel as a new table and return its path.

    Fails if a table already exists at ``path``. An interrupted run leaves no partial table. If
    ``path`` is omitted, commits a new version of the application's default panel, used by reports.
    """
    target_path = path or default_panel_path(sources)
    table = panel_table(sources.spark, target_path)
    with _get_build_lock(target_path):
        if path and table.exists():
            raise FileExistsError(f"{path} holds a panel already")
        enrichment = Enrichment.of(sources)
        if path:
            table.check_vacant()
        with sized_shuffles(
            sources.spark, sources.daily_rows()
        ), table.folder.staging() as staging_dir:
            enrichment.write_in_order(sources.cases, staging_dir)
            table.adopt(staging_dir)
    return target_path


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored panel, failing on a schema mismatch."""
    return PANEL.conform(panel_table(spark, path).read(), allow_extra=False)


def default_panel_path(sources: Sources) -> str:
    """Return the application's default panel path for a source folder, without reading it."""
    return f"{shared_folder(sources.spark)}/panel-{sha256(sources.folder.encode()).hexdigest()}"


def get_or_build_panel(sources: Sources, path: str | None = None) -> DataFrame:
    """Return the stored panel, building it first if it doesn't exist."""
    path = path or default_panel_path(sources)
    with _get_build_lock(path):
        if not panel_table(sources.spark, path).exists():
            store_panel(sources, path)
    return read_panel(sources.spark, path)


def _get_build_lock(path: str) -> threading.RLock:
    """Return the per-path lock that lets concurrent jobs in an application share one build."""
    return _BUILD_LOCKS.setdefault(path, threading.RLock())
