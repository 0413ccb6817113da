"""SparkSession creation, configuration and helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8

# These settings are for performance tuning only. Results can differ between sessions
# only in approximations and the last digits of floating-point sums.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    # Source files hold many rows for their size, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Maps (session, config key) to (original value, active override values).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}
_CONF_OVERRIDE_LOCK = threading.Lock()


def get_session(
    app_name: str = "epipanel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already configured by the cluster or user, and return their names."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    return unset


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override Spark settings; when contexts overlap, the largest value applies."""
    with _CONF_OVERRIDE_LOCK:
        for name, value in settings.items():
            _, overrides = _CONF_OVERRIDES.setdefault(
                (spark, name), (spark.conf.get(name, None), [])
            )
            overrides.append(value)
            spark.conf.set(name, max(overrides))
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for name, value in settings.items():
                original_value, overrides = _CONF_OVERRIDES[spark, name]
                overrides.remove(value)
                if not overrides:
                    del _CONF_OVERRIDES[spark, name]
                if overrides or original_value is not None:
                    spark.conf.set(name, max(overrides, default=original_value))
                else:
                    spark.conf.unset(name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of Python or NumPy values, such as model coefficients."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
