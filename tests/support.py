"""Helpers to build small source folders and to compare results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from epipanel.sources.schemas import TABLES, Table
from epipanel.specs import spec_sql

Rows = Sequence[tuple]
Result = DataFrame | pa.Table


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after Monday, 2 March 2020."""
    return dt.date(2020, 3, 2) + dt.timedelta(days=offset)


def add_file(folder: Path | str, table: Table, rows: Rows) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = _rows_to_arrow(rows, to_arrow_schema(table.schema))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_sources(folder: Path, rows_by_name: Mapping[str, Rows]) -> str:
    """Write all source tables, empty unless ``rows_by_name`` has rows for them."""
    for table in TABLES.values():
        add_file(folder, table, rows_by_name.get(table.name, []))
    return str(folder)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a source folder."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def spec_frame(name: str, source_dir: str) -> pd.DataFrame:
    """Run the named SQL spec and return a pandas DataFrame for brute-force checks."""
    return run_sql(spec_sql(name), source_dir).to_pandas()


def collect_rows(result: Result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def assert_same_rows(actual: Result, expected: Result | Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from reordered sums."""
    actual_table = _to_arrow(actual)
    if not isinstance(expected, DataFrame | pa.Table):
        expected = _rows_to_arrow(expected, actual_table.schema)
    actual_table = _sort_rows(actual_table)
    expected_table = _sort_rows(_to_arrow(expected))
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert len(actual_table) == len(
        expected_table
    ), f"found {len(actual_table)} rows, expected {len(expected_table)}"
    for left, right in zip(actual_table.columns, expected_table.columns, strict=True):
        mismatches = np.flatnonzero(~_values_match(left, right))[:2]
        assert not len(
            mismatches
        ), f"found {collect_rows(actual_table.take(mismatches))}, expected {collect_rows(expected_table.take(mismatches))}"


def assert_matches_spec(actual: DataFrame, name: str, source_dir: str) -> None:
    """Assert that a result's columns, types and rows match the named SQL spec."""
    assert_same_rows(actual, run_sql(spec_sql(name), source_dir))


def stored_files(folder: Path | str) -> dict[Path, int]:
    """Return the Parquet files under a folder with their modification times."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def lose_every_other_map_output(spark: SparkSession) -> int:
    """Simulate executor loss by unregistering half of every shuffle's map outputs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().toList().iterator()
    removed_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index, status in list(enumerate(shuffle._2().mapStatuses()))[::2]:
            if status is not None:
                shuffle._2().removeMapOutput(map_index, status.location())
                removed_count += 1
    tracker.incrementEpoch()
    return removed_count


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _rows_to_arrow(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error rarely affects row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-11, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
