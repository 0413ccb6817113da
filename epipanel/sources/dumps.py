"""Load source tables from CSV database dumps.

A dump is a directory with one ``<table>.csv`` per source, either a file or a directory of files.
Files are UTF-8 with a header and RFC 4180 quoting. An empty field is null and ``""`` is an empty
string. Values may contain line breaks, so files aren't splittable: dump large tables as many files.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, struct, when
from pyspark.sql.types import StructField, StructType

from epipanel.operators.grouping import union_by_name
from epipanel.session import run_concurrently
from epipanel.sources.catalog import Sources
from epipanel.sources.schemas import DOUBLE, PANEL_SOURCES, TEXT, Table
from epipanel.storage.folders import Folder, fingerprint

REJECTED_DIR = "_rejected"


def read_dump(
    spark: SparkSession, path: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read one table's CSV files, failing if a header doesn't match the schema.

    Every row includes its source ``file_name``. ``record_text`` holds the raw text of malformed
    records and is null for valid ones.
    """
    reader = spark.read.schema(
        StructType([*table.schema, StructField("record_text", TEXT)])
    )
    records = reader.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        # By default "" is also read as null, so use a sentinel that matches no real value.
        nullValue=uuid.uuid4().hex,
        dateFormat="yyyy-MM-dd",
        enableDateTimeParsingFallback=False,
        columnNameOfCorruptRecord="record_text",
    ).csv(path)
    return records.withColumn("file_name", col("_metadata.file_path"))


def load_dumps(
    spark: SparkSession, dump_dir: str, output_dir: str, line_sep: str = "\n"
) -> Sources:
    """Load the eight sources into a directory of typed Parquet tables for downstream jobs.

    Malformed records are quarantined in ``_rejected`` under their table's directory. Each table is
    committed atomically. Reloading the same dump skips completed tables; loading a different dump
    over them raises ``FileExistsError``.
    """
    sources = Sources(spark, output_dir)

    def load_table(table: Table) -> None:
        dump = Folder(spark, f"{dump_dir}/{table.name}.csv")
        target = Folder(spark, sources.path(table))
        load_marker = f"_dump-{fingerprint([dump])}"
        if (target / load_marker).exists():
            return
        if target.exists():
            raise FileExistsError(
                f"{target.path} wasn't loaded from {dump.path} as it is now"
            )
        with target.parent.staging() as staging_dir:
            _write_typed(
                read_dump(spark, dump.path, table, line_sep), table, staging_dir
            )
            (staging_dir / load_marker).create()
            staging_dir.move_to(target)

    run_concurrently(spark, [partial(load_table, table) for table in PANEL_SOURCES])
    return sources


def column_counts(sources: Sources) -> DataFrame:
    """Count the rows, nulls and distinct values of every source column, to reconcile a load."""
    sources.check()
    values = union_by_name(
        _unpivot_columns(sources.read(table), table) for table in PANEL_SOURCES
    )
    value_counts = values.groupBy(values.columns).agg(count("*").alias("rows"))
    # Add a zero-count row per declared column so empty tables still appear in the output.
    declared_columns = [
        struct(lit(table.name).alias("table_name"), lit(name).alias("column_name"))
        for table in PANEL_SOURCES
        for name in table.schema.names
    ]
    zero_counts = sources.spark.tvf.inline(array(*declared_columns)).withColumn(
        "rows", lit(0)
    )
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("value").isNull(), col("rows")).otherwise(0)).alias(
                "null_count"
            ),
            count("value").alias("distinct_count"),
        )
    )


def _write_typed(records: DataFrame, table: Table, target: Folder) -> None:
    """Write valid records, rescanning the dump only if there are malformed ones to quarantine."""
    is_malformed = col("record_text").isNotNull()
    metrics = Observation()
    valid_df = records.observe(metrics, count_if(is_malformed).alias("misfits")).filter(
        ~is_malformed
    )
    valid_df.select(table.schema.names).write.parquet(target.path)
    if metrics.get["misfits"]:
        records.filter(is_malformed).write.parquet((target / REJECTED_DIR).path)


def _unpivot_columns(df: DataFrame, table: Table) -> DataFrame:
    # Add zero to normalise -0.0 to 0.0: they are equal but cast to different strings.
    double_columns = [field.name for field in table.schema if field.dataType == DOUBLE]
    df = df.withColumns({name: col(name) + 0.0 for name in double_columns})
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    table_name = lit(table.name).alias("table_name")
    return string_df.unpivot(table_name, df.columns, "column_name", "value")
