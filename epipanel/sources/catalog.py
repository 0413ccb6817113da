"""Read source tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import run_concurrently
from epipanel.sources import schemas
from epipanel.sources.schemas import PANEL_SOURCES, Table

# Streams process a backlog in micro-batches of about this size, each committed separately.
MAX_BATCH_BYTES = 64 * 1024**3


class Sources:
    """Catalog of the source tables in a directory, each loaded and validated on first use.

    A table is either a single Parquet file or a directory of Parquet files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: Table) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Return a table with its declared schema, failing on a missing or mistyped column."""
        if table.name not in self._opened:
            self._opened[table.name] = table.conform(
                self.spark.read.parquet(self.path(table))
            )
        return self._opened[table.name]

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Sources:
        """Return a copy of this catalog with some tables overridden by the given DataFrames."""
        sources = Sources(self.spark, self.folder)
        sources._opened = self._opened | {
            table.name: df for table, df in overrides.items()
        }
        return sources

    def stream(self, table: Table, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream with its declared schema, oldest files first."""
        self.read(table)
        # The default maxFileAge skips files more than a week older than the newest one seen.
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        # The file source treats a plain path as a directory; a glob also matches a single file.
        pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)

    def check(self) -> None:
        """Validate every panel source against its declared schema."""
        run_concurrently(
            self.spark, [partial(self.read, table) for table in PANEL_SOURCES]
        )

    def daily_rows(self) -> int:
        """Return the combined case and test row count, used to size shuffles in panel jobs."""
        return self.cases.select().union(self.tests.select()).count()

    @property
    def cases(self) -> DataFrame:
        """New confirmed cases by date and country."""
        return self.read(schemas.CASES)

    @property
    def tests(self) -> DataFrame:
        """Tests by date, country and the entity that is counted."""
        return self.read(schemas.TESTS)

    @property
    def lookup(self) -> DataFrame:
        """Codes and populations of countries and their provinces."""
        return self.read(schemas.LOOKUP)

    @property
    def countries(self) -> DataFrame:
        """Capital city, population density and median age of each country."""
        return self.read(schemas.COUNTRIES)

    @property
    def economies(self) -> DataFrame:
        """GDP, Gini coefficient and child mortality by country and year."""
        return self.read(schemas.ECONOMIES)

    @property
    def life_expectancy(self) -> DataFrame:
        """Life expectancy by country and year."""
        return self.read(schemas.LIFE_EXPECTANCY)

    @property
    def religions(self) -> DataFrame:
        """Adherents by country, year and religion."""
        return self.read(schemas.RELIGIONS)

    @property
    def weather(self) -> DataFrame:
        """Three-hourly weather readings by city, as strings with units."""
        return self.read(schemas.WEATHER)

    @property
    def revisions(self) -> DataFrame:
        """The change feed of the case table."""
        return self.read(schemas.REVISIONS)
