"""Schemas and natural keys of the source tables.

The sources enforce no constraints: any column can be null, rows can be duplicated, and a key can
have conflicting values. Country names follow two conventions, linked by ``iso3``: cases, tests,
revisions and the lookup table use one; country profiles, economies, life expectancy and religions
use the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table doesn't match its declared schema."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and natural key, which is not guaranteed to be unique."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    def conform(self, df: DataFrame, allow_extra: bool = True) -> DataFrame:
        """Select the declared columns from ``df``, failing on a missing or mistyped one."""
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        for field in self.schema:
            actual = actual_types.pop(field.name, None)
            if actual is None:
                errors.append(f"{field.name} is missing")
            elif actual != field.dataType:
                expected = field.dataType.simpleString()
                errors.append(
                    f"{field.name} is {actual.simpleString()}, not {expected}"
                )
        if not allow_extra:
            errors.extend(f"{name} is unexpected" for name in actual_types)
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df if df.columns == self.schema.names else df.select(self.schema.names)


def columns(**types: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CASES = Table(
    "covid19_basic_differences",
    columns(date=DATE, country=TEXT, confirmed=LONG),
    key=("date", "country"),
)
TESTS = Table(
    "covid19_tests",
    columns(date=DATE, country=TEXT, entity=TEXT, tests_performed=LONG),
    key=("date", "country", "entity"),
)
LOOKUP = Table(
    "lookup_table",
    columns(country=TEXT, iso3=TEXT, province=TEXT, population=LONG),
    key=("country", "province"),
)
COUNTRIES = Table(
    "countries",
    columns(
        country=TEXT,
        iso3=TEXT,
        capital_city=TEXT,
        life_expectancy=DOUBLE,
        population_density=DOUBLE,
        median_age_2018=DOUBLE,
    ),
    key=("iso3",),
)
# "mortaliy_under5" is how the source spells the column.
ECONOMIES = Table(
    "economies",
    columns(
        country=TEXT,
        year=INT,
        gdp=DOUBLE,
        population=LONG,
        gini=DOUBLE,
        mortaliy_under5=DOUBLE,
    ),
    key=("country", "year"),
)
LIFE_EXPECTANCY = Table(
    "life_expectancy",
    columns(country=TEXT, iso3=TEXT, year=INT, life_expectancy=DOUBLE),
    key=("country", "year"),
)
RELIGIONS = Table(
    "religions",
    columns(country=TEXT, year=INT, religion=TEXT, population=LONG),
    key=("country", "year", "religion"),
)
WEATHER = Table(
    "weather",
    columns(
        date=DATE, city=TEXT, time=TEXT, temp=TEXT, gust=TEXT, rain=TEXT, humidity=TEXT
    ),
    key=("date", "city", "time"),
)


def _change_feed(name: str, source: Table) -> Table:
    """Define a change feed in which each revision upserts or deletes one key of ``source``."""
    types = {field.name: field.dataType for field in source.schema}
    key_types = {column: types.pop(column) for column in source.key}
    schema = columns(
        revision_id=LONG, revised_at=TIMESTAMP, **key_types, kind=TEXT, **types
    )
    return Table(name, schema, key=("revision_id",))


REVISIONS = _change_feed("case_revisions", CASES)
CHANGE_FEEDS = {
    CASES: REVISIONS,
    TESTS: _change_feed("test_revisions", TESTS),
    WEATHER: _change_feed("weather_revisions", WEATHER),
    LOOKUP: _change_feed("lookup_revisions", LOOKUP),
}

PANEL_SOURCES = (
    CASES,
    TESTS,
    LOOKUP,
    COUNTRIES,
    ECONOMIES,
    LIFE_EXPECTANCY,
    RELIGIONS,
    WEATHER,
)
TABLES = {table.name: table for table in (*PANEL_SOURCES, *CHANGE_FEEDS.values())}
