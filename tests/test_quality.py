"""Test the tables that data quality checks write in addition to their returned results."""

import json

from epipanel.quality import queries
from epipanel.sources.schemas import CASES, LOOKUP, WEATHER
from tests.support import day, write_sources


def test_invalid_rows_are_written_with_violated_rules(spark, tmp_path):
    cases = [("Fine", 1), ("Twice", 2), ("Twice", 2), (None, 5)]
    cases += [("Split", 3), ("Split", 4), ("Split", 4)]
    rows_by_table = {
        CASES.name: [(day(0), *row) for row in cases],
        LOOKUP.name: [("National", "NAT", None, 10)],
    }
    path = str(tmp_path / "offenders")
    queries.validate_source_keys(
        spark, write_sources(tmp_path / "sources", rows_by_table), path
    )
    violations = {
        json.loads(violation.row)["confirmed"]: (violation.copies, violation.rules)
        for violation in spark.read.parquet(path).collect()
    }
    assert violations == {
        2: (2, ["repeated_row"]),
        3: (1, ["conflicting_key"]),
        4: (2, ["repeated_row", "conflicting_key"]),
        5: (1, ["null_key"]),
    }


def test_each_reading_is_either_typed_or_quarantined(spark, tmp_path):
    # The invalid readings are synthetic.
    readings = [
        (day(0), "Port", "03:00", "60 °c", None, "0 mm", "100%"),
        (day(0), "Port", "3:00", "junk", None, None, None),
        (day(0), "Port", "06:00", "61 °c", "9 mph", None, None),
        (day(0), "Port", "09:00", "61 °c", None, None, None),
    ]
    source_dir = write_sources(tmp_path / "sources", {WEATHER.name: readings})
    queries.type_weather_readings(spark, source_dir, str(tmp_path / "out"))
    typed = spark.read.parquet(str(tmp_path / "out" / "table=typed")).collect()
    quarantined = spark.read.parquet(
        str(tmp_path / "out" / "table=quarantine")
    ).collect()
    assert [(row.temp_c, row.gust_kmh, row.rain_mm) for row in typed] == [
        (60.0, None, 0.0)
    ]
    assert {row.status: row.original[:2] for row in quarantined} == {
        "bad_key": ("junk", None),
        "bad_text": ("61 °c", "9 mph"),
        "out_of_range": ("61 °c", None),
    }
