"""Tests for schema validation and lossless loading of CSV dumps."""

import csv
import datetime as dt

import pytest

from epipanel.sources.catalog import Sources
from epipanel.sources.dumps import REJECTED_DIR, column_counts, load_dumps
from epipanel.sources.schemas import CASES, ECONOMIES, PANEL_SOURCES, TESTS, SchemaError
from tests import datasets
from tests.support import assert_same_rows, day, stored_files

# Synthetic strings that CSV readers often corrupt.
EDGE_CASE_STRINGS = [
    *["", " ", "  padded ", "\\N", "NULL", "#hash", "long " * 5000],
    *["a,b", '"', '""', 'say "x", twice', "back\\slash\\", '\\"'],
    *["two\nlines", "\n", "dos\r\nline", "cr\r", "\ttab", "nul\0byte", "﻿mark", "𝔯ě"],
]
EXTREME_NUMBERS = (2**31 - 1, 0.1 + 0.2, 2**63 - 1, 5e-324, 1e308)


def write_dumps(dump_dir, rows_by_table, line_ending="\n"):
    dump_dir.mkdir(exist_ok=True)
    for table in PANEL_SOURCES:
        with open(
            dump_dir / f"{table.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(
                file, quoting=csv.QUOTE_STRINGS, lineterminator=line_ending
            )
            writer.writerows([table.schema.names, *rows_by_table.get(table.name, [])])
    return str(dump_dir)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    sources = Sources(spark, str(tmp_path))
    spark.sql("SELECT current_date() AS date, '3' AS confirmed").write.parquet(
        sources.path(CASES)
    )
    with pytest.raises(
        SchemaError, match="country is missing; confirmed is string, not bigint"
    ):
        sources.read(CASES)


def test_conform_ignores_column_order_case_and_extra_columns(spark):
    df = spark.sql(
        "SELECT 3L AS CONFIRMED, 1 AS x, 'A' AS country, DATE'2020-03-02' AS date"
    )
    conformed_df = CASES.conform(df)
    assert conformed_df.columns == CASES.schema.names
    assert_same_rows(conformed_df, [(day(0), "A", 3)])


def test_load_dumps_is_lossless_and_idempotent(spark, tmp_path):
    rows = {**datasets.generate_edge_case_rows(), "religions": []}
    rows[TESTS.name] += [
        (dt.date(1500, 1, 1), text, text, -(2**63)) for text in EDGE_CASE_STRINGS
    ]
    rows[ECONOMIES.name] += [(text, *EXTREME_NUMBERS) for text in EDGE_CASE_STRINGS]
    dump_dir = write_dumps(tmp_path / "dumps", rows)
    output_dir = str(tmp_path / "typed")
    load_dumps(spark, dump_dir, output_dir)
    files_before = stored_files(output_dir)

    sources = load_dumps(spark, dump_dir, output_dir)
    assert stored_files(output_dir) == files_before
    expected_counts = []
    for table in PANEL_SOURCES:
        stored_rows = [tuple(row) for row in sources.read(table).collect()]
        assert sorted(stored_rows, key=repr) == sorted(rows[table.name], key=repr)
        for index, name in enumerate(table.schema.names):
            values = [row[index] for row in stored_rows]
            n_distinct = len({*values} - {None})
            expected_counts.append(
                (table.name, name, len(values), values.count(None), n_distinct)
            )
    assert_same_rows(column_counts(sources), expected_counts)

    with pytest.raises(FileExistsError):
        load_dumps(spark, write_dumps(tmp_path / "dumps", {}), output_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_rows_are_quarantined_with_file_name_and_raw_text(
    spark, tmp_path, line_end
):
    malformed = [
        (day(0), "A", "many"),
        ("2020-02-30", "B", 1),
        (day(0), "C"),
        (day(0), "D", 1, 2),
    ]
    rows = {CASES.name: [(day(0), "Fine", 1), *malformed, (day(1), "Fine", 2)]}
    dump_dir = write_dumps(tmp_path / "dumps", rows, line_end)
    sources = load_dumps(spark, dump_dir, str(tmp_path / "typed"), line_end)
    assert_same_rows(sources.cases, [(day(0), "Fine", 1), (day(1), "Fine", 2)])
    rejected = spark.read.parquet(f"{sources.path(CASES)}/{REJECTED_DIR}").collect()
    assert sorted(row.record_text.strip() for row in rejected) == [
        '"2020-02-30","B",1',
        '2020-03-02,"A","many"',
        '2020-03-02,"C"',
        '2020-03-02,"D",1,2',
    ]
    assert all(row.file_name.endswith(f"{CASES.name}.csv") for row in rejected)


def test_embedded_newlines_are_preserved_with_crlf_line_endings(spark, tmp_path):
    rows = [(day(0), text, 1) for text in EDGE_CASE_STRINGS]
    dump_dir = write_dumps(tmp_path / "dumps", {CASES.name: rows}, "\r\n")
    assert_same_rows(
        load_dumps(spark, dump_dir, str(tmp_path / "typed"), "\r\n").cases, rows
    )


def test_header_mismatch_fails_without_writing_table(spark, tmp_path):
    dump_dir = write_dumps(tmp_path / "dumps", {})
    (tmp_path / "dumps" / f"{CASES.name}.csv").write_text(
        "date,nation,confirmed\n2020-03-02,A,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_dumps(spark, dump_dir, str(tmp_path / "typed"))
    assert not (tmp_path / "typed" / f"{CASES.name}.parquet").exists()
