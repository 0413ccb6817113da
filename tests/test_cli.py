"""Test the command-line interface."""

import datetime as dt

import pytest

from epipanel.cli import build_parser, main
from tests.support import assert_same_rows


def test_job_runs_with_options_and_saves_its_result(spark, worked, tmp_path, capsys):
    main(["top_countries", worked, "--k", "1", "--save", str(tmp_path / "top")])
    assert "Czechia" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(str(tmp_path / "top")), [(1, "Czechia", 246)])


def test_run_sql_queries_panel_and_source_tables(spark, worked, capsys):
    main(
        [
            "run_sql",
            worked,
            "SELECT count(*) * 100 + (SELECT count(*) FROM weather) FROM panel",
        ]
    )
    assert "1306" in capsys.readouterr().out


def test_option_types_match_job_parameters():
    parse = build_parser().parse_args
    forecast = parse(["forecast_daily_cases", "sources", "--last-known", "2021-01-31"])
    assert (forecast.last_known, forecast.horizon) == (dt.date(2021, 1, 31), 14)
    backfill = parse(
        ["backfill_panel_by_month", "sources", "--first-month", "2020-03", "--redo"]
    )
    assert (backfill.first_month, backfill.last_month, backfill.redo) == (
        "2020-03",
        None,
        True,
    )
