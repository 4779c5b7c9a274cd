"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from supplycast.cli import build_parser, discover_jobs, main
from tests.tables import read_forecast_file


def test_job_accepts_directory_and_cutoff_options(spark, small_dir, tmp_path):
    options = [
        "--input-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--save-result",
        str(tmp_path / "result"),
    ]
    assert main(["run_rate_forecast", *options, "--cutoff", "2001-01-01"]) == 0
    forecasts = read_forecast_file(tmp_path / "forecast.csv")
    assert set(forecasts.values()) == {0}
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(forecasts)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("daily_totals", "Found neither receivals.parquet nor receivals.csv"),
        (
            "score_forecast_file --forecast-file absent.csv",
            "There is no forecast file at absent.csv",
        ),
        ("segment_ensemble_forecast --rounds 0", "max_rounds must be at least 1"),
    ],
)
def test_user_error_is_reported_in_one_line(spark, tmp_path, capsys, command, message):
    assert main([*command.split(), "--input-dir", str(tmp_path)]) == 1
    assert f"supplycast: {message}" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
        assert capsys.readouterr().out.startswith("usage: supplycast")
