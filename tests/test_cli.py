"""Tests for the command-line interface."""

import pytest

from closebell import cli
from closebell.operators.gate import PriceRange
from tests.rows import day, vendor_fetch_rows, write_landed_tables, values


def test_parses_options_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            "trade_job",
            "in",
            "--run-date",
            "2024-01-02",
            "--threshold",
            "0.01",
            "--prediction-types",
            "regression",
        ]
    )
    assert (options.run_date, options.threshold, options.prediction_types) == (
        day(1),
        0.01,
        ["regression"],
    )
    assert (
        parse_args(
            ["publish_vendor_features", "in", "--no-enforce-bounds"]
        ).enforce_bounds
        is False
    )
    options = parse_args(
        ["refresh_stocks_job", "in", "--symbols", "A", "B", "--ranges", "high_px=1:9e3"]
    )
    assert (options.symbols, options.ranges) == (
        ["A", "B"],
        [PriceRange("high_px", 1, 9000)],
    )
    with pytest.raises(SystemExit):
        parse_args(["trade_job", "in", "--run-date", "tomorrow"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_runs_job_and_saves_result(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_landed_tables(
        tmp_path / "data", vendor_bars=vendor_fetch_rows("A", [1.0, 2.0, 3.0])
    )
    cli.main(
        [
            "series_preview",
            data_dir,
            "--cutoff",
            "2024-01-02",
            "--rows",
            "1",
            "--save",
            out,
        ]
    )
    assert values(spark.read.parquet(out), "period", "close_px") == [
        ("holdout", 3.0),
        ("training", 1.0),
    ]
