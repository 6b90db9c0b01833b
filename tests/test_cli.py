"""Tests for the command-line interface."""

from datetime import date

import pytest

from sunledger import cli
from sunledger.catalog import jobs
from sunledger.sources.published import PublishedTable
from tests.support import collect_sorted_rows


def test_options_are_parsed_using_job_parameter_types():
    def parse_args(command):
        return vars(cli.build_parser().parse_args(command.split()))

    assert parse_args("reading_gaps data") == {"job": "reading_gaps", "source": "data"}
    assert parse_args("refresh_statement data --cutoffs 2025-07-01 none")[
        "cutoffs"
    ] == [date(2025, 7, 1), None]
    assert parse_args("plant_report data --installations 007 8 --min-year 2024")[
        "installations"
    ] == ["007", "8"]
    assert parse_args("reading_outliers data --deviations 4.5")["deviations"] == 4.5
    assert parse_args("normalize_readings data --strict")["strict"] is True
    assert parse_args("stream_statement data --feed inbox")["folder"] == "inbox"


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in jobs())
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_runs_job_and_publishes_result(spark, golden_source, tmp_path):
    filter_args = [
        "--plant-name",
        "PLANT_B",
        "--installations",
        "none",
        "--min-year",
        "none",
        "--generating-unit",
        "9002",
    ]
    cli.main(
        [
            "plant_report",
            golden_source,
            *filter_args,
            "--output",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    result_df = PublishedTable(spark, tmp_path / "result").read()
    assert collect_sorted_rows(
        result_df, "detail_records", "generation_records", "total_kwh"
    ) == [(6, 1, 3946)]
