"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from feedpulse import cli
from feedpulse.operators.experiment_plans import ArmPair
from feedpulse.periods import DateRange
from tests.builders import write_tables, feed_row

NOW = datetime(2024, 5, 6, 11, 0)


def parse(command_line: str):
    return cli.build_parser(NOW).parse_args(command_line.split())


def test_options_are_parsed_as_job_parameter_types():
    options = parse(
        "ab_linearized_study in --days 2024-01-01..2024-01-07 --pairs 1,2,1 3,4,4 --output-dir out"
    )
    assert options.days == DateRange(date(2024, 1, 1), date(2024, 1, 7))
    assert options.pairs == [ArmPair(1, 2, 1), ArmPair(3, 4, 4)]
    assert parse('adhoc_sql_report in --arguments {"n":3}').arguments == {"n": 3}


def test_scheduled_jobs_default_to_current_time():
    assert parse("daily_cube_load in --output-dir out").run_date == NOW.date()
    assert parse("alert_poll in --output-dir out").poll_time == NOW


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        parse("feed_report in")
    assert "--output-dir" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    parser = cli.build_parser(NOW)
    for job_name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and job_name in capsys.readouterr().out


def test_main_runs_job_and_saves_result(spark, inputs, outputs, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_tables(inputs, feed_actions=[feed_row(1, "2024-02-29 10:00")])
    output_args = ["--output-dir", str(outputs), "--save-to", str(outputs / "result")]
    cli.main(["feed_report", data_dir, "--run-date", "2024-03-01", *output_args])
    assert spark.read.parquet(str(outputs / "result")).first()[:2] == (
        date(2024, 2, 29),
        1,
    )
