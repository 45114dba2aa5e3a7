import json
from collections import Counter
from datetime import date

import pytest

from gamesift import cli
from gamesift.operators.filters import Selection
from gamesift.streaming.runner import Pace
from tests.builders import at, values


def parse_cli_kwargs(command: str, *options: str) -> dict:
    return cli.build_command_kwargs(
        cli.build_parser().parse_args(
            [command, "--data", "in", "--warehouse", "out", *options]
        )
    )


def test_parses_options_into_typed_job_arguments():
    options = [
        "--run-date",
        "2026-01-20",
        "--dimensions",
        "platform",
        "country",
        "--add-retargeting",
    ]
    assert parse_cli_kwargs(
        "report_acquisition", *options, "--values", '{"country": ["US"]}'
    ) == {
        "run_date": date(2026, 1, 20),
        "dimensions": ["platform", "country"],
        "selection": Selection(values={"country": ["US"]}),
        "add_retargeting": True,
    }
    assert parse_cli_kwargs(
        "run_fraud_day", "--run-time", "2026-01-20T14:00+02:00"
    ) == {"run_time": at("2026-01-20 12:00")}
    assert parse_cli_kwargs("alert_on_users", "--poll-seconds", "60") == {
        "pace": Pace(poll_seconds=60)
    }
    assert parse_cli_kwargs("alert_on_users", "--bytes-per-batch", "7") == {
        "pace": Pace(bytes_per_batch=7)
    }


def test_only_run_time_defaults_to_current_time():
    assert list(parse_cli_kwargs("run_fraud_day")) == ["run_time"]
    with pytest.raises(SystemExit):
        parse_cli_kwargs("backfill_ad_reports", "--first-day", "2026-01-01")


def test_job_prints_report(spark, odd_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "sync_catalog",
                "--data",
                odd_dir,
                "--warehouse",
                str(tmp_path),
                "--dry-run",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    report, report_end = json.JSONDecoder().raw_decode(output)
    change_counts = Counter(
        json.loads(line)["change"] for line in output[report_end:].strip().splitlines()
    )
    assert set(report) == {"added", "removed", "unchanged", "updated"}
    assert report == {**change_counts, "unchanged": report["unchanged"]}


def test_failed_steps_are_printed_and_set_exit_code(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "run_fraud_day",
                "--data",
                str(tmp_path / "missing"),
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert (
        "PATH_NOT_FOUND"
        in json.loads(capsys.readouterr().out)["rebuild_suspects"]["error"]
    )


def test_exports_query_as_of_given_time(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "query",
                "active_user_trends",
                "--data",
                odd_dir,
                "--now",
                "2025-01-04",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert [as_of.day for as_of in values(spark.read.parquet(output_dir), "as_of")] == [
        2,
        3,
        4,
    ]
