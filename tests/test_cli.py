"""Test the command-line interface."""

import datetime as dt

import pytest

from offerlens.cli import build_parser, jobs, main
from tests.builders import write_file


@pytest.mark.parametrize("command", [[], *([name] for name in jobs())], ids=" ".join)
def test_help_prints_usage_for_every_job(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: offerlens" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    args = build_parser().parse_args(
        ["buy_timing", "--as-of", "2024-02-29", "--days", "30"]
    )
    assert (args.as_of, args.days) == (dt.date(2024, 2, 29), 30)


def test_failures_print_error_and_return_nonzero_exit_code(tmp_path, tiny_dir, capsys):
    assert main(["analyze", "no", "such", "thing", "--data", tiny_dir]) == 1
    assert "No priced offer matches 'no such thing'" in capsys.readouterr().err
    assert main(["best_deals", "--data", str(tmp_path)]) == 1
    assert "offers.parquet" in capsys.readouterr().err
