"""Tests for the CLI, from raw text input to prediction output."""

import inspect

import pytest

from starcast import cli
from tests.support import sql, write_raw_input_tables


@pytest.fixture(scope="module")
def text_folder(small, tmp_path_factory):
    return write_raw_input_tables(tmp_path_factory.mktemp("text"), small)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job"],
        ["model_rating_job", "folder"],
        ["model_rating_job", "a", "b", "c", "d"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert "usage: starcast" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_command_arguments_match_job_signature(command):
    args = cli.build_parser().parse_args([command.name, *command.paths])
    inspect.signature(command.job).bind("spark", **command.job_arguments(vars(args)))


def test_options_are_passed_to_job(spark, small, tmp_path):
    cli.main(["user_feed_sample", small, f"{tmp_path}/out", "--size", "7"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
