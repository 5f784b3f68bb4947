"""In-process tests for the command-line interface."""

import inspect

import pytest

from matchform import cli
from matchform.sources.tables import Table
from tests.support.compare import assert_same_rows, defined


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_required_job_parameter_has_cli_option(job):
    parameters = inspect.signature(cli.JOBS[job]).parameters
    cli_args = {
        "feeds": ["--feeds", "in"],
        "output": ["--output", "out"],
        "name": ["team_form"],
    }
    arguments = [
        arg for name in cli_args if name in parameters for arg in cli_args[name]
    ]
    options = vars(cli.build_parser().parse_args([job, *arguments]))
    assert all(
        name in options for name, p in parameters.items() if p.default is p.empty
    )


def test_batch_job_applies_window_option(spark, messy, output):
    assert (
        cli.main(["features", "--feeds", messy, "--output", output, "--window", "3"])
        == 0
    )
    output_df = (
        Table(spark, f"{output}/features").read().select("match_id", "xg_diff_3")
    )
    assert_same_rows(
        output_df, defined("form_window_sweep", messy).select(output_df.columns)
    )


def test_streaming_job_processes_available_data_and_exits(spark, messy, output):
    assert cli.main(["follow-form", "--feeds", messy, "--output", output]) == 0
    output_df = Table(spark, f"{output}/current_form").read()
    assert_same_rows(output_df, defined("stream_team_form", messy))


def test_show_and_save_output_query_results(spark, messy, output, capsys):
    assert cli.main(["show", "team_slugs", "--feeds", messy, "--rows", "50"]) == 0
    assert "nottm_vale" in capsys.readouterr().out
    assert cli.main(["save", "team_pools", "--feeds", messy, "--output", output]) == 0
    assert_same_rows(
        Table(spark, f"{output}/team_pools").read(), defined("team_pools", messy)
    )


def test_invalid_data_prints_error_and_returns_exit_code_one(spark, messy, capsys):
    assert cli.main(["check", "--feeds", messy]) == 1
    assert capsys.readouterr().err.startswith(
        "UnmappedNamesError: Team names without an alias"
    )


def test_missing_feed_and_zero_window_print_errors(spark, tmp_path, output, capsys):
    command = ["features", "--feeds", str(tmp_path), "--output", output]
    assert cli.main(command) == 1
    assert "holds no feed named results_raw" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main([*command, "--window", "0"])
    assert "at least 1" in capsys.readouterr().err
