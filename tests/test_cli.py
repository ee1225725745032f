"""Tests for the command-line interface."""

from datetime import date

import pytest

from rostermill import cli
from rostermill.sources.store import Store


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    "option, as_of", [([], date.today()), (["--as-of=2017-01-01"], date(2017, 1, 1))]
)
def test_writes_tenure_as_of_given_date_or_today_by_default(
    spark, awkward_data, tmp_path, option, as_of
):
    cli.main(["add_tenure_features", awkward_data, "--output", str(tmp_path), *option])
    output_df = Store(spark, tmp_path).report("add_tenure_features").read()
    employee = output_df.filter("employee_id = 1").first()
    assert employee.years_of_service == round(
        (as_of - employee.start_date).days / 365.25, 2
    )


def test_prints_preview_without_output_directory(awkward_data, capsys):
    cli.main(["rank_issues", awkward_data])
    assert "issue_invalid_salary" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["no_such_job", "."], "unknown job"),
        (["rank_issues", ".", "--seed=1"], "takes no --seed"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())
