"""Test that the README lists every job and that its examples run."""

import re
from pathlib import Path

from rostermill import cli, session
from rostermill.sources.store import Store

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in cli.jobs() if f"`{name}`" not in README] == []


def test_examples_run(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    (tmp_path / "landing").mkdir()
    namespace = {
        "data_dir": small_data,
        "output_dir": str(tmp_path / "out"),
        "landing_dir": str(tmp_path / "landing"),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert namespace["query"].isActive
    namespace["query"].stop()


def test_demo_commands_run_without_existing_data(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for command in re.findall(r"python -m rostermill (\w+ demo.*)", README):
        cli.main([str(tmp_path) if arg == "demo" else arg for arg in command.split()])

    assert re.search(r"\| +12\|", capsys.readouterr().out)
    prepared_df = Store(spark, tmp_path).report("prepared_employees").read()
    assert prepared_df.count() == 500
    assert prepared_df.select("department_name").distinct().count() == 5
