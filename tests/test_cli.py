"""End-to-end CLI tests, from raw files to published reports."""

import json
from datetime import date

import pytest

from tallyhouse.cli import main
from tests.support import get_snapshot_path

DAY = date(2025, 10, 2)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and stdout."""

    def run_cli(command, *extra_args):
        exit_code = main([*command.replace("@", f"{tmp_path}/").split(), *extra_args])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_reports_are_not_published_for_nonexistent_warehouse(run, tmp_path):
    assert run("reports @hoose @reports")[0] == 1
    assert not (tmp_path / "reports").exists()


def test_runs_predefined_query(run):
    exit_code, output = run(f"query top_banks_7d {get_snapshot_path('sf0.001')}")
    assert (exit_code, output.count("|BNK")) == (0, 5)
