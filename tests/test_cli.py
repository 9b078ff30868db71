"""Tests for the command-line interface."""

import pytest

from setwarden import cli
from setwarden.sources.membership import read_members
from setwarden.sources.store import Store
from tests.brute_force.service import triple
from tests.brute_force.traffic import action_counters
from tests.helpers import assert_rows_equal


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_result_option_saves_job_output(spark, odd, tmp_path):
    cli.main(["action_counters", "--source", odd.folder, "--result", str(tmp_path)])
    saved_df = Store(spark, str(tmp_path)).latest().read("action_counters")
    assert_rows_equal(saved_df, action_counters(odd.tables))


def test_job_parameters_are_exposed_as_cli_options(spark, odd, tmp_path, capsys):
    path_args = ["--source", odd.folder, "--output", str(tmp_path)]
    cli.main(["restore_members_as_of", *path_args, "--instant", "2001-01-01T00:00:00Z"])
    assert "bucket_value" in capsys.readouterr().out
    restored_df = read_members(Store(spark, str(tmp_path)).latest())
    assert_rows_equal(restored_df, map(triple, odd.tables["members"]))


@pytest.mark.parametrize("job", ["restore_members_as_of", "rollback_changes"])
def test_rollback_jobs_require_instant_option(odd, job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--source", odd.folder])
    assert "required: --instant" in capsys.readouterr().err
