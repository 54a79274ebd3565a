"""Tests for running jobs from the command line."""

import inspect
from datetime import date

import pytest

from tests import building as build
from tests.comparing import collect_sorted_rows
from tierwise import cli
from tierwise.jobs import JOBS


@pytest.mark.parametrize("name", JOBS)
def test_job_is_callable_with_only_required_options(name):
    signature = inspect.signature(JOBS[name])
    required = [p.name for p in signature.parameters.values() if p.default is p.empty][
        1:
    ]
    flags = [f"--{parameter.replace('_', '-')}=1" for parameter in required]
    options = vars(cli.build_parser().parse_args([name, *flags]))
    signature.bind(
        None, **{key: options[key] for key in options if key in signature.parameters}
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_converted_to_parameter_types():
    arguments = (
        "creator_dashboard --source in --start 2026-02-01 --creator-ids 3 4".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.start, options.creator_ids) == (date(2026, 2, 1), [3, 4])


def test_job_uses_as_of_date_and_saves_result(spark, export, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    folder = export(users=[build.user(1)])
    result_dir = str(tmp_path / "result")
    options = ["--source", folder, "--as-of", "2000-01-01", "--result-dir", result_dir]
    cli.main(["guard_signup_age", *options])
    assert collect_sorted_rows(spark.read.parquet(result_dir), "user_id", "reason") == [
        (1, "under_age")
    ]
