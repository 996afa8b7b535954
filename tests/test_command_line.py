"""Running jobs by name, and the package's way to the executors."""

from __future__ import annotations

import subprocess
import sys

import pytest

from cinerank.__main__ import _job
from cinerank.session import ship_package


def test_command_line_finds_jobs_by_name():
    assert _job("top_rated").__name__ == "top_rated_job"
    assert _job("recommend_users_job").__name__ == "recommend_users_job"
    with pytest.raises(SystemExit):
        _job("no_such_job")


def test_shipped_archive_holds_a_working_package(spark):
    archive = ship_package(spark)
    code = f"import sys; sys.path.insert(0, {archive!r}); import cinerank.jobs; print(cinerank.jobs.__file__)"
    found = subprocess.run([sys.executable, "-c", code], cwd="/", capture_output=True, text=True, check=True)
    assert archive in found.stdout
