"""The command-line runner starts a session, runs a job with typed dates and reports rows."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_takes_run_dates(tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    cmd = [sys.executable, "-m", "tagloom", "travel_frequency_monthly", data_dir("sf0.001"),
           "--master", "local[2]", "--as-of", "2026-12-01"]
    done = subprocess.run(cmd, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().startswith("travel_frequency_monthly: ")
    assert int(done.stdout.strip().rsplit(" ", 2)[1]) > 0


def test_runner_rejects_unknown_jobs(tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", "tagloom", "no_such_job", data_dir("sf0.001"), "--master", "local[1]"],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode != 0


def test_machine_local_output_is_refused_on_a_cluster():
    from tagloom.session import check_shared
    for folder in ("/tmp/warehouse", "file:/tmp/warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            check_shared("yarn", folder)
        check_shared("local[4]", folder)
    check_shared("yarn", "hdfs://store/warehouse")
