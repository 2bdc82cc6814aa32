"""The command-line runner prints a job or commits it to a table folder."""

import os

from storepulse.__main__ import job_names, main
from storepulse.sources import versioned


def test_job_names_cover_the_reports():
    names = job_names()
    assert {"breach_by_store", "store_health", "top_overstocked"} <= set(names)


def test_commit_result(spark, data_dir, scratch, capsys):
    out = os.path.join(scratch, "health")
    main(["store_health", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert "rows committed" in capsys.readouterr().out
    assert versioned.read_latest(spark, out).count() >= 1
