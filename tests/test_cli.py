"""The command line lists the jobs and runs one."""

from __future__ import annotations

from airlake.__main__ import jobs, main
from tests.conftest import SMALL


def test_runs_a_job_to_parquet(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "city_summary" in capsys.readouterr().out
    out = str(tmp_path / "summary")
    assert main(["city_summary", SMALL, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
