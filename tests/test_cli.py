"""The command line lists every job and runs one."""

from __future__ import annotations

from faretrack.__main__ import main
from tests.conftest import data_dir


def test_cli_runs_a_job(spark, scratch_dir, capsys):
    assert main(["--list"]) == 0
    assert "kpis" in capsys.readouterr().out
    out = scratch_dir + "/kpis"
    assert main(["kpis", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
