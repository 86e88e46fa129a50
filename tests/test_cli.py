"""The command-line runner."""

import os

from talentflow.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "quarterly_hires " in out and "load_hires_table " in out
    assert "quarterly_hires" in jobs()


def test_runs_a_job_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "report")
    assert main(["departments_above_average", os.path.join(data_dir, "sf0.001"), "--year", "2021", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"id", "department", "hired"}
