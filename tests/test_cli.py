"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from postlytics.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "top_hashtags" in names and "store_post_stream" in names
    assert set(names) == set(jobs())


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = scratch + "/top"
    main(["top_hashtags", small_dir, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
