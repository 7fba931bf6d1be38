"""The command line lists jobs and runs one into a new folder."""

import os

from rxsupply.__main__ import job_names, main


def test_job_listing_covers_the_jobs():
    names = job_names()
    assert "top_manufacturers" in names and "full_refresh" in names
    assert "enriched" not in names and "directory" not in names


def test_run_writes_parquet_to_a_new_folder(spark, data_dir, scratch):
    out = os.path.join(scratch, "match_rate")
    assert main(["run", "match_rate", "--source", os.path.join(data_dir, "sf0.001"), "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == 3
