"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from loglens.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("host_counts", "second_filter_export", "stream_count_and_archive", "host_top_k"):
        assert name in listed
    assert "host_archive" in jobs()


def test_runs_a_job_into_a_folder(spark, sf0001, scratch):
    assert main(["registry_total", sf0001, "--out", f"{scratch}/total", "--show", "0"]) == 0
    assert spark.read.parquet(f"{scratch}/total").count() == 1
