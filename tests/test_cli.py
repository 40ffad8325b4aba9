"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from refinery.__main__ import jobs, main


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "stats_summary" in out and "retrieve_top_k" in out
    assert {"stats_summary", "document_refresh", "near_duplicate_documents"} <= set(jobs())


def test_run_writes_the_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "dates")
    assert main(["date_span_check", sf0001, "--output", target, "--format", "parquet"]) == 0
    assert spark.read.parquet(target).count() == 20
