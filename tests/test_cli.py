"""The command-line entry point lists the jobs and runs one, writing Parquet when asked."""

from __future__ import annotations

import tempfile

from clickstack.__main__ import jobs, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "product_popularity" in out and "publish_shop_dashboard" in out
    assert set(jobs()) >= {"read_channel_report", "word_count", "land_documents"}


def test_run_to_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["large_order_lines", sf001, "--output", out]) == 0
    from clickstack import runs

    assert spark.read.parquet(out).count() == runs.large_order_lines(spark, sf001).count()
