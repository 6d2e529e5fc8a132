"""Dates in every ISO-8601 spelling, whole words, spread sort keys, and keys with line ends."""

from __future__ import annotations

import datetime as dt

import pytest

from clickstack import runs
from clickstack.plans import behavior


def test_word_count_keeps_line_ends_inside_words(spark, tmp_path):
    lines = ["a\rb c", "a\rb", "x\u0085y  "]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(str(tmp_path / "text_lines.parquet"))
    rows = {(r["word"], r["count"]) for r in runs.word_count(spark, str(tmp_path)).collect()}
    assert rows == {("a\rb", 2), ("c", 1), ("x\u0085y", 1), (" ", 1)}


def test_equally_popular_items_are_told_apart(spark, sf001):
    from clickstack.sources import tables

    plan = behavior.product_popularity(tables.user_behaviors(spark, sf001), "1001")._jdf.queryExecution().toString()
    assert "newsId" in plan[plan.index("Sort ["):].split("]")[0]
