"""File outputs: Parquet save modes and text lines that keep every character."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from clickstack.sinks import files


def test_parquet_modes(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    path = tempfile.mkdtemp(prefix="sink-test-") + "/lines"
    files.parquet_sink(lines, path)
    first = files.read_parquet(spark, path)
    assert first.schema == lines.schema
    n = lines.count()
    with pytest.raises(Exception):
        files.parquet_sink(lines, path)
    assert files.read_parquet(spark, path).count() == n
    files.parquet_sink(lines, path, mode="append")
    assert files.read_parquet(spark, path).count() == 2 * n
    files.parquet_sink(lines.limit(3), path, mode="overwrite")
    assert files.read_parquet(spark, path).count() == 3


def test_text_round_trip_keeps_spaces_tabs_and_empty_lines(spark):
    # Made-up lines for the test.
    values = ["", "   ", " lead", "trail  ", "a\tb", "x\ry", "emoji \U0001f600", "same", "same"]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("value", T.StringType())]))
    path = tempfile.mkdtemp(prefix="sink-test-") + "/text"
    files.text_sink(df, path)
    assert sorted(r.value for r in files.text_scan(spark, path).collect()) == sorted(values)
