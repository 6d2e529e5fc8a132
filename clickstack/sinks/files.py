"""Parquet and text outputs.

A Parquet write fails if the path exists unless another mode is asked for,
and leaves a success marker when complete.  Text outputs write one line per
row with ``\\n`` line ends; reading uses the same separator, so a line keeps
carriage returns and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SEPARATOR = "\n"


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a Parquet dataset; by default fails if the path exists."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a Parquet dataset, optionally under a given schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def text_sink(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a one-column string DataFrame as text files, one line per row."""
    lines.write.mode(mode).option("lineSep", LINE_SEPARATOR).text(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path)
