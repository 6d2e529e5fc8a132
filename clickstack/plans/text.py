"""Word count and tokens of text lines (see :mod:`clickstack.functions.text` for the split)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions.text import format_pair_line, space_tokens

#: Bytes of text in one part of the lines.  A Parquet file's dictionary holds 1 MB of distinct values.
PART_BYTES = 1 << 19


def in_parts(lines: DataFrame, column: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The lines dealt evenly over partitions of about ``part_bytes`` of text; a stream stays as it is."""
    if lines.isStreaming:
        return lines
    size = lines.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return lines.repartition(size // part_bytes + 1)


def tokenize(lines: DataFrame, column: str = "value", line_key: bool = False) -> DataFrame:
    """One row per token: the whole line, the token's 0-based position and the token.

    Every token row carries its whole line, so output grows with tokens times
    line length.  For texts with very long lines, ``line_key=True`` replaces the
    line with ``line_key``, a 64-bit hash of it, to join back to the lines.
    Whole lines are dealt out in small parts first, so that a Parquet file of the tokens
    stores each line once, in its dictionary, and not once for every token.
    """
    if not line_key:
        lines = in_parts(lines, column)
    first = F.xxhash64(column).alias("line_key") if line_key else F.col(column).alias("line")
    tokens = lines.select(first, F.posexplode(space_tokens(column)).alias("pos", "token"))
    return tokens.select(tokens.columns[0], F.col("pos").cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Case-sensitive token frequencies; partial counts are combined map-side before the shuffle."""
    return (
        lines.select(F.explode(space_tokens(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines."""
    return counts.select(format_pair_line("word", "count").alias("value"))
