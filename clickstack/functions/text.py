"""Tokens of text lines, split the way Java's ``String.split(" ")`` splits them.

A line is cut at every single space.  Leading and inner empty tokens are kept,
trailing empty tokens are dropped, an empty line gives one empty token and a
non-empty line of only spaces gives none.  Tabs and punctuation belong to the
tokens.  Dropping trailing empties is the same as splitting the line without
its trailing spaces, which keeps the whole split inside one JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: str | Column) -> Column:
    """``ARRAY<STRING>`` of the line's tokens."""
    value = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(value, F.lit(" "))
    only_spaces = (value != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def format_pair_line(word: str | Column, count: str | Column) -> Column:
    """``(word,count)``, the text form of a key/value pair."""
    return F.format_string("(%s,%s)", word if isinstance(word, Column) else F.col(word),
                           count if isinstance(count, Column) else F.col(count))
