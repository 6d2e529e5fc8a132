"""Intermediate tables in the shared work folder, and constants of plain text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.session import scratch_path
from clickstack.sinks.paths import remove_own

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Folders written since ``collected`` was entered, and those that ``discard`` may remove.
_OPEN: list[str] = []
_DONE: list[str] = []


@contextmanager
def collected() -> Iterator[None]:
    """Marks the intermediate tables written inside for the next ``discard``."""
    start = len(_OPEN)
    try:
        yield
    finally:
        _DONE.extend(_OPEN[start:])
        del _OPEN[start:]


def discard(spark: SparkSession) -> None:
    """Removes the intermediate tables that this process has written and marked; nothing may need them any more."""
    while _DONE:
        remove_own(spark, _DONE.pop())


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, name)
    _OPEN.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` written once as (key, row): ``key`` is unique and never null, ``row`` holds all columns.

    Rows that repeat each other, or have no doc_id, can then be kept or left out one by
    one, and no column of the table can clash with the key.
    """
    return staged(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")


def sample_of_texts(docs: DataFrame, wanted: int) -> DataFrame:
    """About ``wanted`` rows chosen by a hash of ``text``, or all if there are no more; never empty if ``docs`` is not."""
    digest = F.xxhash64("text")
    total, least = docs.agg(F.count("*"), F.min(digest)).first()
    if total <= wanted:
        return docs
    return docs.where(digest <= F.lit(max(least, (wanted << 64) // total - (1 << 63))))


def sample_of_each(docs: DataFrame, group: str, wanted: int) -> DataFrame:
    """About ``wanted`` rows chosen by a hash of ``text``, the same number of each ``group`` as far as it has them, and one at least."""
    digest = F.xxhash64("text")
    groups = docs.groupBy(group).agg(F.count("*").alias("_rows"), F.min(digest).alias("_least"))
    share = max(1.0, wanted / max(1, groups.count()))
    upto = (F.lit(share) / F.col("_rows") * 2.0**64 - 2.0**63).cast("long")
    limits = groups.select(group, F.when(F.col("_rows") > share, F.greatest("_least", upto)).alias("_upto"))
    return docs.join(limits, group).where(F.col("_upto").isNull() | (digest <= F.col("_upto"))).select(docs.columns)


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 where it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
