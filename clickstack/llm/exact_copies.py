"""Exact copies of texts, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of new documents is
reduced to one row per digest, those digests are anti-joined with the index
(a sort-merge join that reads the index without shuffling it), and only the
unseen ones are appended.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import keyed, shuffle_width, staged
from clickstack.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z in lower case and all other characters as they are; null counts as empty."""
    col = F.coalesce(F.col(text), F.lit(""))
    is_ascii = F.octet_length(col) == F.char_length(col)
    lowered = F.when(is_ascii, F.lower(col)).otherwise(F.translate(col, UPPER, UPPER.lower()))
    return F.unhex(F.sha2(lowered, 256))


@dataclass(frozen=True)
class DigestIndex:
    """A table of (digest, keep_id) at ``path``, known to this session as ``table``."""

    spark: SparkSession
    table: str
    path: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int) -> DigestIndex:
        """Opens the index at ``path``, or starts an empty one there. ``buckets`` must stay as it was first chosen."""
        table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, table, path, buckets)

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        """Forgets the session's name for the index; the files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def add(self, groups: DataFrame) -> None:
        """Appends those (digest, keep_id) rows whose digest the index lacks; digests must be distinct."""
        known = self.entries().select("digest").hint("merge")
        fresh = groups.select("digest", "keep_id").join(known, "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Every document with the document that stays for its text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, digest, keep_id, group_size (documents of this batch with the text)
    and kept.  Within a batch the largest doc_id of equal texts stays; a text
    that the index knows from an earlier batch keeps that batch's document, and
    no other document of this batch stays for it.  Null and empty texts are equal.
    Of rows with the same doc_id and text one stays; a null doc_id stays only where
    no other document has the text.
    """
    return _copies(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text"), index).drop("row_id")


def _copies(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``find_copies`` for documents with a row_id, which it returns as well."""
    digests = staged(rows.select("row_id", "doc_id", text_digest("text").alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row_id")).alias("last"), F.count("*").alias("group_size"))
    known = index.entries().select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
    owners = staged(
        groups.join(known.hint("merge"), "digest", "left").select(
            "digest", "group_size", "last", F.col("known").isNull().alias("new"),
            F.when(F.col("known"), F.col("known_id")).otherwise(F.col("last.doc_id")).alias("keep_id")),
        "digest-owners",
    )
    index.add(owners.where("new"))
    is_last = F.col("row_id") == F.col("last.row_id")
    stays_again = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    kept = F.when(F.col("new") | (F.col("last.doc_id") == F.col("keep_id")), is_last).otherwise(stays_again)
    return digests.join(owners, "digest").select(
        "row_id", "doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))


def new_index(spark: SparkSession, like: DataFrame) -> DigestIndex:
    """An empty index in the shared work folder, with as many buckets as the session has shuffle partitions."""
    return DigestIndex.open(spark, scratch_path(spark, "digest-index"), shuffle_width(like))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns; nothing in the result reads the index."""
    rows = keyed(docs)
    kept = _copies(rows.select(F.col("key").alias("row_id"), "row.doc_id", "row.text"), index).where("kept")
    return rows.join(kept.select(F.col("row_id").alias("key")), "key", "left_semi").select("row.*")
