"""Faulty input records set aside, so that the jobs that refuse them can run on the rest.

The strict document read fails at an event time that is not a date, and keyed
publishing at an address without a route.  Each source is written once, as
stored, split by fault: the records of ``fault=none`` are the clean input, all
others the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstack.functions.documents import decode_date, parse_document
from clickstack.functions.routing import route_is_valid

FAULT = "fault"
NONE = "none"
ANY_ROUTED_TOPIC = 1


def time_fault() -> Column:
    """``time`` for a document whose createTime is present but not a date."""
    _, not_a_date = decode_date(parse_document("doc")["createTime"])
    return F.when(not_a_date, "time")


def route_fault() -> Column:
    """``route`` for an access hit whose address has no partition in a topic of one or more partitions."""
    return F.when(~route_is_valid("clientIP", ANY_ROUTED_TOPIC), "route")


def set_aside(rows: DataFrame, fault: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the rows to ``path``, split by fault; returns the faulty ones, with their fault, and the clean ones."""
    rows.withColumn(FAULT, F.coalesce(fault, F.lit(NONE))).write.partitionBy(FAULT).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema.add(FAULT, "string")).parquet(path)
    return written.where(F.col(FAULT) != NONE), written.where(F.col(FAULT) == NONE).drop(FAULT)


def quarantine_bad_records(docs: DataFrame, hits: DataFrame, folder: str) -> DataFrame:
    """Splits both sources below ``folder`` and lists each faulty record once, copies of a document as one."""
    bad_docs, _ = set_aside(docs, time_fault(), f"{folder}/behavior_docs")
    bad_hits, _ = set_aside(hits, route_fault(), f"{folder}/access_hits")
    return (
        bad_docs.select(F.lit("behavior_docs").alias("source"), F.col("_id").alias("id"), FAULT).distinct()
        .unionByName(bad_hits.select(F.lit("access_hits").alias("source"), F.col("hit_id").cast("string").alias("id"), FAULT))
    )
