"""Consumers go on where they stopped, whatever lands in between."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from clickstack import runs
from clickstack.schemas import MESSAGE_SCHEMA
from clickstack.session import scratch_path
from clickstack.sources import tables
from clickstack.streaming import reports as SR
from clickstack.streaming.changelog import compact_changes, stored_rows
from clickstack.streaming.consumers import stored_positions


def held(*consumers):
    return {tuple(r) for r in stored_positions(consumers).collect()}


def expected(rows, name, topics=None):
    offsets = {}
    for r in rows:
        if topics is None or r.topic in topics:
            offsets.setdefault((r.topic, r.partition), set()).add(r.offset)
    return {(name, *key, len(found), max(found)) for key, found in offsets.items()}


def test_jobs_resume_below_the_state_folder(spark, sf0001):
    spark.conf.set("spark.clickstack.state", scratch_path(spark, "state"))
    try:
        for job in (runs.consume_topic, runs.access_log_decode, runs.streaming_word_count, runs.streaming_access_log_hits):
            first = sorted(map(repr, job(spark, sf0001).collect()))
            assert first and sorted(map(repr, job(spark, sf0001).collect())) == first
        spark.conf.set("spark.clickstack.topic", "no-such-topic")
        assert runs.consume_topic(spark, sf0001).count() == 0
    finally:
        spark.conf.unset("spark.clickstack.state")
        spark.conf.unset("spark.clickstack.topic")


def test_compaction_changes_nothing_for_readers(spark, sf0001):
    events = tables.user_behaviors(spark, sf0001)
    landed, report = scratch_path(spark, "landed"), scratch_path(spark, "report")
    changes = f"{report}/changes"

    def land(part):
        events.where(F.pmod(F.xxhash64("_id"), F.lit(4)) == part).write.mode("append").parquet(landed)
        SR.update_product_views(SR.event_stream(spark, landed), changes, f"{report}/position")
        return seen()

    def seen():
        return sorted(map(repr, SR.product_popularity_view(spark, changes, "1001").collect()))

    for part in range(3):
        before = land(part)
    stored = stored_rows(spark, changes, SR.PRODUCT_STATE)
    versions = stored.count()
    compact_changes(spark, changes, SR.PRODUCT_STATE, SR.PRODUCT_STATE_KEYS)
    assert seen() == before
    for _ in range(2):
        assert sorted(map(repr, SR.compact_product_views(spark, changes, "1001").collect())) == seen() == before
    stored = stored_rows(spark, changes, SR.PRODUCT_STATE)
    assert stored.count() == stored.select(*SR.PRODUCT_STATE_KEYS).distinct().count() < versions
    whole = sorted(map(repr, runs.product_popularity(spark, sf0001).collect()))
    assert land(3) == whole
    assert sorted(map(repr, SR.compact_product_views(spark, changes, "1001").collect())) == whole
