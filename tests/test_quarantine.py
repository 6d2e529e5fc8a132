"""Faulty records are set aside, and the jobs that refuse them run on the rest."""

from __future__ import annotations

from collections import Counter

from clickstack.plans.quarantine import quarantine_bad_records
from clickstack.session import scratch_path


def _counted(df):
    return Counter(map(tuple, df.collect()))


def test_faults_by_example(spark):
    # Documents and addresses made up for the test.
    docs = spark.createDataFrame([
        ("missing", "{}"), ("null", '{"createTime": null}'), ("millis", '{"createTime": {"$date": 5}}'),
        ("text", '{"createTime": "2026-01-01"}'), ("no day", '{"createTime": {"$date": "2026-02-30T00:00:00Z"}}'),
        ("text", '{"createTime": "2026-01-01"}'),
    ], "_id string, doc string")
    addresses = [None, "host", ".x", "10.0.0.7", "10.0.0.+7", "10.0.0.", "10.0.0.-7", "10.0.0.2147483648"]
    hits = spark.createDataFrame(
        [(i, None, "s", a) for i, a in enumerate(addresses)], "hit_id long, accessTime timestamp, site string, clientIP string")
    found = quarantine_bad_records(docs, hits, scratch_path(spark, "examples")).collect()
    assert sorted(map(tuple, found)) == [
        ("access_hits", "0", "route"), ("access_hits", "5", "route"), ("access_hits", "6", "route"),
        ("access_hits", "7", "route"), ("behavior_docs", "no day", "time"), ("behavior_docs", "text", "time")]
