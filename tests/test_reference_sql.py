"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from oracle import as_multiset, duckdb_rows, reference_sql, spark_rows


@pytest.mark.parametrize("name", ["read_channel_report", "group_count", "event_date", "format_time",
                                  "filter_today_so_far", "read_hour_report", "late_event_profile",
                                  "streaming_daily_traffic"])
def test_results_do_not_depend_on_session_zone(spark, sf001, name):
    from clickstack import runs

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(runs, name)(spark, sf001)
        rows = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, expected = duckdb_rows(sf001, reference_sql(name))
    assert as_multiset(rows) == as_multiset(expected)
