"""Plan shape: JVM-only expressions, pruned and pushed scans, and pre-aggregation before the sales join."""

from __future__ import annotations

import pytest

BATCH_QUERIES = [
    "read_channel_report", "shop_traffic_today", "product_popularity", "recent_visitors", "location_sales",
    "large_order_lines", "identified_views", "filter_equals", "filter_today_so_far", "inner_equi_join",
    "group_count", "group_count_distinct", "group_sum", "group_max", "approx_product_uv", "approx_daily_traffic",
    "reduce_by_key", "tokenize", "epoch_millis", "format_time", "render_records", "event_date",
    "doc_scan_coerced", "time_range_scan", "find_matching",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    from clickstack import runs

    plan = _plan(getattr(runs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_channel_report_reads_only_needed_columns(spark, sf001, capsys):
    from clickstack import runs

    runs.read_channel_report(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<appName:string,eventType:string,createTime:timestamp,newsId:string,readFrom:string>" \
        in plan
    assert "EqualTo(appName,reader-app)" in plan


def test_lines_are_summed_per_order_before_the_join(spark, sf001):
    from clickstack import runs

    df = runs.location_sales(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate [ordernumber" in optimized[join_at:]


def test_sql_view_report_pushes_window_to_scan(spark, sf001, capsys):
    from clickstack import runs

    runs.sql_over_view(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(createTime,2026-12-14 00:00:00.0)" in plan
    assert "EqualTo(appName,reader-app)" in plan


def test_distinct_users_shuffle_on_group_and_user_first(spark, sf001):
    import re

    from clickstack import runs

    plan = _plan(runs.product_popularity(spark, sf001))
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    keys = [[k.split("#")[0].strip() for k in e.split(",")[:-1]] for e in exchanges]
    assert ["appName", "newsId", "userId"] in keys
    assert ["appName", "newsId"] in keys
    assert keys.index(["appName", "newsId", "userId"]) > keys.index(["appName", "newsId"])
    assert "partial_count(distinct userId" in plan


def test_bucketed_order_tables_join_without_shuffling_them(spark, sf001):
    import tempfile

    from clickstack.plans import sales
    from clickstack.sources import catalog, tables

    root = tempfile.mkdtemp(prefix="bucketed-")
    catalog.register_bucketed(spark, tables.order_headers(spark, sf001), "orders_by_number", "ordernumber", 8,
                              f"{root}/headers")
    catalog.register_bucketed(spark, tables.order_lines(spark, sf001), "lines_by_number", "ordernumber", 8,
                              f"{root}/lines")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = sales.location_sales(spark.table("orders_by_number"), spark.table("lines_by_number"))
        plan = _plan(bucketed)
        rows = sorted((tuple(r) for r in bucketed.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "hashpartitioning(ordernumber" not in plan
    assert "SortMergeJoin" in plan
    plain = sales.location_sales(tables.order_headers(spark, sf001), tables.order_lines(spark, sf001))
    assert rows == sorted((tuple(r) for r in plain.collect()), key=repr)


@pytest.fixture(scope="module")
def day_partitioned(spark, sf001):
    import tempfile

    from clickstack.sources import tables

    folder = tempfile.mkdtemp(prefix="by-day-")
    tables.write_events_by_day(tables.user_behaviors(spark, sf001), f"{folder}/user_behaviors.parquet")
    return folder


@pytest.mark.parametrize("name", ["read_channel_report", "read_hour_report", "shop_traffic_today",
                                  "filter_today_so_far", "time_range_scan", "sql_over_view"])
def test_day_layout_prunes_partitions_and_keeps_results(spark, sf001, day_partitioned, name, capsys):
    from clickstack import runs

    pruned = getattr(runs, name)(spark, day_partitioned)
    pruned.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(eventDay" in plan
    assert "(eventDay#" in plan and ">= 2026-12-" in plan and "<= 2026-12-" in plan
    expected = getattr(runs, name)(spark, sf001)
    assert pruned.columns == expected.columns
    assert sorted(map(repr, pruned.collect())) == sorted(map(repr, expected.collect()))


def test_streams_read_the_day_layout(spark, sf001, day_partitioned):
    from clickstack import runs

    got = sorted(map(repr, runs.streaming_channel_counts(spark, day_partitioned).collect()))
    assert got == sorted(map(repr, runs.streaming_channel_counts(spark, sf001).collect()))
