"""Behaviour reports on hand-made events covering window edges, sentinels, ties and odd codes."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from clickstack.plans import behavior as B
from clickstack.schemas import BEHAVIOR_SCHEMA

AS_OF = datetime(2026, 12, 15, 12, 0, tzinfo=timezone.utc)


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up events for the test: (app, type, time, user, item, channel).
EVENTS = [
    ("reader-app", "1", "2026-12-14 00:00:00", "u1", "n1", "0"),
    ("reader-app", "1", "2026-12-14 23:59:59.999", "-1", "n1", "0"),
    ("reader-app", "1", "2026-12-14 10:00:00", None, "n2", "5"),
    ("reader-app", "1", "2026-12-14 11:00:00", "u2", "n2", "6"),
    ("reader-app", "1", "2026-12-14 11:30:00", "u2", "n2", "01"),
    ("reader-app", " 1", "2026-12-14 11:40:00", "u2", "n2", "1"),
    ("Reader-App", "1", "2026-12-14 11:50:00", "u2", "n2", "1"),
    ("reader-app", "1", "2026-12-15 00:00:00", "u1", "n1", "1"),
    ("reader-app", "1", "2026-12-15 12:00:00", "u1", "n1", None),
    ("reader-app", "1", "2026-12-15 12:00:00.001", "u2", "n1", "2"),
    ("reader-app", "2", "2026-12-15 09:00:00", "u3", "n1", "0"),
    ("reader-app", "1", "2026-12-15 09:00:00", "u3", None, "0"),
    ("mall-app", "1", "2026-12-15 08:00:00", "u1", "n1", "0"),
    ("reader-app", "1", None, "u4", "n2", "0"),
    (None, "1", "2026-11-02 08:00:00", "", "n3", "0"),
    ("reader-app", "1.0", "2026-12-15 10:00:00", "u5", "n1", "0"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(f"id{i:03d}", a, t, ts(c), u, None, n, None, None, None, None, r)
            for i, (a, t, c, u, n, r) in enumerate(EVENTS)]
    return spark.createDataFrame(rows, BEHAVIOR_SCHEMA)


def test_read_channel_report_counts_yesterday_in_channel_order(events):
    rows = B.read_channel_report(events, "reader-app", AS_OF, "UTC").collect()
    assert [(str(r.analysisDate), r.channel, r.readCount) for r in rows] == [
        ("2026-12-14", "0", 2),
        ("2026-12-14", "5", 1),
    ]
    assert {(r.analysisType, r.appName) for r in rows} == {("readChannel", "reader-app")}


def test_shop_traffic_today_includes_midnight_and_run_instant(events):
    rows = {r.appName: (r.uv, r.pv) for r in B.shop_traffic_today(events, AS_OF, "UTC", "1001").collect()}
    assert rows == {"reader-app": (1, 2), "mall-app": (1, 1)}


def test_product_popularity_all_history_sorted(events):
    rows = [(r.appName, r.newsId, r.uv, r.pv) for r in B.product_popularity(events, "1001").collect()]
    assert rows[0] == ("reader-app", "n1", 2, 4)
    assert set(rows) == {
        ("reader-app", "n1", 2, 4),
        ("reader-app", "n2", 2, 3),
        ("mall-app", "n1", 1, 1),
        ("Reader-App", "n2", 1, 1),
        (None, "n3", 1, 1),
    }
    assert [r[2:] for r in rows] == sorted([r[2:] for r in rows], reverse=True)


def test_recent_visitors_order_and_null_times_last(events):
    rows = [(r.appName, r.userId, r.visitTime) for r in B.recent_visitors(events, "1001").collect()]
    assert [(a, u) for a, u, _ in rows] == [
        ("reader-app", "u2"), ("reader-app", "u1"), ("mall-app", "u1"), ("Reader-App", "u2"), (None, ""),
        ("reader-app", "u4"),
    ]
    assert rows[-1][2] is None


def test_recent_visitors_limit_applies_over_all_apps(spark):
    rows = [(f"id{i}", "app-" + str(i % 3), "1", ts("2026-12-01 00:00:00"), f"u{i:03d}", None, "n", None,
             None, None, None, "0") for i in range(150)]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    out = B.recent_visitors(df, "1001", k=100).collect()
    assert len(out) == 100
    keys = [(r.appName, r.userId) for r in out]
    assert keys == sorted(keys)


def test_recent_visitors_plan_is_top_k(events):
    plan = B.recent_visitors(events, "1001")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_approx_uv_within_bounds(spark):
    rows = [(f"id{i}", "a", "1", ts("2026-12-01 00:00:00"), f"user{i % 700}", None, f"n{i % 4}", None, None, None,
             None, "0") for i in range(6000)]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    exact = {(r.newsId): r.uv for r in B.product_popularity(df, "1001").collect()}
    for r in B.approx_product_uv(df, "1001").collect():
        d = exact[r.newsId]
        assert abs(r.uv - d) <= max(2, 0.1 * d)
    approx_daily = B.approx_daily_traffic(df, "UTC", "1001").collect()
    assert approx_daily[0].pv == 6000
    assert abs(approx_daily[0].uv - 700) <= 70


def test_sketches_of_few_visitors_hold_just_these(spark):
    views = spark.range(40 * 300).selectExpr("'a' appName", "'1' eventType", "concat('u', id) userId", "concat('n', id % 300) newsId")
    assert {r.uv for r in B.approx_product_uv(views, "1001").collect()} == {40}


def test_channel_days_across_clock_change(spark):
    # Made-up events around the 2024-03-10 New York clock change (a 23-hour day).
    rows = [
        ("a", "reader-app", "1", ts("2024-03-10 04:59:59"), "u", None, "n", None, None, None, None, "0"),
        ("b", "reader-app", "1", ts("2024-03-10 05:00:00"), "u", None, "n", None, None, None, None, "0"),
        ("c", "reader-app", "1", ts("2024-03-11 03:59:59"), "u", None, "n", None, None, None, None, "0"),
        ("d", "reader-app", "1", ts("2024-03-11 04:00:00"), "u", None, "n", None, None, None, None, "0"),
    ]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    as_of = datetime(2024, 3, 11, 12, tzinfo=timezone.utc)
    out = B.read_channel_report(df, "reader-app", as_of, "America/New_York").collect()
    assert [(str(r.analysisDate), r.readCount) for r in out] == [("2024-03-10", 2)]
    days = B.read_channel_report_for_days(df, "reader-app", [datetime(2024, 3, 9).date(),
                                                             datetime(2024, 3, 10).date()], "America/New_York")
    assert sorted((str(r.analysisDate), r.readCount) for r in days.collect()) == [
        ("2024-03-09", 1), ("2024-03-10", 2)]


def test_identified_views_keep_columns_and_odd_users(events):
    out = B.identified_views(events)
    assert out.columns == [f.name for f in BEHAVIOR_SCHEMA.fields]
    assert out.where(F.col("userId") == "").count() == 1
