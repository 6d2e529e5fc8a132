"""Local days, windows, epoch conversions and time text in explicit zones."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstack.functions import timeframes as TF


def _one(spark, instant):
    return spark.createDataFrame([(instant,)], "t timestamp")


def test_new_york_day_is_23_hours_at_clock_change():
    start, end = TF.day_window(date(2024, 3, 10), "America/New_York")
    assert (end - start).total_seconds() == 23 * 3600


def test_local_date_differs_by_zone(spark):
    df = _one(spark, datetime(1970, 1, 1, tzinfo=timezone.utc))
    row = df.select(TF.local_date("t", "UTC").alias("u"), TF.local_date("t", "America/New_York").alias("n")).first()
    assert (row.u, row.n) == (date(1970, 1, 1), date(1969, 12, 31))


def test_long_text_in_zones(spark):
    df = _one(spark, datetime(2026, 11, 1, 0, 34, 17, tzinfo=timezone.utc))
    row = df.select(
        TF.long_text("t", "UTC").alias("u"), TF.long_text("t", "Asia/Shanghai").alias("s"),
        TF.long_text("t", "America/New_York").alias("n"), TF.datetime_text("t", "Asia/Shanghai").alias("d"),
    ).first()
    assert row.u == "Sun Nov 01 00:34:17 UTC 2026"
    assert row.s == "Sun Nov 01 08:34:17 CST 2026"
    assert row.n == "Sat Oct 31 20:34:17 EDT 2026"
    assert row.d == "2026-11-01 08:34:17"


def test_zone_names_are_those_of_the_instant(spark):
    # Moscow stood four hours ahead both in summer 2005, as summer time, and in 2012, as standard time.
    names = [
        _one(spark, datetime(year, 7, 1, tzinfo=timezone.utc)).select(
            TF.zone_short_name("t", "Europe/Moscow"), TF.zone_short_name("t", "Asia/Dubai")).first()
        for year in (2005, 2012, 2020)
    ]
    assert [tuple(r) for r in names] == [("MSD", "GST"), ("MSK", "GST"), ("MSK", "GST")]


def test_time_text_does_not_depend_on_the_session_zone(spark):
    # New York skips 02:30 on this day.
    instant = TF.instant_lit(datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            row = spark.range(1).select(instant.alias("t")).select(
                TF.day_text("t", "UTC").alias("day"), TF.datetime_text("t", "UTC").alias("time"),
                TF.long_text("t", "UTC").alias("long")).first()
            assert (row.day, row.time, row.long) == (
                "2026-03-08", "2026-03-08 02:30:00", "Sun Mar 08 02:30:00 UTC 2026")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_and_object_id(spark):
    df = spark.createDataFrame([("6ae698fa000041dc22000000", datetime(2026, 11, 1, 1, 42, 14, 500000,
                                                                        tzinfo=timezone.utc))],
                               "_id string, t timestamp")
    row = df.select(TF.epoch_millis("t").alias("m"), TF.object_id_time("_id").alias("i"),
                    TF.seconds_between("t", TF.object_id_time("_id")).alias("late")).first()
    assert row.m == 1793497334500
    assert row.i == datetime.fromtimestamp(0x6AE698FA, tz=timezone.utc).replace(tzinfo=None)
    assert row.late == (0x6AE698FA - 1793497334) - 1


def test_window_filter_pushed_to_scan(spark, sf001, capsys):
    from clickstack import runs

    runs.time_range_scan(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(createTime,2026-12-01 00:00:00.0)" in plan
    assert "LessThan(createTime,2026-12-02 00:00:00.0)" in plan


ZONES = ["UTC", "America/New_York", "Asia/Shanghai", "Europe/London", "Australia/Lord_Howe", "Asia/Kolkata"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=4 * 10**9), min_size=1, max_size=50),
       st.sampled_from(ZONES))
def test_local_date_and_wall_time_match_zoneinfo(spark, seconds, zone):
    from zoneinfo import ZoneInfo

    instants = [datetime.fromtimestamp(s, tz=timezone.utc) for s in seconds]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp").select(
        "t", TF.local_date("t", zone).alias("d"), TF.datetime_text("t", zone).alias("w"))
    for row, instant in zip(sorted(df.collect(), key=lambda r: r.t), sorted(instants)):
        local = instant.astimezone(ZoneInfo(zone))
        assert row.d == local.date()
        assert row.w == local.strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=20, deadline=None)
@given(st.dates(min_value=date(1990, 1, 1), max_value=date(2060, 12, 31)), st.sampled_from(ZONES))
def test_day_window_bounds_are_local_midnights(day, zone):
    from zoneinfo import ZoneInfo

    start, end = TF.day_window(day, zone)
    assert start.astimezone(ZoneInfo(zone)).date() == day
    assert end.astimezone(ZoneInfo(zone)).date() == day + timedelta(days=1)
    assert 22 * 3600 <= (end - start).total_seconds() <= 26 * 3600


def test_day_boundaries_far_from_1970(spark):
    # The last microsecond of a day in years where a double cannot hold every microsecond.
    instants = [datetime(2397, 2, 10, 23, 59, 59, 999999, tzinfo=timezone.utc),
                datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
                datetime(1601, 1, 1, 0, 0, 0, 0, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t timestamp").select(
        "i", TF.local_date("t", "UTC").alias("d"),
        TF.seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp"), "t").alias("s"))
    got = {r.i: (r.d, r.s) for r in df.collect()}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for i, t in enumerate(instants):
        assert got[i] == (t.date(), (t - epoch) // timedelta(seconds=1))


def test_run_instant_now_is_read_once():
    from clickstack.params import parse_instant

    before = datetime.now(timezone.utc)
    now = parse_instant("now")
    assert before <= now <= datetime.now(timezone.utc)
    assert parse_instant("2026-12-15T12:00:00Z") == datetime(2026, 12, 15, 12, tzinfo=timezone.utc)
    assert parse_instant("2026-12-15 20:00:00+08:00") == datetime(2026, 12, 15, 12, tzinfo=timezone.utc)
