"""Run parameters: session settings first, then the environment, then the clock."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from clickstack import runs
from clickstack.functions import timeframes as TF
from clickstack.params import RunParams

RUN_SETTINGS = ["spark.clickstack.asOf", "spark.clickstack.windowStart", "spark.clickstack.windowEnd"]


def test_the_clock_is_the_default(spark, monkeypatch):
    for variable in ("CLICKSTACK_AS_OF", "CLICKSTACK_WINDOW_START", "CLICKSTACK_WINDOW_END"):
        monkeypatch.delenv(variable, raising=False)
    before = {name: spark.conf.get(name) for name in RUN_SETTINGS}
    try:
        for name in RUN_SETTINGS:
            spark.conf.unset(name)
        as_of = RunParams.from_session(spark).as_of
        assert abs(datetime.now(timezone.utc) - as_of) < timedelta(minutes=1)
        assert runs._window(spark) == TF.day_window(TF.yesterday(as_of, "UTC"), "UTC")
        monkeypatch.setenv("CLICKSTACK_AS_OF", "2020-02-03T04:05:06Z")
        assert RunParams.from_session(spark).as_of == datetime(2020, 2, 3, 4, 5, 6, tzinfo=timezone.utc)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
