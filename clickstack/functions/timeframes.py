"""Calendar days, run windows, epoch conversions and time text.

Instants are Spark ``TIMESTAMP`` values.  Calendar days are local days of an
explicit zone, computed without reference to the session time zone:
``from_utc_timestamp`` shifts an instant by the zone's offset at that instant,
and the shifted microseconds are read as a UTC wall clock.

Window bounds are computed once per run on the driver (they depend only on the
run parameters) and enter the plan as literals, so that range filters on the
raw column reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- instants and literals -------------------------------------------------------------


def to_micros(instant: datetime) -> int:
    """Exact microseconds since the epoch of an aware datetime."""
    if instant.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    delta = instant - _EPOCH
    return delta.days * MICROS_PER_DAY + delta.seconds * 1_000_000 + delta.microseconds


def instant_lit(instant: datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of any time zone setting."""
    return F.timestamp_micros(F.lit(to_micros(instant)))


def local_day(instant: datetime, tz: str) -> date:
    """The calendar day of an instant in a zone."""
    return instant.astimezone(ZoneInfo(tz)).date()


def day_start(day: date, tz: str) -> datetime:
    """Local midnight of a day as a UTC instant (days last 23 or 25 hours across clock changes)."""
    return datetime.combine(day, time(0), tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)


def day_window(day: date, tz: str) -> tuple[datetime, datetime]:
    """``[midnight of day, midnight of the next day)`` in the zone."""
    return day_start(day, tz), day_start(day + timedelta(days=1), tz)


def previous_days(as_of: datetime, tz: str, n: int) -> list[date]:
    """The ``n`` complete calendar days before the run day, oldest first."""
    if n < 1:
        raise ValueError("a window needs at least one day")
    today = local_day(as_of, tz)
    return [today - timedelta(days=k) for k in range(n, 0, -1)]


def yesterday(as_of: datetime, tz: str) -> date:
    """The calendar day before the run day in the zone."""
    return previous_days(as_of, tz, 1)[0]


def in_range(column: str | Column, start: datetime, end: datetime) -> Column:
    """Half-open ``start <= c < end``; null never qualifies."""
    c = col_of(column)
    return (c >= instant_lit(start)) & (c < instant_lit(end))


def today_so_far(column: str | Column, as_of: datetime, tz: str) -> Column:
    """From local midnight of the run day to the run instant, both ends included."""
    c = col_of(column)
    start = day_start(local_day(as_of, tz), tz)
    return (c >= instant_lit(start)) & (c <= instant_lit(as_of))


# --- per-row conversions ----------------------------------------------------------------


def local_wall_micros(ts: str | Column, tz: str) -> Column:
    """Microseconds of the zone's wall clock reading at the instant, counted as if it were UTC."""
    return F.unix_micros(F.from_utc_timestamp(col_of(ts), tz))


def _floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of microseconds (as decimals: doubles would round near unit boundaries)."""
    return F.floor(micros.cast("decimal(20,0)") / F.lit(unit).cast("decimal(20,0)"))


def local_date(ts: str | Column, tz: str) -> Column:
    """Calendar day of an instant in a zone; null stays null."""
    return F.date_from_unix_date(_floor_div(local_wall_micros(ts, tz), MICROS_PER_DAY).cast("int"))


def local_wall_time(ts: str | Column, tz: str) -> Column:
    """The zone's wall clock reading at the instant, as a ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", local_wall_micros(ts, tz), epoch)


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC, rounded down."""
    return F.unix_millis(col_of(ts))


def object_id_time(object_id: str | Column) -> Column:
    """Insert time of a 24-hex document id: its first 8 hex digits are seconds since the epoch."""
    seconds = F.conv(F.substring(col_of(object_id), 1, 8), 16, 10).cast("bigint")
    return F.timestamp_seconds(seconds)


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return _floor_div(micros, 1_000_000).cast("bigint")


def zone_short_name(ts: str | Column, tz: str) -> Column:
    """The zone's short name (``UTC``, ``CST``, ``EDT`` ...) in effect at each instant.

    Written through the CSV formatter, which takes a zone of its own, so the session's zone plays no part.
    """
    return F.to_csv(F.struct(col_of(ts)), {"timestampFormat": "z", "timeZone": tz})


def day_text(ts: str | Column, tz: str) -> Column:
    """``yyyy-MM-dd`` of the instant in the zone."""
    return F.substring(datetime_text(ts, tz), 1, 10)


def datetime_text(ts: str | Column, tz: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (24-hour clock) of the instant in the zone, whatever the session's zone."""
    return F.substring(local_wall_time(ts, tz).cast("string"), 1, 19)


def long_text(ts: str | Column, tz: str) -> Column:
    """Weekday-first text: ``Sun Nov 01 00:34:17 UTC 2026``."""
    day, wall = local_date(ts, tz), datetime_text(ts, tz)
    text = F.concat_ws(
        " ",
        F.dayname(day),
        F.monthname(day),
        F.substring(wall, 9, 11),
        zone_short_name(ts, tz),
        F.substring(wall, 1, 4),
    )
    return F.when(col_of(ts).isNotNull(), text)


def tells_time(column: str = "createTime") -> Column:
    """Whether an event time is known: neither null nor that of a clock that was never set (the epoch)."""
    return F.coalesce(F.unix_micros(column) != 0, F.lit(False))
