"""Behaviour reports: reads per channel, shop traffic, product popularity and recent visitors.

All reports start from behaviour events (``_id`` plus the eleven declared
fields).  An *identified view* is an article view (``eventType = '1'``) of a
known item (``newsId`` present) by a known user (``userId`` present and not
``'-1'``).  Codes compare as exact text.

Plan shape: every report filters first (pushed to the scan where the filter is
on a raw column), aggregates with partial map-side aggregation, and sorts only
the aggregated rows.  Exact distinct counts use Spark's distinct aggregation,
which shuffles on ``(group, user)`` before it shuffles on the group, so a hot
item does not send all of its rows to one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstack.functions import predicates as P
from clickstack.functions import timeframes as TF

READ_CHANNEL = "readChannel"
READ_HOUR = "readHour"
STATIS_SHOP = "statisShop"
STATIS_SHOP_PRODUCT = "statisShopProduct"
STATIS_SHOP_VISITOR = "statisShopVisitor"

READ_CHANNEL_COLUMNS = ["analysisDate", "channel", "readCount", "analysisType", "appName"]
SHOP_TRAFFIC_COLUMNS = ["appName", "statisDate", "uv", "pv", "shopId", "statisType"]
PRODUCT_COLUMNS = ["appName", "newsId", "uv", "pv", "shopId", "statisType"]
VISITOR_COLUMNS = ["appName", "userId", "visitTime", "shopId", "statisType"]

# Relative standard deviation of the approximate distinct counts per day (HyperLogLog++).
APPROX_RSD = 0.02
# Binary logarithm of the registers of an item's visitor sketch; 2**12 give a standard deviation below 0.02.
SKETCH_BITS = 12


def identified_views(events: DataFrame) -> DataFrame:
    """Article views by a known user of a known item; all columns unchanged."""
    return events.where(P.identified_view())


def _tag(df: DataFrame, **labels: str) -> DataFrame:
    return df.withColumns({name: F.lit(value).cast("string") for name, value in labels.items()})


def channel_counts(events: DataFrame, app: str, day_column: Column) -> DataFrame:
    """Views of one app per (day, channel); anonymous users count."""
    return (
        events.where(P.channel_view(app))
        .groupBy(day_column.alias("analysisDate"), F.col("readFrom").alias("channel"))
        .agg(F.count(F.lit(1)).alias("readCount"))
        .transform(lambda df: _tag(df, analysisType=READ_CHANNEL, appName=app))
        .select(*READ_CHANNEL_COLUMNS)
    )


def read_channel_report_for_days(events: DataFrame, app: str, days: list[date], tz: str) -> DataFrame:
    """Views of one app per local day and channel, for the given days (contiguous, oldest first)."""
    start, _ = TF.day_window(days[0], tz)
    _, end = TF.day_window(days[-1], tz)
    in_window = events.where(TF.in_range("createTime", start, end))
    return channel_counts(in_window, app, TF.local_date("createTime", tz))


def read_channel_report(events: DataFrame, app: str, as_of: datetime, tz: str) -> DataFrame:
    """Yesterday's views of one app per reading channel, sorted by channel."""
    day = TF.yesterday(as_of, tz)
    start, end = TF.day_window(day, tz)
    in_day = events.where(TF.in_range("createTime", start, end))
    return channel_counts(in_day, app, F.lit(day)).orderBy("channel")


def read_hour_report(events: DataFrame, app: str, as_of: datetime, tz: str) -> DataFrame:
    """Yesterday's article views of one app per local hour of day, sorted by hour.

    Same shape as the channel report; the two-digit hour (``'00'``-``'23'``)
    takes the place of the channel.  Every view of an item counts, whatever
    its channel or user.
    """
    day = TF.yesterday(as_of, tz)
    start, end = TF.day_window(day, tz)
    hour = F.lpad(F.hour(TF.local_wall_time("createTime", tz)).cast("string"), 2, "0")
    return (
        events.where(TF.in_range("createTime", start, end) & P.text_equals("appName", app) & P.is_view()
                     & P.has_item())
        .groupBy(hour.alias("channel"))
        .agg(F.count(F.lit(1)).alias("readCount"))
        .withColumn("analysisDate", F.lit(day))
        .transform(lambda df: _tag(df, analysisType=READ_HOUR, appName=app))
        .select(*READ_CHANNEL_COLUMNS)
        .orderBy("channel")
    )


def shop_traffic_today(events: DataFrame, as_of: datetime, tz: str, shop: str) -> DataFrame:
    """UV and PV of identified views per app, from local midnight to the run instant."""
    today = TF.local_day(as_of, tz)
    return (
        identified_views(events.where(TF.today_so_far("createTime", as_of, tz)))
        .groupBy("appName")
        .agg(F.count_distinct("userId").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .withColumn("statisDate", F.lit(today))
        .transform(lambda df: _tag(df, shopId=shop, statisType=STATIS_SHOP))
        .select(*SHOP_TRAFFIC_COLUMNS)
    )


def most_visited_first() -> list[Column]:
    """Sort order of popularity reports; app and item tell ties apart, which spreads equally popular items over tasks."""
    return [F.desc("uv"), F.desc("pv"), F.asc("appName"), F.asc("newsId")]


def product_popularity(events: DataFrame, shop: str, ordered: bool = True) -> DataFrame:
    """UV and PV of identified views per app and item over all history, most visited first.

    ``ordered=False`` skips the global sort (a range shuffle) for consumers
    that do not need the order, such as publishing to a store.
    """
    report = (
        identified_views(events)
        .groupBy("appName", "newsId")
        .agg(F.count_distinct("userId").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .transform(lambda df: _tag(df, shopId=shop, statisType=STATIS_SHOP_PRODUCT))
        .select(*PRODUCT_COLUMNS)
    )
    return report.orderBy(*most_visited_first()) if ordered else report


def recent_visitors(events: DataFrame, shop: str, k: int = 100) -> DataFrame:
    """The ``k`` identified visitors with the latest views, over all apps together.

    Ties are broken by app (null first) and user id (byte order), so the cut
    at ``k`` is deterministic.  Planned as a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``k`` groups.
    """
    return top_visitors(
        identified_views(events).groupBy("appName", "userId").agg(F.max("createTime").alias("visitTime")),
        shop,
        k,
    )


def top_visitors(latest: DataFrame, shop: str, k: int = 100) -> DataFrame:
    """Top ``k`` of per-visitor latest view times (``appName, userId, visitTime``)."""
    return (
        latest.orderBy(F.desc_nulls_last("visitTime"), F.asc_nulls_first("appName"), F.asc("userId"))
        .limit(k)
        .transform(lambda df: _tag(df, shopId=shop, statisType=STATIS_SHOP_VISITOR))
        .select(*VISITOR_COLUMNS)
    )


def approx_product_uv(events: DataFrame, shop: str, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Product popularity with approximate UV (HyperLogLog sketches merge map-side) and exact PV.

    Most items have few visitors, and there are ever more items.  These sketches grow with the
    visitors they have seen, so a rarely read item takes a few bytes and not a full set of registers.
    """
    return (
        identified_views(events)
        .groupBy("appName", "newsId")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", sketch_bits)).alias("uv"), F.count(F.lit(1)).alias("pv"))
        .withColumn("uv", F.greatest(F.col("uv"), F.lit(1)))
        .transform(lambda df: _tag(df, shopId=shop, statisType=STATIS_SHOP_PRODUCT))
        .select(*PRODUCT_COLUMNS)
        .orderBy(*most_visited_first())
    )


def approx_daily_traffic(events: DataFrame, tz: str, shop: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate daily UV and exact PV of identified views per app and local day, all history."""
    return (
        identified_views(events)
        .groupBy("appName", TF.local_date("createTime", tz).alias("statisDate"))
        .agg(F.approx_count_distinct("userId", rsd).alias("uv"), F.count(F.lit(1)).alias("pv"))
        .withColumn("uv", F.greatest(F.col("uv"), F.lit(1)))
        .transform(lambda df: _tag(df, shopId=shop, statisType=STATIS_SHOP))
        .select(*SHOP_TRAFFIC_COLUMNS)
    )
